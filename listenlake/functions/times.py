"""Time parsing and rendering as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: date, 'T', time with seconds, optional fraction,
# optional 'Z' or +HH:MM / -HH:MM offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

NEW_YORK = "America/New_York"


def parse_iso_instant(text: Column) -> Column:
    """ISO text -> instant; 'Z' or an offset is applied, no offset means UTC.

    Text that is not ISO date-time, or names an impossible date, gives null.
    Requires the session zone to be UTC for offset-less text.
    """
    return F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp"))


def local_iso(ts: Column, zone: str = NEW_YORK) -> Column:
    """Local ISO text of an instant with the offset in force at that instant.

    'YYYY-MM-DDTHH:MM:SS', '.' and six fraction digits only when the microseconds
    are not zero, then '+HH:MM' / '-HH:MM'. The offset is computed from the zone
    rules, not from the session zone.
    """
    local = F.from_utc_timestamp(ts, zone)
    offset_s = (F.unix_micros(local) - F.unix_micros(ts)) / F.lit(1_000_000)
    offset_s = offset_s.cast("long")
    sign = F.when(offset_s < 0, F.lit("-")).otherwise(F.lit("+"))
    abs_off = F.abs(offset_s)
    offset = F.concat(
        sign,
        F.lpad((abs_off / 3600).cast("long").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(((abs_off % 3600) / 60).cast("long").cast("string"), 2, "0"),
    )
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), fraction(ts), offset),
    )


def fraction(ts: Column) -> Column:
    """'.ffffff' when the instant has non-zero microseconds, else ''."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )


def naive_utc_iso(ts: Column) -> Column:
    """UTC ISO text with no offset; fraction digits only when non-zero."""
    utc = F.to_utc_timestamp(ts, "UTC")
    return F.when(ts.isNotNull(), F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), fraction(ts)))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in whole seconds, rounded down."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(1_000_000)).cast("long")


def local_date(ts: Column, zone: str = NEW_YORK) -> Column:
    return F.to_date(F.from_utc_timestamp(ts, zone))
