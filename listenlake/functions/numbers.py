"""Tolerant number readers for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.text import strip_space

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_EXPONENT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"


def whole_seconds(text: Column) -> Column:
    """Optional sign and ASCII digits with surrounding white space -> bigint, else null."""
    stripped = strip_space(text)
    return F.when(stripped.rlike(_INTEGER), stripped.try_cast("bigint"))


def counter_value(text: Column) -> Column:
    """Number or numeric text -> whole number, halves to even; missing or bad -> 0.

    Decimals of any length are rounded once, by their digits. Text with an exponent (``1e3``), as
    JSON allows for numbers, is read to 18 places.
    """
    stripped = strip_space(text)
    whole = F.concat(F.lit("0"), F.regexp_extract(stripped, r"^[+-]?([0-9]*)", 1)).try_cast("decimal(38,0)")
    places = F.regexp_extract(stripped, r"\.([0-9]*)$", 1)
    up = places.rlike(r"^([6-9]|5[0-9]*[1-9])") | (places.rlike(r"^50*$") & (whole % 2 == 1))
    size = whole + up.cast("int")
    value = F.when(stripped.rlike(_DECIMAL), F.when(stripped.startswith("-"), -size).otherwise(size))
    value = value.when(stripped.rlike(_EXPONENT), F.bround(stripped.try_cast("decimal(38,18)"), 0))
    return F.coalesce(value.try_cast("bigint"), F.lit(0).cast("bigint"))


def ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to 2 places, halves to even on the exact
    quotient; 0 unless the denominator is positive."""
    n = numerator.cast("decimal(38,0)") * F.lit(100)
    d = denominator.cast("decimal(38,0)")
    q = F.floor(n / d)
    r = n - q * d
    rounded = (
        F.when(r * 2 > d, q + 1)
        .when((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return F.when(denominator > 0, rounded.cast("double") / F.lit(100.0)).otherwise(F.lit(0.0))
