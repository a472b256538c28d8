"""Ingest: landed history snapshots -> published play messages and advanced cursors.

The ingest service polls a listener's history, keeps the first ``limit`` entries of
each snapshot, publishes those newer than a saved cursor (oldest first) and moves
the cursor to the newest published time. Over many polls the cursor before a poll
is the greatest head time of all earlier polls (entries at or below the cursor are
never published, so they cannot raise it), which turns the loop into a running
maximum over polls and needs no iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.messages import message_key
from listenlake.functions.times import NEW_YORK, local_iso, parse_iso_instant
from listenlake.operators.enrich import lookup

TIME_FIELDS = ("time", "videoAddedTime", "timestamp")
HEAD_LIMIT = 50

KEY = ("poll_id", "pos")
TIMED = ("user_id", "polled_at", *TIME_FIELDS)
#: Further columns that play messages are made of.
CONTENT = ("videoId", "title", "album", "artists")


def distinct_entries(history: DataFrame, *columns: str) -> DataFrame:
    """Collapse snapshots that landed twice: (poll_id, pos) and the named columns (by default, all).

    A snapshot that lands twice repeats its rows exactly, so whole rows are compared. That
    keeps the aggregation hash-based, and only the needed columns are read and moved. Rows are
    dealt out by poll first: few are copies, so collapsing them before would only fill a task's
    memory with most of its part of a file.
    """
    return (history.select(*KEY, *columns) if columns else history).repartition("poll_id").distinct()


def _chosen_field() -> Column:
    present = [F.col(f).isNotNull() & (F.col(f) != "") for f in TIME_FIELDS]
    return (
        F.when(present[0], F.lit(TIME_FIELDS[0]))
        .when(present[1], F.lit(TIME_FIELDS[1]))
        .when(present[2], F.lit(TIME_FIELDS[2]))
    )


def resolve_times(entries: DataFrame) -> DataFrame:
    """Add the play-time columns of each entry.

    ``field`` / ``raw_time``: the first time field that is neither null nor empty;
    ``ts``: that text as an instant, or ``polled_at`` when no field is present;
    ``ts_imputed``; ``source``; ``rejected``: chosen text that does not parse.
    """
    field = _chosen_field()
    raw = F.when(field == TIME_FIELDS[0], F.col(TIME_FIELDS[0])).when(
        field == TIME_FIELDS[1], F.col(TIME_FIELDS[1])
    ).when(field == TIME_FIELDS[2], F.col(TIME_FIELDS[2]))
    return (
        entries.withColumn("field", field)
        .withColumn("raw_time", raw)
        .withColumn("_parsed", parse_iso_instant(F.col("raw_time")))
        .withColumn("rejected", F.col("field").isNotNull() & F.col("_parsed").isNull())
        .withColumn("ts_imputed", F.col("field").isNull())
        .withColumn("ts", F.when(F.col("ts_imputed"), F.col("polled_at")).otherwise(F.col("_parsed")))
        .withColumn("source", F.coalesce(F.col("field"), F.lit("polled_at")))
        .drop("_parsed")
    )


def timed_entries(history: DataFrame, *columns: str) -> DataFrame:
    """Distinct entries with a usable play time (rejects left out) and the named further columns."""
    return resolve_times(distinct_entries(history, *TIMED, *columns)).where(~F.col("rejected"))


def history_entries(history: DataFrame) -> DataFrame:
    """Typed flat scan of snapshots, one row per (poll_id, pos)."""
    e = distinct_entries(history)
    per_poll = Window.partitionBy("poll_id")
    return e.select(
        "user_id",
        "poll_id",
        "polled_at",
        "pos",
        "time",
        "videoAddedTime",
        "timestamp",
        "videoId",
        "title",
        F.col("album.name").alias("album_name"),
        F.col("album.id").alias("album_id"),
        F.coalesce(F.size("artists"), F.lit(0)).cast("int").alias("artist_count"),
        F.count(F.lit(1)).over(per_poll).alias("entries_in_poll"),
    ).withColumn("artist_count", F.greatest(F.col("artist_count"), F.lit(0)))


def snapshot_head(history: DataFrame, limit: int = HEAD_LIMIT) -> DataFrame:
    """First ``limit`` entries of every snapshot by position, before any cursor filter."""
    head = distinct_entries(history.where(F.col("pos") < limit), "user_id", "polled_at", "videoId")
    return head.select("user_id", "poll_id", "pos", "polled_at", "videoId")


def play_times(history: DataFrame) -> DataFrame:
    return timed_entries(history).select("poll_id", "pos", "user_id", "ts", "ts_imputed", "source")


def history_rejects(history: DataFrame) -> DataFrame:
    """Entries whose chosen time text does not parse, kept aside for inspection."""
    return (
        resolve_times(distinct_entries(history, *TIMED))
        .where(F.col("rejected"))
        .select("poll_id", "pos", "user_id", "field", "raw_time")
    )


def primary_artist(history: DataFrame) -> DataFrame:
    first = F.get(F.col("artists"), 0)
    return distinct_entries(history, "artists").select(
        "poll_id",
        "pos",
        first.getField("artistId").alias("artist_id"),
        first.getField("name").alias("artist_name"),
        F.greatest(F.coalesce(F.size("artists"), F.lit(0)) - 1, F.lit(0)).cast("int").alias("other_artists"),
    )


def with_message_fields(entries: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Add the play-message fields of timed entries: local time, key, first artist, album."""
    first = F.get(F.col("artists"), 0)
    return (
        entries.withColumn("local_time", local_iso(F.col("ts"), zone))
        .withColumn("key", message_key(F.col("user_id"), F.col("local_time")))
        .withColumn("track_id", F.col("videoId"))
        .withColumn("artist_id", first.getField("artistId"))
        .withColumn("artist_name", first.getField("name"))
        .withColumn("album_name", F.col("album.name"))
        .withColumn("album_id", F.col("album.id"))
        .withColumn("has_album", F.col("album").isNotNull())
    )


def local_play_time(history: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    return timed_entries(history).select("poll_id", "pos", "ts", local_iso(F.col("ts"), zone).alias("local_time"))


def message_keys(history: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    return with_message_fields(timed_entries(history, *CONTENT), zone).select("poll_id", "pos", "key")


def normalize_plays(history: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """History entries in the nested play-message shape, before enrichment."""
    return with_message_fields(timed_entries(history, *CONTENT), zone).select(
        "user_id",
        "poll_id",
        "pos",
        "track_id",
        "artist_id",
        "artist_name",
        "local_time",
        "title",
        "album_name",
        "album_id",
        F.lit(None).cast("bigint").alias("duration_ms"),
        F.lit(None).cast("string").alias("release_date"),
    )


def resume_cursor(history: DataFrame, cursors: DataFrame, reset: bool = False) -> DataFrame:
    """Start cursor per listener: the saved one, or none on reset or missing state."""
    users = history.select("user_id").distinct()
    if reset:
        return users.select("user_id", F.lit(None).cast("timestamp").alias("start_ts"), F.lit(False).alias("resumed"))
    saved = cursors.select("user_id", F.col("last_ts").alias("start_ts"))
    return users.join(saved, "user_id", "left").select(
        "user_id", "start_ts", F.col("start_ts").isNotNull().alias("resumed")
    )


def head_entries(history: DataFrame, limit: int = HEAD_LIMIT) -> DataFrame:
    """Timed head entries (pos < limit, rejects dropped); the position filter reaches the scan."""
    return timed_entries(history.where(F.col("pos") < limit))


def _head_by_account_day(history: DataFrame, limit: int, *columns: str) -> DataFrame:
    """Head entries with a usable time, hash-partitioned by (user_id, poll day).

    Everything up to the published, numbered rows runs on this one shuffle: copies of an
    entry share user and poll time and are collapsed there, and the windows over a user's
    polls of one day, the per-day maxima and the numbering all group by (user_id, day) or
    finer. Only small per-day tables move, and a heavy listener is spread over its days.
    """
    raw = history.where(F.col("pos") < limit).select(*KEY, *TIMED, *columns, F.to_date("polled_at").alias("day"))
    return resolve_times(raw.repartition("user_id", "day").distinct()).where(~F.col("rejected"))


def after_cursor(history: DataFrame, cursors: DataFrame, limit: int = HEAD_LIMIT) -> DataFrame:
    """Head entries strictly newer than the saved cursor, which stays fixed for all polls."""
    head = head_entries(history, limit)
    saved = cursors.select("user_id", F.col("last_ts").alias("cursor_ts"))
    return (
        head.join(saved, "user_id", "left")
        .where(F.col("cursor_ts").isNull() | (F.col("ts") > F.col("cursor_ts")))
        .select("poll_id", "pos", "user_id", "ts", "cursor_ts")
    )


def poll_cursors(head: DataFrame, cursors: DataFrame) -> DataFrame:
    """Add ``cursor_before``, the cursor in force before each entry's poll.

    cursor_before = max(saved cursor, greatest head time of every earlier poll),
    polls ordered by (polled_at, poll_id). The running maximum is split in two:
    over earlier polls of the same day (a window within the (user, day) partition)
    and over earlier days (a small per-(user, day) table), so no task holds a whole
    listener's history. ``head`` must carry ``day`` (see ``_head_by_account_day``).
    """
    same_day = Window.partitionBy("user_id", "day")
    ranked = head.withColumn("_poll", F.dense_rank().over(same_day.orderBy("polled_at", "poll_id")))
    earlier_polls = same_day.orderBy("_poll").rangeBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("_earlier_today", F.max("ts").over(earlier_polls)).drop("_poll")
    days = ranked.groupBy("user_id", "day").agg(F.max("ts").alias("_day_max"))
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.max("_day_max").over(earlier_days).alias("_before_today"))
    saved = cursors.select("user_id", F.col("last_ts").alias("_saved_ts"))
    days = days.join(saved, "user_id", "left").select(
        "user_id", "day", F.greatest("_saved_ts", "_before_today").alias("_before_day")
    )
    return ranked.join(days, ["user_id", "day"]).withColumn(
        "cursor_before", F.greatest("_before_day", "_earlier_today")
    ).drop("_before_day", "_earlier_today")


def published_entries(history: DataFrame, cursors: DataFrame, limit: int = HEAD_LIMIT, *columns: str) -> DataFrame:
    """Head entries the ingest loop publishes, with the poll's cursor, ``day`` and the named further columns."""
    head = _head_by_account_day(history, limit, *columns)
    return poll_cursors(head, cursors).where(
        F.col("cursor_before").isNull() | (F.col("ts") > F.col("cursor_before"))
    )


def replay_polls(history: DataFrame, cursors: DataFrame, limit: int = HEAD_LIMIT) -> DataFrame:
    return published_entries(history, cursors, limit).select(
        "user_id", "poll_id", "pos", "ts", "ts_imputed", "cursor_before"
    )


def number_published(published: DataFrame) -> DataFrame:
    """seq per listener: polls by (polled_at, poll_id), then ts, then pos; no gaps.

    Counts per (user, day) give each day's starting number; rows are numbered
    within their (user, day) partition, which ``published_entries`` already built.
    """
    counts = published.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("user_id", "day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("user_id", "day").orderBy("polled_at", "poll_id", "ts", "pos")
    return (
        published.join(starts, ["user_id", "day"])
        .withColumn("seq", (F.col("_before") + F.row_number().over(within)).cast("long"))
        .drop("_before")
    )


def publish_order(history: DataFrame, cursors: DataFrame, limit: int = HEAD_LIMIT) -> DataFrame:
    return number_published(published_entries(history, cursors, limit)).select(
        "user_id", "seq", "poll_id", "pos", "ts"
    )


def advance_cursor(history: DataFrame, cursors: DataFrame, limit: int = HEAD_LIMIT) -> DataFrame:
    """New cursor per account: greatest of the old cursor and every published time."""
    return moved_cursors(published_entries(history, cursors, limit), cursors)


def moved_cursors(published: DataFrame, cursors: DataFrame) -> DataFrame:
    """The cursor of every account after the given plays (user_id, ts) were published."""
    published = published.groupBy("user_id").agg(F.max("ts").alias("published_max"))
    old = cursors.select("user_id", F.col("last_ts").alias("old_ts"), F.lit(True).alias("_has_row"))
    merged = old.join(published, "user_id", "full")
    last = F.greatest("old_ts", "published_max")
    return merged.select(
        "user_id",
        last.alias("last_ts"),
        (~last.eqNullSafe(F.col("old_ts"))).alias("advanced"),
    )


INGEST_COLUMNS = [
    "user_id",
    "seq",
    "poll_id",
    "pos",
    "ts",
    "ts_imputed",
    "key",
    "local_time",
    "track_id",
    "artist_id",
    "artist_name",
    "title",
    "album_name",
    "album_id",
    "duration_ms",
    "release_date",
]


def enriched_published(
    history: DataFrame,
    cursors: DataFrame,
    catalog: DataFrame,
    limit: int = HEAD_LIMIT,
    zone: str = NEW_YORK,
) -> DataFrame:
    """Published plays with message fields, catalog values and ``has_album``."""
    return enriched_plays(number_published(published_entries(history, cursors, limit, *CONTENT)), catalog, zone)


def enriched_plays(published: DataFrame, catalog: DataFrame, zone: str = NEW_YORK, *extra: str) -> DataFrame:
    """Numbered entries as play rows with catalog values, ``has_album`` and the named further columns."""
    enriched = lookup(with_message_fields(published, zone), catalog)
    return enriched.select(
        *[c for c in INGEST_COLUMNS if c not in ("duration_ms", "release_date")],
        F.col("lookup_duration_ms").alias("duration_ms"),
        F.col("lookup_release_date").alias("release_date"),
        "has_album",
        *extra,
    )


def ingest_polls(
    history: DataFrame,
    cursors: DataFrame,
    catalog: DataFrame,
    limit: int = HEAD_LIMIT,
    zone: str = NEW_YORK,
) -> DataFrame:
    """Published plays as enriched raw play messages, numbered per listener."""
    return enriched_published(history, cursors, catalog, limit, zone).drop("has_album")


def dropped_late_plays(history: DataFrame, cursors: DataFrame, limit: int = HEAD_LIMIT) -> DataFrame:
    """Plays seen in snapshots but never published: 'late' or 'past_head'.

    A play is a distinct (user_id, videoId, ts) of entries with a parsed time at
    any position. It is 'late' when some head entry of it was at or before the
    cursor in force, else 'past_head'.
    """
    triple = ["user_id", "videoId", "ts"]
    timed = timed_entries(history, "videoId").where(~F.col("ts_imputed"))
    plays = timed.groupBy(*triple).agg(
        F.min("polled_at").alias("first_seen"), F.countDistinct("poll_id").alias("polls")
    )
    # One pass over the cursor-annotated head marks each play published and/or late.
    head = poll_cursors(_head_by_account_day(history, limit, "videoId"), cursors)
    published = F.col("cursor_before").isNull() | (F.col("ts") > F.col("cursor_before"))
    late = ~F.col("ts_imputed") & (F.col("ts") <= F.col("cursor_before"))
    flags = head.groupBy(*triple).agg(
        F.max(published).alias("_published"), F.max(F.coalesce(late, F.lit(False))).alias("_late")
    )
    return (
        plays.join(flags, triple, "left")
        .where(~F.coalesce(F.col("_published"), F.lit(False)))
        .select(
            *triple,
            F.when(F.col("_late"), F.lit("late")).otherwise(F.lit("past_head")).alias("reason"),
            "first_seen",
            "polls",
        )
    )
