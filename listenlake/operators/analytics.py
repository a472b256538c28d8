"""Dashboard aggregates over the play archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.times import NEW_YORK, local_date
from listenlake.operators.topic import decode_plays


def top_tracks(archive: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's k most played tracks (plays desc, then track id)."""
    plays = archive.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
    counts = plays.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.max("ts").alias("last_played")
    )
    w = Window.partitionBy("user_id").orderBy(F.col("plays").desc(), F.col("track_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "track_id", "plays", "last_played")
    )


def daily_listening_time(archive: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Plays and listening time per listener and local calendar day."""
    plays = archive.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return plays.groupBy("user_id", local_date(F.col("ts"), zone).alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("long").alias("listened_ms"),
        F.count_if(F.col("duration_ms").isNull()).alias("unknown_duration"),
    )


def track_reach_approx(records: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct listeners per track (theta sketch) and exact play counts.

    A sketch grows with a track's listeners up to 2 ** log_entries hashes and is exact
    until then, so small tracks cost little and popular ones stay bounded.
    """
    plays = decode_plays(records).where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
    return plays.groupBy("track_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries)).cast("double").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def _local_week(ts: Column, zone: str) -> Column:
    """Monday of the week of an instant's local calendar date."""
    return F.date_trunc("week", local_date(ts, zone)).cast("date")


def artist_reach_by_week(messages: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Distinct listeners and plays per primary artist and local week.

    ``messages`` are distinct play messages with user_id, ts, artist_id and artist_name. Plays are
    first counted per listener, so the distinct count needs no further pass and a popular artist
    is spread over tasks.
    """
    plays = messages.where("user_id is not null and ts is not null and artist_id is not null")
    per_listener = plays.groupBy(_local_week(F.col("ts"), zone).alias("week_start"), "artist_id", "user_id").agg(
        F.count("*").alias("plays"), F.max("artist_name").alias("artist_name")
    )
    return per_listener.groupBy("week_start", "artist_id").agg(
        F.max("artist_name").alias("artist_name"), F.count("*").alias("listeners"), F.sum("plays").alias("plays")
    )


def listener_retention(archive: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Of the listeners who started in the same local week, how many played in each later week."""
    plays = archive.where("user_id is not null and ts is not null")
    weeks = plays.select("user_id", _local_week(F.col("ts"), zone).alias("week")).distinct()
    started = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))  # one row for each week
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = started.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count("*").alias("active"))
    listeners = F.max(F.when(F.col("weeks_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("listeners", listeners).select("cohort_week", "weeks_since", "listeners", "active", (F.col("active") / F.col("listeners")).alias("retention"))


SESSION_GAP_SECONDS = 30 * 60


def listener_sessions(archive: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Listening sessions: a listener's plays split where the gap exceeds ``gap_seconds``.

    Plays are ordered by event time (then partition and offset). The work runs on
    (user_id, UTC day) partitions: the first play of a day compares against the last
    play of the listener's previous active day, taken from a small per-day table,
    and session numbers are a running count of session starts carried across days
    the same way. Sessions are then aggregated map-side, so a heavy listener or an
    endless session never sits in one task.
    """
    plays = archive.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "_day", F.to_date("ts")
    )
    plays = plays.repartition("user_id", "_day")
    per_day = Window.partitionBy("user_id", "_day").orderBy("ts", "partition", "offset")
    plays = plays.withColumn("_prev", F.lag("ts").over(per_day))

    def gap_over(later: Column, earlier: Column) -> Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000) > gap_seconds

    # One small table per (user, day): its first and last play and the session
    # starts inside it; the carry across days (previous day's last play, starts
    # before the day) is a window over that table alone.
    days = plays.groupBy("user_id", "_day").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count_if(F.col("_prev").isNotNull() & gap_over(F.col("ts"), F.col("_prev"))).alias("_inner"),
    )
    earlier = Window.partitionBy("user_id").orderBy("_day")
    prev_last = F.lag("_last").over(earlier)
    days = days.withColumn("_prev_day_last", prev_last).withColumn(
        "_n", F.col("_inner") + (F.col("_prev_day_last").isNull() | gap_over(F.col("_first"), F.col("_prev_day_last"))).cast("long")
    )
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "_day", "_prev_day_last", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    plays = plays.join(days, ["user_id", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    plays = plays.withColumn("_start", (prev.isNull() | gap_over(F.col("ts"), prev)).cast("int"))
    running = per_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = plays.withColumn("session", (F.col("_before") + F.sum("_start").over(running)).cast("long"))
    return numbered.groupBy("user_id", "session").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("track_id").alias("tracks"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("long").alias("listened_ms"),
    )
