"""Catalog lookup: duration and release date of a track, joined onto plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.numbers import whole_seconds
from listenlake.operators.topic import decode_plays


def catalog_durations(catalog: DataFrame) -> DataFrame:
    """Per track: duration in ms and release date, or a failed lookup.

    A null microformat fails; a null length counts as 0 seconds; a length that is
    not an optional sign and digits (surrounding white space allowed) fails. A
    failed lookup has null duration and release date.
    """
    length = F.col("microformat.lengthSeconds")
    seconds = F.when(length.isNull(), F.lit(0).cast("bigint")).otherwise(whole_seconds(length))
    ok = F.col("microformat").isNotNull() & seconds.isNotNull()
    return catalog.select(
        "track_id",
        F.when(ok, seconds * 1000).alias("duration_ms"),
        F.when(ok, F.col("microformat.releaseDate")).alias("release_date"),
        ok.alias("lookup_ok"),
        F.when(F.col("microformat").isNull(), F.lit("failed"))
        .when(length.isNull(), F.lit("no_length"))
        .when(seconds.isNull(), F.lit("failed"))
        .otherwise(F.lit("ok"))
        .alias("outcome"),
    )


def lookup(plays: DataFrame, catalog: DataFrame, track_col: str = "track_id") -> DataFrame:
    """Left-join catalog durations onto ``plays``; every play is kept.

    Adds ``lookup_duration_ms``, ``lookup_release_date`` and ``matched``. The
    catalog has one row per track, so the row count is unchanged. The planner
    broadcasts the catalog only when its measured size is under the threshold.
    """
    durations = catalog_durations(catalog).select(
        F.col("track_id").alias("_track"),
        F.col("duration_ms").alias("lookup_duration_ms"),
        F.col("release_date").alias("lookup_release_date"),
        F.col("lookup_ok").alias("_ok"),
    )
    joined = plays.join(durations, plays[track_col] == durations["_track"], "left")
    return joined.withColumn("matched", F.coalesce(F.col("_ok"), F.lit(False))).drop("_track", "_ok")


def enrich_plays(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw play records with duration and release date from the catalog."""
    d = decode_plays(records)
    return lookup(d, catalog).select(
        "partition",
        "offset",
        "user_id",
        "track_id",
        F.col("lookup_duration_ms").alias("duration_ms"),
        F.col("lookup_release_date").alias("release_date"),
        "matched",
    )


def enrichment_gaps(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Entries and distinct tracks per lookup outcome (no_row, failed, no_length, ok)."""
    outcomes = catalog_durations(catalog).select(F.col("track_id").alias("_track"), "outcome")
    j = entries.select("videoId").join(outcomes, F.col("videoId") == F.col("_track"), "left")
    return j.groupBy(F.coalesce(F.col("outcome"), F.lit("no_row")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("videoId").alias("tracks")
    )
