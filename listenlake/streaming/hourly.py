"""Plays and listening time per track and hour, kept current beside the archive.

A play counts in the hour it happened, however late its message arrives. A micro-batch adds its
counts to the hours it touches (see ``keyed``), so its cost does not grow with the table, and a
batch that is repeated after a failure starts again from what its predecessor left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.operators.topic import decode_plays, flatten
from listenlake.sources.tables import ENRICHED_PLAYS
from listenlake.streaming.keyed import KeyedState
from listenlake.streaming.windows import started

KEYS = ["hour", "track_id"]
COUNTS = ["plays", "listened_ms"]


def _table(spark: SparkSession, folder: str) -> KeyedState:
    return KeyedState(spark, folder, "hour", "hour timestamp, track_id string, plays long, listened_ms long")


def hourly_counts(records: DataFrame) -> DataFrame:
    """(hour, track_id, plays, listened_ms) of enriched play records; those without a track or time are left out."""
    plays = flatten(decode_plays(records.where(F.col("topic") == ENRICHED_PLAYS))).where("track_id is not null and ts is not null")
    return plays.groupBy(F.date_trunc("hour", "ts").alias("hour"), "track_id").agg(F.count("*").alias("plays"), F.coalesce(F.sum("duration_ms"), F.lit(0)).alias("listened_ms"))


def start_hourly_plays(records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table in ``out_dir`` current with the enriched play topic."""
    table = _table(records.sparkSession, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = hourly_counts(batch).persist()
        merged = table.before(batch_id, new).unionByName(new).groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in COUNTS))
        table.save(batch_id, merged)
        new.unpersist()

    return started(records, write, checkpoint_dir, available_now)


def read_hourly_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as it stands."""
    return _table(spark, out_dir).latest()
