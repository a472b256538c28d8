"""Shaping rows into message-log records (key, value) for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.messages import encode_json


def play_value(plays_columns: list[str]):
    """The play message struct of an ingest row, every key present.

    The album is null when the entry had none (``has_album`` false, or both album
    fields null when the flag is absent).
    """
    present = F.col("has_album") if "has_album" in plays_columns else F.col("album_name").isNotNull() | F.col("album_id").isNotNull()
    album = F.when(present, F.struct(F.col("album_name").alias("name"), F.col("album_id").alias("id")))
    return F.struct(
        "user_id",
        "track_id",
        "artist_id",
        F.col("local_time").alias("timestamp"),
        "duration_ms",
        F.struct(
            "title",
            album.alias("album"),
            "artist_name",
            "release_date",
        ).alias("metadata"),
    )


def play_messages(plays: DataFrame) -> DataFrame:
    """Keyed UTF-8 JSON play messages, nulls written out, one per ingest row."""
    return plays.select(
        "user_id",
        "seq",
        F.encode(F.col("key"), "UTF-8").alias("key"),
        encode_json(play_value(plays.columns)).alias("value"),
    )


def recommendation_messages(records: DataFrame) -> DataFrame:
    """Recommendation records as keyless JSON messages."""
    value = F.struct("user_id", "recommendations", "timestamp")
    return records.select("user_id", "seq", F.lit(None).cast("binary").alias("key"), encode_json(value).alias("value"))
