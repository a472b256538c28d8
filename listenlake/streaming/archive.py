"""Streaming archive and enricher over the play topics.

Both are stateless per record, so they run as plain append-mode queries: the
checkpoint holds the source offsets and the Parquet sink's own log makes each
file commit exactly-once, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.messages import encode_json, is_json_object
from listenlake.operators.enrich import catalog_durations
from listenlake.operators.topic import decode_plays, flatten
from listenlake.sources.tables import ENRICHED_PLAYS, RAW_PLAYS


def start_archive(
    records: DataFrame,
    archive_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    topic: str = ENRICHED_PLAYS,
) -> StreamingQuery:
    """Append the eight archive columns of every enriched play record to Parquet.

    Late, republished and undecodable records are all kept, as in the batch archive.
    """
    rows = flatten(decode_plays(records.where(F.col("topic") == topic)))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", archive_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def enriched_messages(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw play records re-published with catalog duration and release date.

    The catalog is a static table joined to the stream; it has one row per track,
    so each record gives exactly one message. Records whose value does not decode
    pass unchanged, so their decoded fields stay null.
    """
    durations = catalog_durations(catalog).select(
        F.col("track_id").alias("_track"),
        F.col("duration_ms").alias("_duration_ms"),
        F.col("release_date").alias("_release_date"),
    )
    d = decode_plays(records.where(F.col("topic") == RAW_PLAYS))
    j = d.join(durations, d["track_id"] == durations["_track"], "left")
    message = F.struct(
        "user_id",
        "track_id",
        "artist_id",
        "timestamp",
        F.col("_duration_ms").alias("duration_ms"),
        F.struct(
            "title",
            F.when(
                F.col("album_name").isNotNull() | F.col("album_id").isNotNull(),
                F.struct(F.col("album_name").alias("name"), F.col("album_id").alias("id")),
            ).alias("album"),
            "artist_name",
            F.col("_release_date").alias("release_date"),
        ).alias("metadata"),
    )
    value = F.when(is_json_object(F.col("value").cast("string")), encode_json(message)).otherwise(F.col("value"))
    return j.select(
        F.encode(F.col("key"), "UTF-8").alias("key"),
        value.alias("value"),
        "partition",
        "offset",
    )


def start_enricher(
    records: DataFrame,
    catalog: DataFrame,
    topic_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish enriched messages to a Parquet topic folder, keeping keys and positions."""
    out = enriched_messages(records, catalog).select(
        "key",
        "value",
        F.lit(ENRICHED_PLAYS).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.current_timestamp().cast("timestamp_ntz").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", topic_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
