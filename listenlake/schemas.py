"""Declared record shapes: every JSON message is read with one of these."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ALBUM = StructType([StructField("name", StringType()), StructField("id", StringType())])

ARTIST = StructType(
    [StructField("artistId", StringType()), StructField("name", StringType())]
)

# A play message as published on the raw and enriched play topics.
PLAY_MESSAGE = StructType(
    [
        StructField("user_id", StringType()),
        StructField("track_id", StringType()),
        StructField("artist_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("duration_ms", LongType()),
        StructField(
            "metadata",
            StructType(
                [
                    StructField("title", StringType()),
                    StructField("album", ALBUM),
                    StructField("artist_name", StringType()),
                    StructField("release_date", StringType()),
                ]
            ),
        ),
    ]
)

# A recommendation message; user_id is absent from older records.
RECOMMENDATION_MESSAGE = StructType(
    [
        StructField("user_id", StringType()),
        StructField("recommendations", StringType()),
        StructField("timestamp", StringType()),
    ]
)

# Message-log records as a log source hands them over (Kafka's column layout).
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Landed history snapshots, one row per entry.
HISTORY_ENTRY = StructType(
    [
        StructField("user_id", StringType()),
        StructField("poll_id", LongType()),
        StructField("polled_at", TimestampNTZType()),
        StructField("pos", IntegerType()),
        StructField("time", StringType()),
        StructField("videoAddedTime", StringType()),
        StructField("timestamp", StringType()),
        StructField("videoId", StringType()),
        StructField("title", StringType()),
        StructField("album", ALBUM),
        StructField("artists", ArrayType(ARTIST)),
    ]
)

CURSOR = StructType(
    [
        StructField("user_id", StringType()),
        StructField("last_ts", TimestampNTZType()),
        StructField("saved_at", TimestampNTZType()),
    ]
)

# Issue-tracker exports: issues, workflow runs and the artifacts they uploaded.
ISSUE = StructType(
    [
        StructField("repo", StringType()),
        StructField("number", LongType()),
        StructField("title", StringType()),
        StructField("state", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("labels", ArrayType(StructType([StructField("name", StringType())]))),
        StructField("pull_request", StringType()),
    ]
)

RUN = StructType(
    [
        StructField("repo", StringType()),
        StructField("run_id", LongType()),
        StructField("workflow", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("conclusion", StringType()),
    ]
)

ARTIFACT = StructType(
    [
        StructField("repo", StringType()),
        StructField("run_id", LongType()),
        StructField("artifact_id", LongType()),
        StructField("name", StringType()),
        StructField("archive_download_url", StringType()),
        StructField("size_in_bytes", LongType()),
        StructField("expired", BooleanType()),
    ]
)

TELEMETRY_RECORD = StructType(
    [
        StructField("tokenUsage", StructType([StructField("totalTokens", StringType())])),
        StructField("commentCount", StringType()),
        StructField("loopCount", StringType()),
    ]
)

__all__ = [
    "ALBUM",
    "ARTIFACT",
    "ARTIST",
    "CURSOR",
    "HISTORY_ENTRY",
    "ISSUE",
    "PLAY_MESSAGE",
    "RECOMMENDATION_MESSAGE",
    "RUN",
    "TELEMETRY_RECORD",
    "TOPIC_RECORD",
]
