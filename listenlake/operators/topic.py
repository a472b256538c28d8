"""Operators over message-log records: decoding, flattening, validation, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.messages import bytes_text, decode_value, is_json, looks_like_object
from listenlake.functions.times import parse_iso_instant, whole_seconds_between
from listenlake.schemas import PLAY_MESSAGE, RECOMMENDATION_MESSAGE

ARCHIVE_COLUMNS = [
    "user_id",
    "track_id",
    "artist_id",
    "ts",
    "duration_ms",
    "title",
    "artist_name",
    "release_date",
]


def decode_plays(records: DataFrame) -> DataFrame:
    """One row per record with the play message fields decoded from its value.

    Keeps every record; undecodable values give null fields. ``key`` is the record
    key as text.
    """
    m = decode_value(F.col("value"), PLAY_MESSAGE).alias("m")
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("appended_at"),
        bytes_text(F.col("key")).alias("key"),
        F.col("value"),
        m,
    ).select(
        "topic",
        "partition",
        "offset",
        "appended_at",
        "key",
        "value",
        F.col("m.user_id").alias("user_id"),
        F.col("m.track_id").alias("track_id"),
        F.col("m.artist_id").alias("artist_id"),
        F.col("m.timestamp").alias("timestamp"),
        F.col("m.duration_ms").alias("duration_ms"),
        F.col("m.metadata.title").alias("title"),
        F.col("m.metadata.album.name").alias("album_name"),
        F.col("m.metadata.album.id").alias("album_id"),
        F.col("m.metadata.artist_name").alias("artist_name"),
        F.col("m.metadata.release_date").alias("release_date"),
    )


DECODED_COLUMNS = [
    "partition",
    "offset",
    "key",
    "user_id",
    "track_id",
    "artist_id",
    "timestamp",
    "duration_ms",
    "title",
    "album_name",
    "album_id",
    "artist_name",
    "release_date",
]


def decode_topic(records: DataFrame) -> DataFrame:
    """Typed play fields of every record, undecodable ones included."""
    return decode_plays(records).select(*DECODED_COLUMNS)


def decode_recommendations(records: DataFrame) -> DataFrame:
    m = decode_value(F.col("value"), RECOMMENDATION_MESSAGE).alias("m")
    return records.select("partition", "offset", m).select(
        "partition",
        "offset",
        F.col("m.user_id").alias("user_id"),
        F.col("m.recommendations").alias("recommendations"),
        F.col("m.timestamp").alias("timestamp"),
    )


def event_times(records: DataFrame) -> DataFrame:
    """Event time of each play message as an instant, and its lag behind the append time."""
    d = decode_plays(records)
    ts = parse_iso_instant(F.col("timestamp"))
    return d.select(
        "topic",
        "partition",
        "offset",
        "user_id",
        F.col("timestamp").alias("raw"),
        ts.alias("ts"),
        whole_seconds_between(F.col("appended_at"), ts).alias("lag_seconds"),
    )


def flatten(decoded: DataFrame) -> DataFrame:
    """The eight archive columns of decoded play messages; the album is dropped."""
    return decoded.select(
        "partition",
        "offset",
        "user_id",
        "track_id",
        "artist_id",
        parse_iso_instant(F.col("timestamp")).alias("ts"),
        "duration_ms",
        "title",
        "artist_name",
        "release_date",
    )


def flatten_plays(records: DataFrame) -> DataFrame:
    """Archive rows of play records; filters nothing."""
    return flatten(decode_plays(records))


def belongs_to(account: str) -> Column:
    """Whether a record is the account's: by the user id in its value or, without one, by its key.

    Such a key is the account, a hyphen and a readable time. Never null.
    """
    user, key = decode_value(F.col("value"), PLAY_MESSAGE).getField("user_id"), bytes_text(F.col("key"))
    keyed = key.startswith(f"{account}-") & parse_iso_instant(F.substring(key, len(account) + 2, 1 << 30)).isNotNull()
    return F.coalesce(F.when(user.isNotNull(), user == account).otherwise(keyed), F.lit(False))


def undecodable_messages(records: DataFrame) -> DataFrame:
    """Records whose value is missing, not UTF-8 JSON, or JSON that is not an object."""
    text = bytes_text(F.col("value"))
    problem = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~is_json(text), F.lit("not_json"))
        .when(~looks_like_object(text), F.lit("not_object"))
    )
    return (
        records.select(
            "topic",
            "partition",
            "offset",
            problem.alias("problem"),
            bytes_text(F.col("key")).alias("key"),
            text.alias("raw"),
        )
        .where(F.col("problem").isNotNull())
    )


def late_messages(records: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per topic and listener: records later than ``threshold_seconds`` behind their event time."""
    t = event_times(records).where(F.col("ts").isNotNull())
    is_late = F.col("lag_seconds") > threshold_seconds
    return (
        t.groupBy("topic", "user_id")
        .agg(
            F.count_if(is_late).alias("late"),
            F.max(F.when(is_late, F.col("lag_seconds"))).alias("max_lag_seconds"),
            F.count(F.lit(1)).alias("total"),
        )
        .where(F.col("late") > 0)
    )


def peek_topic(records: DataFrame, n: int = 5) -> DataFrame:
    """The first n records of each topic by offset, ties by partition."""
    w = Window.partitionBy("topic").orderBy("offset", "partition")
    return (
        records.select(
            "topic",
            "partition",
            "offset",
            bytes_text(F.col("key")).alias("key"),
            bytes_text(F.col("value")).alias("value"),
        )
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("topic", "rank", "partition", "offset", "key", "value")
    )


_PARTITION_SPAN = 1 << 32


def message_copies(records: DataFrame) -> DataFrame:
    """Distinct messages (exact key and value bytes) with their first copy and copy count.

    Input may already carry a ``copies`` column (a previous merge); counts add up.
    """
    if "copies" not in records.columns:
        records = records.withColumn("copies", F.lit(1).cast("long"))
    # The first copy is the least (offset, partition). Log partitions are small
    # non-negative ints, so the pair packs exactly into one decimal(38,0) number;
    # a min over a number keeps the aggregation hash-based and combined map-side,
    # where a min over a struct would sort every record by its key and value bytes.
    first = F.min(F.col("offset").cast("decimal(38,0)") * F.lit(_PARTITION_SPAN) + F.col("partition"))
    first_partition = F.pmod(F.col("first"), F.lit(_PARTITION_SPAN))
    return (
        records.where(F.col("value").isNotNull())
        .groupBy(F.col("key"), F.col("value"))
        .agg(first.alias("first"), F.sum("copies").alias("copies"))
        .select(
            first_partition.cast("int").alias("partition"),
            ((F.col("first") - first_partition) / F.lit(_PARTITION_SPAN)).cast("long").alias("offset"),
            "copies",
            "key",
            "value",
        )
    )


def _decode_keep(df: DataFrame, extra: list[str]) -> DataFrame:
    m = decode_value(F.col("value"), PLAY_MESSAGE).alias("m")
    return df.select("partition", "offset", *extra, m).select(
        "partition",
        "offset",
        *extra,
        F.col("m.user_id").alias("user_id"),
        F.col("m.track_id").alias("track_id"),
        F.col("m.artist_id").alias("artist_id"),
        F.col("m.timestamp").alias("timestamp"),
        F.col("m.duration_ms").alias("duration_ms"),
        F.col("m.metadata.title").alias("title"),
        F.col("m.metadata.artist_name").alias("artist_name"),
        F.col("m.metadata.release_date").alias("release_date"),
    )


def archive_dedup(records: DataFrame) -> DataFrame:
    """One row per distinct message: first copy's position, copy count and archive fields."""
    return distinct_plays(records).drop("artist_id")


def distinct_plays(records: DataFrame) -> DataFrame:
    """`archive_dedup` with the primary artist's id."""
    msgs = message_copies(records)
    d = _decode_keep(msgs, ["copies"])
    return d.select(
        "partition",
        "offset",
        "copies",
        "user_id",
        "track_id",
        "artist_id",
        parse_iso_instant(F.col("timestamp")).alias("ts"),
        "duration_ms",
        "title",
        "artist_name",
        "release_date",
    )
