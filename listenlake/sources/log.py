"""Message-log transport: Kafka when it is available, otherwise Parquet folders.

Both carry Kafka's record columns (key, value, topic, partition, offset,
timestamp, timestampType), so every operator reads the same shape either way.
A Parquet "topic" is a folder of files; a stream picks new files up in order of
their modification time, and the file sink's log makes appends exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.sequence import number_rows
from listenlake.schemas import TOPIC_RECORD
from listenlake.sources.tables import as_instants, newest_part, read_if_there, stream_table

#: How much one micro-batch reads, so that a backlog is worked off in bounded steps.
BATCH_BYTES = 512 << 20
BATCH_RECORDS = 5_000_000
#: Folder beside a topic's batches with the next offset of each log partition; readers of the topic skip it.
ENDS = "_ends"
SLOTS = 4096
SLOT_MESSAGES = 1 << 16


def read_log_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    topics: list[str] | None = None,
) -> DataFrame:
    """Records of a Parquet topic folder as a stream, from the earliest file.

    A micro-batch takes ``files_per_batch`` files or, by default, files of about ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    df = as_instants(reader.parquet(folder))
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def read_landed_log(spark: SparkSession, data_dir: str, topics: list[str]) -> DataFrame:
    """Records of the given topics in the landed log table as a stream."""
    reader = spark.readStream.schema(TOPIC_RECORD).option("maxBytesPerTrigger", BATCH_BYTES)
    return stream_table(reader, data_dir, "topic_records").where(F.col("topic").isin(topics))


def read_kafka_stream(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Records of Kafka topics as a stream, from the earliest offset.

    Offsets that the broker no longer holds (retention, compaction) are skipped
    instead of failing the query.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .option("maxOffsetsPerTrigger", BATCH_RECORDS)
        .load()
    )


def publish(messages: DataFrame, folder: str, topic: str, batch: int | None = None, partitions: int = 12) -> None:
    """Write messages to a Parquet topic folder as log records.

    ``messages`` holds user_id, seq (their order within an account), key and value. An
    account's messages stand in one log partition in order of seq. Offsets go on without gaps
    from the ledger in ``_ends``, which has each log partition's next offset after every batch, so no
    published message is read. ``batch`` numbers the batches of a stream from 0; by default it is the
    next one. A batch that was not entered in the ledger is overwritten by its repetition.
    """
    spark = messages.sparkSession
    ledger = f"{folder}/{ENDS}"
    if batch is None:
        last, ends = newest_part(spark, ledger, "batch")
        batch = 0 if ends is None else last + 1
    else:
        ends = read_if_there(spark, f"{ledger}/batch={batch - 1}")
    if ends is None:
        ends = spark.createDataFrame([], "partition int, end long")
    ends = {r.partition: r.end for r in ends.collect()}  # one row for each log partition
    placed = messages.withColumn("partition", F.pmod(F.hash("user_id"), F.lit(partitions)).cast("int"))
    # Accounts of a partition are numbered in slots, so that no task holds a whole partition.
    slot = F.pmod(F.xxhash64("user_id"), F.lit(SLOTS)) * F.lit(1 << 40) + F.floor(F.col("seq") / F.lit(SLOT_MESSAGES))
    numbered = number_rows(placed, ["partition"], [F.col("seq"), F.col("user_id")], slot, "_n")
    start = F.lit(0)
    for partition, end in ends.items():
        start = F.when(F.col("partition") == partition, F.lit(end)).otherwise(start)
    numbered.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (start + F.col("_n") - 1).cast("long").alias("offset"),
        F.current_timestamp().cast("timestamp_ntz").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    written = spark.read.parquet(f"{folder}/batch={batch}").groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    ends |= {r.partition: r.end for r in written.collect()}
    spark.createDataFrame(list(ends.items()), "partition int, end long").coalesce(1).write.mode("overwrite").parquet(f"{ledger}/batch={batch}")


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """All records that a Kafka topic holds now."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return reader.option("failOnDataLoss", "false").load()


def send(messages: DataFrame, folder: str, topic: str, servers: str | None = None, partitions: int = 12) -> None:
    """Publish messages to Kafka where brokers are named, else to the topic's folder below ``folder``."""
    if servers:
        write_kafka(messages, servers, topic)
    else:
        publish(messages, f"{folder}/{topic}", topic, partitions=partitions)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Produce keyed messages to a Kafka topic; the broker assigns offsets."""
    (
        messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
