"""Streams over a listener's messages in order: count windows and a numbered feed.

Spark does not allow row-count window frames on a stream, so each micro-batch is numbered and
windowed as a table, going on from a small state for each listener (see ``keyed``): the last
offset seen, the number of messages so far and, for windows, the last ``n - 1`` labels. The work
on a batch is spread over offset ranges and positions, not listeners, so a listener with much of
the traffic does not end up in one task. Records at or before the last one seen are
replays and are ignored. State and output of a batch are overwritten when it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.operators.recommend import OFFSET_BUCKET, WINDOW, listener_plays
from listenlake.operators.sequence import number_rows, trailing_values
from listenlake.operators.views import nonempty_recommendations, number_recommendations
from listenlake.streaming.keyed import KeyedState

WINDOW_COLUMNS = ["partition", "offset", "user_id", "position", "history"]
FEED_COLUMNS = ["user_id", "position", "partition", "offset", "recommendations", "timestamp"]
STATE = "who string, last_offset long, last_partition int, position long, recent array<string>"


def numbered_after(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Number each key's new rows by (offset, partition), going on from its state; ``who`` is the key."""
    known = state.select("who", "last_offset", "last_partition", F.col("position").alias("_before"))
    seen = F.struct("offset", "partition") <= F.struct("last_offset", "last_partition")
    new = rows.dropDuplicates(["who", "offset", "partition"]).join(known, "who", "left").where(F.col("last_offset").isNull() | ~seen)
    order = [F.col("offset"), F.col("partition")]
    numbered = number_rows(new, ["who"], order, F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)), "_n")
    return numbered.withColumn("position", F.coalesce("_before", F.lit(0)) + F.col("_n")).drop("_n", "_before", "last_offset", "last_partition")


def next_state(state: DataFrame, rows: DataFrame, recent: Column) -> DataFrame:
    """The state after a batch: each key's row with the highest position, old or new."""
    new = rows.select("who", F.col("offset").alias("last_offset"), F.col("partition").cast("int").alias("last_partition"), "position", recent.alias("recent"))
    newest = F.max_by(F.struct("last_offset", "last_partition", "position", "recent"), "position")
    return state.unionByName(new).groupBy("who").agg(newest.alias("_s")).select("who", "_s.*")


def extended_windows(plays: DataFrame, state: DataFrame, n: int) -> DataFrame:
    """For each new play, its listener's last labels up to it, at most n; ``state`` has the ones before."""
    new = numbered_after(plays.withColumn("who", F.col("user_id")), state).select("who", "partition", "offset", "user_id", "position", "label")
    earlier = state.select("who", "position", F.posexplode("recent").alias("_i", "label"), F.size("recent").alias("_held"))
    earlier = earlier.select("who", (F.col("position") - F.col("_held") + F.col("_i") + 1).alias("position"), "label")
    rows = new.unionByName(earlier, allowMissingColumns=True)
    return trailing_values(rows, ["who"], "position", F.col("label"), n, "history").where(F.col("offset").isNotNull())


def window_writer(
    spark: SparkSession, folder: str, n: int, use: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """A batch function that hands each batch's full windows to ``use``, once, and keeps the state in ``folder``."""
    states = KeyedState(spark, folder, "who", STATE)

    def write(batch: DataFrame, batch_id: int) -> None:
        plays = batch.persist()
        state = states.before(batch_id, plays.select(F.col("user_id").alias("who")))
        rows = extended_windows(plays, state, n).persist()
        use(rows.where(F.size("history") == n).select(*WINDOW_COLUMNS), batch_id)
        recent = F.slice("history", F.greatest(F.size("history") - n + 2, F.lit(1)), n - 1) if n > 1 else F.array().cast("array<string>")
        states.save(batch_id, next_state(state, rows, recent))
        rows.unpersist()
        plays.unpersist()

    return write


def started(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def play_labels(records: DataFrame) -> DataFrame:
    """What windows need of enriched play records."""
    return listener_plays(records).select("partition", "offset", "user_id", "label")


def start_windows(records: DataFrame, out_dir: str, checkpoint_dir: str, n: int = WINDOW, available_now: bool = True) -> StreamingQuery:
    """Write each listener's window of the last n labels for every play from the n-th on, to ``<out_dir>/batch=<id>``."""

    def use(windows: DataFrame, batch_id: int) -> None:
        windows.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    write = window_writer(records.sparkSession, f"{checkpoint_dir}/listeners", n, use)
    return started(play_labels(records), write, checkpoint_dir, available_now)


def read_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All windows written so far."""
    return spark.read.parquet(out_dir).select(*WINDOW_COLUMNS)


def start_feed(records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write non-empty recommendations, numbered per listener from 1 by offset, to ``<out_dir>/batch=<id>``.

    A listener's records lie in one log partition. Those without a user id lie in all of them,
    and partitions do not advance together: each has its own last offset, and their position
    stays null until the feed is read (see ``read_feed``).
    """
    states = KeyedState(records.sparkSession, f"{checkpoint_dir}/listeners", "who", STATE)
    who = F.coalesce(F.concat(F.lit("user "), "user_id"), F.concat(F.lit("partition "), F.col("partition").cast("string")))
    recs = nonempty_recommendations(records).select("partition", "offset", "user_id", "recommendations", "timestamp", who.alias("who"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state = states.before(batch_id, batch)
        rows = numbered_after(batch, state).persist()
        shown = rows.withColumn("position", F.when(F.col("user_id").isNotNull(), F.col("position")))
        shown.select(*FEED_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        states.save(batch_id, next_state(state, rows, F.lit(None).cast("array<string>")))
        rows.unpersist()
        batch.unpersist()

    return started(recs, write, checkpoint_dir, available_now)


def read_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written feed; records without a user id are numbered here, as one group by offset."""
    written = spark.read.parquet(out_dir).select(*FEED_COLUMNS)
    nobody = number_recommendations(written.where(F.col("user_id").isNull()).drop("position"))
    return written.where(F.col("user_id").isNotNull()).unionByName(nobody).drop("partition")
