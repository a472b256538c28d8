"""Recent-plays and recent-recommendations views kept current from the message log.

Every micro-batch merges its new records into the previous snapshot and writes the
listeners it touched to a new folder named by the batch id; the rest of the snapshot stays in
the folders of earlier batches (see ``keyed``). Snapshots survive restarts, and a replayed batch overwrites
its own folder. A snapshot holds at most ``n`` rows per listener and view, so a batch reads and
writes in proportion to the listeners it touches, however much history there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.operators.topic import decode_plays
from listenlake.operators.views import nonempty_recommendations
from listenlake.sources.tables import RAW_PLAYS, RECOMMENDATIONS
from listenlake.streaming.keyed import KeyedState

VIEW_SIZES = {"plays": 100, "recommendations": 10}
SNAPSHOT_COLUMNS = ["view", "user_id", "rank", "offset", "partition"]


def view_rows(records: DataFrame) -> DataFrame:
    """Candidate rows of both views: (view, user_id, partition, offset)."""
    plays = (
        decode_plays(records.where(F.col("topic") == RAW_PLAYS))
        .where(F.col("user_id").isNotNull())
        .select(F.lit("plays").alias("view"), "user_id", "partition", "offset")
    )
    recs = nonempty_recommendations(records.where(F.col("topic") == RECOMMENDATIONS)).select(
        F.lit("recommendations").alias("view"), "user_id", "partition", "offset"
    )
    return plays.unionByName(recs)


def merge_snapshot(previous: DataFrame | None, new_rows: DataFrame, sizes: dict[str, int] = VIEW_SIZES) -> DataFrame:
    """Newest ``sizes[view]`` rows per (view, user_id) by offset, rank 1 the newest."""
    rows = new_rows.select("view", "user_id", "partition", "offset")
    if previous is not None:
        rows = rows.unionByName(previous.select("view", "user_id", "partition", "offset")).dropDuplicates(
            ["view", "user_id", "partition", "offset"]
        )
    limit = F.coalesce(*[F.when(F.col("view") == v, F.lit(n)) for v, n in sizes.items()])
    w = Window.partitionBy("view", "user_id").orderBy(F.col("offset").desc(), F.col("partition").desc())
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= limit)
        .select(*SNAPSHOT_COLUMNS)
    )


def _snapshots(spark: SparkSession, snapshot_dir: str) -> KeyedState:
    return KeyedState(spark, snapshot_dir, "user_id", "view string, user_id string, rank int, offset long, partition int")


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The newest snapshot in ``snapshot_dir``, of all listeners."""
    return _snapshots(spark, snapshot_dir).latest()


def start_views(
    records: DataFrame, snapshot_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    rows = view_rows(records)
    snapshots = _snapshots(records.sparkSession, snapshot_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        previous = snapshots.before(batch_id, batch)
        snapshots.save(batch_id, merge_snapshot(previous, batch))
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
