"""Batch sinks: the play archive, merged tables, quarantines, report outputs.

Tables that are merged (the deduplicated archive, the cursor table) are written as
numbered versions ``<dir>/v=<n>``; a merge reads the newest complete version and
writes the next one, so readers never see a half-written table and a failed merge
leaves the previous version in place. Files under ``_``-prefixed folders are
ignored by Parquet readers of the table itself and hold ledgers of processed
log positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.topic import flatten_plays
from listenlake.sources.tables import newest_part, read_if_there

LEDGER = "_offsets"


def processed_offsets(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Highest processed offset per log partition (one row per partition)."""
    ledger = read_if_there(spark, f"{table_dir}/{LEDGER}")
    if ledger is None:
        return None
    return ledger.groupBy("topic", "partition").agg(F.max("offset").alias("_done"))


def unprocessed(records: DataFrame, done: DataFrame | None) -> DataFrame:
    """Records past the ledger's offset in their log partition.

    The ledger has one row per log partition, a size fixed by the log's layout, so
    it is broadcast.
    """
    if done is None:
        return records
    j = records.join(F.broadcast(done), ["topic", "partition"], "left")
    return j.where(F.col("_done").isNull() | (F.col("offset") > F.col("_done"))).drop("_done")


def record_offsets(records: DataFrame, table_dir: str) -> None:
    """Append the highest offset per log partition of ``records`` to the ledger."""
    records.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).write.mode("append").parquet(
        f"{table_dir}/{LEDGER}"
    )


def archive_append(spark: SparkSession, records: DataFrame, archive_dir: str) -> None:
    """Append the archive rows of play records not archived before.

    Rows keep (partition, offset). Records past the ledger are checked against the
    rows already in the archive at those offsets, so a run that stopped after
    writing rows but before its ledger entry is not archived twice.
    """
    done = processed_offsets(spark, archive_dir)
    todo = unprocessed(records, done)
    rows = flatten_plays(todo)
    archived = read_if_there(spark, archive_dir)
    if archived is not None:
        tail = archived.select("partition", "offset")
        if done is not None:
            floor = done.agg(F.min("_done")).first()[0]
            tail = tail.where(F.col("offset") > F.lit(floor))
        rows = rows.join(tail, ["partition", "offset"], "left_anti")
    rows.write.mode("append").parquet(archive_dir)
    record_offsets(todo, archive_dir)


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, DataFrame | None]:
    """(n, table) of the newest version of a versioned table; (0, None) when there is none."""
    return newest_part(spark, table_dir, "v")


def merge_messages(spark: SparkSession, records: DataFrame, table_dir: str) -> None:
    """Upsert play records into a table of distinct messages (exact key and value).

    Each message row keeps the log positions of its copies, so a merge is a set
    union: merging the same records again, or any subset, in any order, changes
    nothing. ``partition``/``offset`` are the lowest (offset, partition) copy and
    ``copies`` the number of positions. Copies of one message are republished
    duplicates, so a row's position list stays short.
    """
    n, current = latest_version(spark, table_dir)
    position = F.struct(F.col("offset"), F.col("partition"))
    fresh = records.where(F.col("value").isNotNull()).select("key", "value", F.array(position).alias("positions"))
    if current is not None:
        fresh = fresh.unionByName(current.select("key", "value", "positions"))
    merged = fresh.groupBy("key", "value").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("positions"))
    first = F.element_at("positions", 1)
    merged.select(
        first.getField("partition").alias("partition"),
        first.getField("offset").alias("offset"),
        F.size("positions").cast("long").alias("copies"),
        "key",
        "value",
        "positions",
    ).write.parquet(f"{table_dir}/v={n + 1}")


def merge_cursors(spark: SparkSession, advanced: DataFrame, cursor_dir: str, landed: DataFrame | None = None) -> None:
    """Write the next version of the cursor table: one row per account.

    ``advanced`` holds user_id, last_ts and advanced. Accounts it lacks stay, cursors never
    move back, and accounts whose cursor did not move keep their previous ``saved_at``.
    ``landed`` (user_id, last_ts, saved_at) stands in for the previous version of a new table.
    """
    n, current = latest_version(spark, cursor_dir)
    current = landed if current is None else current
    rows = advanced.select("user_id", "last_ts", "advanced")
    if current is not None:
        before = current.select("user_id", F.col("last_ts").alias("_prev_ts"), F.col("saved_at").alias("_prev_saved"))
        rows = rows.join(before, "user_id", "full")
    else:
        rows = rows.withColumns({"_prev_ts": F.lit(None).cast("timestamp"), "_prev_saved": F.lit(None).cast("timestamp")})
    moved = F.coalesce(F.col("advanced") & (F.col("_prev_ts").isNull() | (F.col("last_ts") > F.col("_prev_ts"))), F.lit(False))
    saved = F.when(moved | F.col("_prev_saved").isNull(), F.current_timestamp()).otherwise(F.col("_prev_saved"))
    rows.select("user_id", F.greatest("last_ts", "_prev_ts").alias("last_ts"), saved.alias("saved_at")).write.parquet(f"{cursor_dir}/v={n + 1}")


def append_rows(rows: DataFrame, folder: str) -> None:
    """Append rows to a Parquet folder; appending twice adds them twice."""
    rows.write.mode("append").parquet(folder)


def append_new(spark: SparkSession, rows: DataFrame, folder: str, keys: list[str]) -> None:
    """Append the rows whose (never null) keys the folder lacks, so that a rerun adds nothing."""
    there = read_if_there(spark, folder)
    if there is not None:
        rows = rows.join(there.select(*keys), keys, "left_anti")
    append_rows(rows, folder)


def write_summaries(report: DataFrame, folder: str) -> None:
    """Overwrite the JSON summary of every repository, one folder per repository."""
    summary_cols = [c for c in report.columns if c not in ("body", "issue_number")]
    report.select(*summary_cols).write.mode("overwrite").partitionBy("repo").json(folder)
