"""A table in day partitions whose days are replaced whole.

``<table>/days/day=<date>/run=<id>`` holds what one run wrote for a day, and
``<table>/_commits/v=<n>`` names the days that a run replaced. A commit is one file, so it appears at
once: readers see a day before or after a run, never a mix, and what a stopped run left behind is
never read. One run at a time may write to a table.

Replaced folders stay for readers that still use them; `replaced_folders` lists them for clean-up.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.sources.tables import newest_part, read_if_there

COMMITS = "_commits"
#: A day gets one file for every so many rows; plays take 16 bytes or more, so a day under 128 MB is one file.
ROWS_PER_FILE = 8_000_000


def new_run() -> str:
    return f"w{uuid.uuid4().hex}"


def _folder(table: str, day: date | None, run: str) -> str:
    return f"{table}/days/day={'__HIVE_DEFAULT_PARTITION__' if day is None else day}/run={run}"


def _commits(spark: SparkSession, table: str) -> DataFrame:
    """Every (v, day, run) committed so far; the run is null where a day was emptied."""
    commits = read_if_there(spark, f"{table}/{COMMITS}")
    return spark.createDataFrame([], "v int, day date, run string") if commits is None else commits.select("v", "day", "run")


def committed_runs(spark: SparkSession, table: str) -> DataFrame:
    return _commits(spark, table).where("run is not null").select("run").distinct()


def _current(spark: SparkSession, table: str) -> DataFrame:
    return _commits(spark, table).groupBy("day").agg(F.max_by("run", "v").alias("run")).where("run is not null")


def read_days(spark: SparkSession, table: str, days: Collection[date | None] | None = None) -> DataFrame | None:
    """The table's rows with their ``day``, optionally of some days only; None when there are none.

    A filter on ``day`` reads only the folders of those days.
    """
    current = _current(spark, table).collect()  # one row for each calendar day
    folders = [_folder(table, r.day, r.run) for r in current if days is None or r.day in days]
    if not folders:
        return None
    rows = spark.read.option("basePath", f"{table}/days").parquet(*folders)
    return rows.withColumn("day", F.col("day").cast("date")).drop("run")


def replace_days(rows: DataFrame, table: str, days: Collection[date | None], run: str | None = None) -> None:
    """Make ``rows`` (with a column ``day``) the whole content of the given days; others stay.

    A day without rows is emptied.
    """
    spark, run = rows.sparkSession, run or new_run()
    sizes = {r.day: r["count"] for r in rows.groupBy("day").count().collect()}  # one row for each calendar day
    if not set(sizes) <= set(days):
        raise ValueError("rows outside the days to replace")
    if sizes:
        pieces = spark.createDataFrame([(d, math.ceil(n / ROWS_PER_FILE)) for d, n in sizes.items()], "_day date, _pieces int")
        spread = rows.join(F.broadcast(pieces), F.col("day").eqNullSafe(F.col("_day")))
        piece = F.pmod(F.xxhash64(*rows.columns), F.col("_pieces"))
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(sum(sizes.values()) / ROWS_PER_FILE))
        written = spread.repartition(tasks, "day", piece).select(*rows.columns, F.lit(run).alias("run"))
        written.write.mode("append").partitionBy("day", "run").parquet(f"{table}/days")
    last, _ = newest_part(spark, f"{table}/{COMMITS}", "v")
    commit = spark.createDataFrame([(d, run if d in sizes else None) for d in days], "day date, run string")
    commit.coalesce(1).write.parquet(f"{table}/{COMMITS}/v={last + 1}")


def day_files(spark: SparkSession, table: str) -> DataFrame:
    """Rows (``plays``) and data files of each day."""
    rows = read_days(spark, table)
    if rows is None:
        return spark.createDataFrame([], "day date, plays long, files long")
    return rows.select("day", F.input_file_name().alias("file")).groupBy("day").agg(F.count("*").alias("plays"), F.countDistinct("file").alias("files"))


def replaced_folders(spark: SparkSession, table: str) -> DataFrame:
    """Folders of earlier states of a day, which new readers no longer use."""
    written, current = _commits(spark, table).where("run is not null"), _current(spark, table).withColumnRenamed("run", "_run")
    old = written.join(current.withColumnRenamed("day", "_day"), F.col("day").eqNullSafe(F.col("_day")) & (F.col("run") == F.col("_run")), "left_anti")
    day = F.coalesce(F.col("day").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    return old.select(F.concat(F.lit(f"{table}/days/day="), day, F.lit("/run="), F.col("run")).alias("folder"))
