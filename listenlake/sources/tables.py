"""Batch scans of the landed tables.

Tables are named ``<name>.parquet`` in one folder, each a Parquet file or a folder of them. Their timestamps
are stored without a zone marker and hold UTC; they are read as instants.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import TimestampNTZType
from pyspark.sql.utils import AnalysisException

RAW_PLAYS = "listening_events"
ENRICHED_PLAYS = "listening_events_enriched"
RECOMMENDATIONS = "song_recommendations"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Read zone-less timestamp columns as UTC instants (session zone UTC)."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return as_instants(spark.read.parquet(table_path(data_dir, name)))


def stream_table(reader: DataStreamReader, data_dir: str, name: str) -> DataFrame:
    """A table as a stream of its files; ``reader`` has the schema.

    The path is given as a pattern, as Spark does not stream a path that is itself a file.
    """
    pattern = table_path(data_dir, name).removesuffix("t") + "[t]"
    return as_instants(reader.option("recursiveFileLookup", "true").parquet(pattern))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None when there is none yet; an unreadable one is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_part(spark: SparkSession, folder: str, name: str, before: int | None = None) -> tuple[int, DataFrame | None]:
    """(n, table) of the highest ``<folder>/<name>=<n>``, optionally below ``before``; (0, None) without any.

    The number comes from the names of the files, so older parts are listed but never read.
    """
    parts = read_if_there(spark, folder)
    if parts is None:
        return 0, None
    numbers = {int(n) for path in parts.inputFiles() for n in re.findall(rf"/{name}=(\d+)/", path)}
    numbers = {n for n in numbers if before is None or n < before}
    if not numbers:
        return 0, None
    return max(numbers), spark.read.parquet(f"{folder}/{name}={max(numbers)}")


def read_topic(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Message-log records, optionally of the given topics only (pushed to the scan)."""
    df = read_table(spark, data_dir, "topic_records")
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_history")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_catalog")


def read_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_cursors")
