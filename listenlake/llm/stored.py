"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlake.session import run_dir

_REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _written(df: DataFrame, path: str, packed: bool) -> DataFrame:
    """Write a table and read it back; what was shuffled to make it is removed at once, not at a later garbage collection.

    With `packed`, the rows that Python steps receive are megabytes each and are sent to them one by one, not thousands at once.
    """
    spark = df.sparkSession
    settings = {_REMOVE_SHUFFLED: "true"} | ({_ROWS_AT_ONCE: "1"} if packed else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str, packed: bool = False) -> DataFrame:
    """Write a table once and read it back.

    Later steps then start from files that any executor can read, do not repeat the work
    behind them, and are planned with the table's real size.
    """
    return _written(df, f"{run_dir(df.sparkSession, 'tables')}/{name}", packed)


class PassingTables:
    """Stored tables that are of no use once a later one is written; they share a new folder that can be removed."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = run_dir(spark, "tables")

    def stored(self, df: DataFrame, name: str, packed: bool = False) -> DataFrame:
        return _written(df, f"{self._folder}/{name}", packed)

    def remove(self) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
