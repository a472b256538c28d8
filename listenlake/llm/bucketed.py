"""Tables dealt into buckets by a key and sorted within them, so that a join on the key does not shuffle them."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def bucketed_table(spark: SparkSession, folder: str, columns: str, key: str, buckets: int) -> str:
    """The name under which the session knows the table in ``folder``; new or from an earlier session.

    ``buckets`` must stay the same for as long as the folder is used.
    """
    name = f"{key}_" + hashlib.sha256(folder.encode()).hexdigest()[:32]
    place = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{place}'")
    return name
