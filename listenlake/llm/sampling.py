"""A bounded, repeatable sample of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """Up to `size` rows of (doc_id, label) for each label: those with the smallest hashes of doc_id.

    Each label's row count sets a limit on the hash that about twice `size` rows pass, so few
    rows are ranked however many there are. Rows without a doc_id or label are left out.
    """
    rows = rows.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    counted = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))  # one row for each label
    order = F.xxhash64("doc_id")
    share = order / 2.0**64 + 0.5
    near = rows.join(F.broadcast(counted), F.col(label) == F.col("_label")).where(share * F.col("_rows") <= 2 * size + 50)
    place = F.row_number().over(Window.partitionBy(label).orderBy(order, "doc_id"))
    return near.withColumn("_place", place).where(F.col("_place") <= size).select("doc_id", label)
