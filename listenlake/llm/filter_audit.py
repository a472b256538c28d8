"""What each filter of a chain removes in every order of the filters.

A document's failures form a mask with one bit for each filter. Whatever the order, the
document leaves at the failing filter that stands first, so the removal steps of all masks in
all orders are one min-plus product: masks by filters (0 where the filter fails, else
infinite) with filters by orders (the place of each filter). A part of the corpus is reduced
to its number of documents for each mask, and these weights are scattered to the steps.

The filters are A: under ``MIN_WORDS`` words, B: under half of the words distinct, C: over
2 percent capital letters, D: any of ``#$%&*|``, E: a text that stands in an earlier document.
A to D depend on the text alone, so copies need no join: all rows are counted by mask, and
the first row of each text is then moved to the mask without E.

Null texts count as empty, a null source as the empty one. First is the smallest doc_id; rows
without one come last, and of rows that repeat a doc_id and text one is first. Labels count for
every row with their doc_id; one that repeats is 1 if any of its rows is. Other columns are
ignored. An empty table has no parts and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.stored import stored
from listenlake.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 200
#: Bit of the filter that looks at other documents.
COPY = 1 << FILTERS.index("E")
WEIGHTS = ["docs", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)


def text_mask(text: Column) -> Column:
    """Bits of the filters that a text fails by itself."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        100 * capitals.cast("long") > 2 * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): how many documents of each part fail just these filters."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    masked = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        text_mask(text).alias("mask"),
    ), "masks")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max((F.col(column) == 1).cast("int")), F.lit(0)).alias(name) for name, column in (("good", "quality"), ("toxic", "toxic")))
    )
    rows = masked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).withColumn("docs", F.lit(1))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "good", "toxic")
    firsts = rows.groupBy("digest", "mask").agg(F.min(order).alias("first")).select("first.part", "mask", F.lit(1).alias("docs"), "first.good", "first.toxic")
    moved = [firsts, firsts.select("part", F.col("mask") + COPY, *(-F.col(name) for name in WEIGHTS))]
    counted = rows.select("part", (F.col("mask") + COPY).alias("mask"), *WEIGHTS)
    for part in moved:
        counted = counted.union(part)
    return counted.groupBy("part", "mask").agg(*(F.sum(name).alias(name) for name in WEIGHTS))


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the place (from 0) at which each mask leaves in each; `filters` where it stays."""
    orders = np.array(list(permutations(range(filters))))
    places = np.argsort(orders, axis=1)  # the inverse permutations
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    return orders, np.where(fails[:, None, :] == 1, places[None, :, :], filters).min(axis=2)


def step_counts(weights: np.ndarray) -> np.ndarray:
    """COUNTS for each order and step, given the documents of each mask (WEIGHTS by masks)."""
    filters = len(FILTERS)
    orders, leaves = removal_steps(filters)
    gone = np.zeros((len(WEIGHTS), len(orders), filters + 1), dtype=np.int64)
    every = np.arange(len(orders))
    for mask, weight in enumerate(weights.T):
        gone[:, every, leaves[mask]] += weight[:, None]
    removed = gone[0, :, :filters]
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    failing = (weights[0] @ fails)[orders]
    shapley = np.zeros(filters, dtype=np.int64)
    np.add.at(shapley, orders, removed)
    kept = weights[0].sum() - np.cumsum(removed, axis=1)
    return np.stack([kept, removed, failing - removed, weights[0][1 << orders], *gone[1:, :, :filters], shapley[orders]], axis=2)


def audit(counted: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from `mask_counts`."""
    names = ["".join(FILTERS[i] for i in order) for order in removal_steps(len(FILTERS))[0]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(batch.column(0), batch.column(1)):
                weights = np.zeros((len(WEIGHTS), 1 << len(FILTERS)), dtype=np.int64)
                for found in masks.as_py():
                    weights[:, found["mask"]] = [found[name] for name in WEIGHTS]
                counts = step_counts(weights).reshape(-1, len(COUNTS))
                columns = [pa.repeat(part, len(counts)), pa.array(np.repeat(names, len(FILTERS))), pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(names)))]
                yield pa.record_batch([*columns, *(pa.array(np.ascontiguousarray(c)) for c in counts.T)], names=["part", "filter_order", "step", *COUNTS])

    masks = counted.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("masks"))  # at most 32 for each part
    return masks.mapInArrow(run, AUDIT)


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters over all documents, part by part of their sources."""
    return audit(mask_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
