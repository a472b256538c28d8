"""Keep one document of each group of equal texts, by a persistent index of text digests.

The index is a table of (digest, document that stays), dealt into buckets by digest and sorted
within them. New documents are reduced to one row for each distinct digest, and a sort-merge
anti-join with the index leaves those it lacks, which are appended. The join reads the index
bucket by bucket, so only new rows are shuffled however long the index has grown.

Texts are equal when they are identical after each run of white space is replaced by one
space; null counts as empty. Of equal texts in one batch the smallest doc_id stays, and a text
that the index already has stays with the document of the earlier batch. Adding a batch again
changes nothing, so a run that stopped can be repeated.

Rows that repeat a doc_id with equal text are one document and are marked alike, and so are
rows without a doc_id, which stay only where no row with one has their text. Columns other
than doc_id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.bucketed import bucketed_table
from listenlake.llm.exchange import partitions
from listenlake.llm.stored import stored
from listenlake.session import run_dir
from listenlake.sources.tables import read_if_there, read_table

BATCHES = 4


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text with each run of white space as one space."""
    spaced = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced.cast("binary"), 256))


class DigestIndex:
    """Digests of all texts seen so far, in one shared folder; opening the folder again continues it.

    ``buckets`` is fixed when the folder is new and should suit the size that the index will
    reach; by default it is the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None) -> None:
        self.spark = spark
        layout = read_if_there(spark, f"{folder}/layout")
        if layout is None:
            spark.range(1).select(F.lit(buckets or partitions(spark)).alias("buckets")).write.parquet(f"{folder}/layout")
            layout = spark.read.parquet(f"{folder}/layout")
        self.table = bucketed_table(spark, f"{folder}/digests", "digest BINARY, keep_id BIGINT", "digest", layout.first().buckets)

    def entries(self) -> DataFrame:
        """(digest, keep_id) of every distinct text."""
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Append the digests of ``rows`` (doc_id, digest) that the index lacks."""
        firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        firsts.join(self.entries().hint("merge"), "digest", "left_anti").write.insertInto(self.table)


def in_id_order(rows: DataFrame, batches: int) -> list[DataFrame]:
    """Cut rows into batches of about equal size with rising doc_ids; rows without one come last."""
    shares = [i / batches for i in range(1, batches)]
    bounds = sorted(set(rows.agg(F.percentile_approx("doc_id", shares)).first()[0] or []))
    place = F.lit(0)
    for bound in bounds:
        place = place + F.coalesce(F.col("doc_id") > bound, F.lit(True)).cast("int")
    return [rows.where(place == number) for number in range(len(bounds) + 1)]


def mark_copies(docs: DataFrame, index: DigestIndex, batches: int = BATCHES) -> DataFrame:
    """Add documents to the index and tell for each which one stays for its text.

    Returns doc_id, digest, keep_id, group_size (documents given here with this text) and kept.
    Documents are added in order of doc_id, so that the smallest one is always the first.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(docs["text"]).alias("digest")), "digests")
    for batch in in_id_order(rows, batches):
        index.add(batch)
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("group_size")).join(index.entries().hint("merge"), "digest")
    # Most texts stand alone and need no look-up. Written first, so that the join can split a text that many rows have.
    groups = stored(groups.where((F.col("group_size") > 1) | ~F.col("first").eqNullSafe(F.col("keep_id"))).drop("first"), "groups")
    found = rows.join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", "digest", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays for its text, and the digest of that text."""
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    marked = mark_copies(read_table(spark, data_dir, "documents"), index)
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
