"""Drop lines that many documents share, with counts kept in levelled sorted runs.

A line store holds, for every line key, in how many documents it was seen. Batches of
documents are counted one after another. The keys of a batch are merge-joined with the runs of
earlier ones and added as one run: a table of (key, documents so far) dealt into buckets and
sorted by key, so that only the batch is shuffled. When a level has ``FANOUT`` runs they are merged into one run of the next
level, so a key lies in few runs and each row is rewritten only as often as there are levels.
The store notes its runs beside them and goes on from there when it is opened again.
To clean documents, their lines are joined with the merged runs and the lines that too many
documents share are left out.

A line's key is the line without white space at its ends, A-Z lower-cased. Keys of at least
``MIN_CHARS`` code points that occur in at least ``MIN_DOCS`` documents lose all their
lines. A null or empty text is one empty line. Rows that repeat a doc_id count as one
document, and each of them is cleaned. Extra columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.bucketed import bucketed_table
from listenlake.llm.exchange import partitions
from listenlake.llm.stored import stored
from listenlake.llm.text_arrays import WHITE_SPACE, signed, slices
from listenlake.session import run_dir
from listenlake.sources.tables import newest_part, read_table

MIN_CHARS = 1
MIN_DOCS = 10
FANOUT = 4
BATCHES = 4
LINE_KEYS = "doc_id long, row long, at int, key long"


def row_key(docs: DataFrame) -> Column:
    """A hash that tells rows apart, also those that repeat a doc_id with another text."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def line_keys(docs: DataFrame) -> DataFrame:
    """Row, number and key hash of every line whose key is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch.column(2), lower=True):
                starts, ends, firsts = texts.lines()
                word_starts, word_ends = texts.spans(WHITE_SPACE)
                first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
                full = np.flatnonzero(last > first)
                starts, ends = word_starts[first[full]], word_ends[last[full] - 1]
                points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                long = points[ends] - points[starts] >= MIN_CHARS
                full, starts, ends = full[long], starts[long], ends[long]
                text_of = np.searchsorted(firsts, full, side="right") - 1
                ids, rows = (batch.column(i).slice(low, high - low).take(pa.array(text_of)) for i in (0, 1))
                yield pa.record_batch([ids, rows, pa.array((full - firsts[text_of]).astype(np.int32)), signed(texts.hashes(starts, ends))], names=["doc_id", "row", "at", "key"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_key(docs).alias("row"), docs["text"].cast("string").alias("text")).mapInArrow(run, LINE_KEYS)


class LineStore:
    """Runs of line counts under one shared folder; the newest state is the union of all runs.

    ``buckets`` is fixed when the folder is new; by default it is the session's number of
    shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None) -> None:
        self.spark, self.folder = spark, folder
        self.written, listed = newest_part(spark, f"{folder}/lists", "run")
        runs = [] if listed is None else listed.orderBy("level", "place").collect()  # at most FANOUT for each level
        self.buckets = runs[0].buckets if runs else buckets or partitions(spark)
        self.levels: list[list[str]] = [[r.path for r in runs if r.level == level] for level in range(max((r.level for r in runs), default=-1) + 1)]

    def _run(self, path: str) -> str:
        return bucketed_table(self.spark, path, "key BIGINT, docs BIGINT", "key", self.buckets)

    def _write(self, counts: DataFrame, level: int) -> None:
        """Add a run; a full level is merged into a run of the next one."""
        self.written += 1
        path = f"{self.folder}/level-{level}/run-{self.written}"
        counts.write.insertInto(self._run(path), overwrite=True)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)
        if len(self.levels[level]) >= FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, runs: list[str]) -> DataFrame:
        """Documents per key; the newest run that holds a key has its largest count."""
        return self.spark.read.schema("key long, docs long").parquet(*runs).groupBy("key").agg(F.max("docs").alias("docs"))

    def add(self, lines: DataFrame) -> None:
        """Add the run of a batch: its line keys, each with all documents that had it up to now.

        No document may have been counted before, so all lines of a document go to one batch.
        """
        found = lines.select("key", F.coalesce("doc_id", F.lit(-1)).alias("doc")).groupBy("key").agg(F.count_distinct("doc").alias("own"))
        seen = [F.lit(0), F.lit(0)]
        for number, run in enumerate(run for level in self.levels for run in level):
            earlier = self.spark.table(self._run(run)).withColumnRenamed("docs", f"docs{number}")
            found = found.join(earlier.hint("merge"), "key", "left")
            seen.append(F.coalesce(f"docs{number}", F.lit(0)))
        self._write(found.select("key", (F.col("own") + F.greatest(*seen)).alias("docs")), 0)
        runs = [(level, place, path, self.buckets) for level, paths in enumerate(self.levels) for place, path in enumerate(paths)]
        listed = self.spark.createDataFrame(runs, "level int, place int, path string, buckets int")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/lists/run={self.written}")

    def counts(self) -> DataFrame:
        """Documents per key over all runs."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs) if runs else self.spark.createDataFrame([], "key long, docs long")


def drop_shared_lines(docs: DataFrame, lines: DataFrame, counts: DataFrame, min_docs: int = MIN_DOCS, tally: bool = True) -> DataFrame:
    """The documents without lines whose key `counts` holds at least min_docs times.

    With `tally`, n_lines (before dropping) and n_dropped are added, in place of columns of these names.
    """
    # Written first, so that the join can split a line that most documents have.
    shared = stored(counts.where(F.col("docs") >= min_docs).select("key"), "shared")
    dropped = lines.join(shared, "key", "left_semi").groupBy(F.col("row").alias("_row")).agg(F.collect_set("at").alias("_at"))
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped["_at"])
        return F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")

    # Bound to a variable, the split text is made once and not for every line.
    stays = F.get(F.transform(F.array(F.split(text, "\n", -1)), kept), 0)
    # A hash join keeps the texts unsorted; its built side is one small row for each changed document.
    joined = docs.join(dropped.hint("shuffle_hash"), row_key(docs) == dropped["_row"], "left")
    columns = {name: docs[name] for name in docs.columns}
    columns["text"] = F.when(dropped["_at"].isNull(), text).otherwise(stays)
    if tally:
        columns["n_lines"] = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
        columns["n_dropped"] = F.coalesce(F.size(dropped["_at"]), F.lit(0)).cast("long")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def clean(spark: SparkSession, docs: DataFrame, batches: int = BATCHES, tally: bool = True) -> DataFrame:
    """Count all lines in a fresh line store, batch by batch, then drop the shared ones."""
    folder = run_dir(spark, "lines")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    line_keys(docs).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/keys")
    lines = spark.read.schema(f"{LINE_KEYS}, batch int").parquet(f"{folder}/keys")
    store = LineStore(spark, f"{folder}/store")
    for number in range(batches):
        store.add(lines.where(F.col("batch") == number))
    return drop_shared_lines(docs, lines, store.counts(), tally=tally)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, with a checksum of what stays."""
    cleaned = clean(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents without shared lines; columns as they came."""
    return clean(spark, docs, tally=False)
