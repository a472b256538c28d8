"""How far the sources of each language differ in their vocabulary, pair by pair and term by term.

A source's share of a term is compared with the other sources of its language; the difference
of two sources is summed over all kept terms. Most terms are missing from most sources, where
a share is the same for all of them, so the sum starts from the shares of missing terms and is
corrected for the terms that occur:

- for a term in one source, whatever the other one is: from that source's sorted shares and
  their running sums, in one search for each other source;
- for a term in both: in a frequent-pattern tree. A term's row lists its sources in order, with
  their shares. Rows are inserted in sorted order, so terms with the same beginning share its
  nodes. A node is finished when a row leaves it; it then corrects its source and each
  ancestor's once, times the number of terms that ran through it. Each task builds the tree of its
  own terms and holds only the open path.

All numbers are whole, so any grouping of the work gives the same sums. A task of the tree holds
at most about ``HELD`` corrections before it passes their sums on.

Terms are runs of letters (A-Z, a-z and all non-ASCII characters), A-Z lower-cased. A language
keeps terms that stand in at least ``MIN_DOCS`` of its documents. Null text, lang and source count
as empty. Every row is a document, repeated ones too. Columns besides these three are ignored. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.llm.stored import stored
from listenlake.llm.text_arrays import mix, slices
from listenlake.sources.tables import read_table

MIN_DOCS = 30
TOP_TERMS = 50
#: A share is this times (count + PRIOR) / (total + PRIOR * terms), rounded down, plus 1.
SCALE = 1_000_000_000
PRIOR = 5
HELD = 4_000_000
NO_LETTERS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of every term in each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch.column(2), lower=True):
                langs, sources = (batch.column(i).slice(low, high - low).dictionary_encode() for i in (0, 1))
                group = langs.indices.to_numpy().astype(np.uint64) * np.uint64(1 << 32) + sources.indices.to_numpy().astype(np.uint64)
                starts, ends = texts.spans(NO_LETTERS)
                words, owner = texts.hashes(starts, ends), np.searchsorted(texts.offsets, starts, side="right") - 1
                _, first, in_doc = np.unique(mix(words + owner.astype(np.uint64) * SPREAD), return_index=True, return_counts=True)
                _, at, place = np.unique(mix(words[first] + mix(group[owner[first]] + SPREAD)), return_index=True, return_inverse=True)
                n = np.zeros(len(at), dtype=np.int64)
                np.add.at(n, place, in_doc)
                chosen = first[at]
                texts_of = pa.array(owner[chosen])
                columns = [langs.dictionary.take(langs.indices.take(texts_of)), sources.dictionary.take(sources.indices.take(texts_of))]
                yield pa.record_batch([*columns, spelled(texts.data, starts[chosen], ends[chosen]), pa.array(n), pa.array(np.bincount(place, minlength=len(at)))], names=["lang", "source", "term", "n", "docs"])

    found = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of a byte buffer as strings, A-Z lower-cased."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    own = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    own = np.where((own >= 0x41) & (own <= 0x5A), own + 32, own).astype(np.uint8)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(own))


def share(count: Column | str, total: str, terms: str = "terms") -> Column:
    """The share of a term with this count, in whole numbers (decimals hold counts of any size)."""
    above = (F.lit(SCALE).cast("decimal(12,0)") * (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")) + F.lit(SCALE * PRIOR)
    below = F.col(total).cast("decimal(20,0)") + F.lit(PRIOR) * F.col(terms)
    return (1 + F.call_function("div", above, below)).cast("long")


class SharedPath:
    """The open path of the tree: nodes (source, share, share of a missing term) and the rows that ran through each."""

    def __init__(self) -> None:
        self.nodes, self.counts = np.zeros((3, 0), dtype=np.int64), np.zeros(0, dtype=np.int64)

    def shared(self, row: np.ndarray) -> int:
        """How many nodes a row shares with the path from its beginning."""
        size = min(row.shape[1], self.nodes.shape[1])
        differ = np.flatnonzero((row[:2, :size] != self.nodes[:2, :size]).any(axis=0))
        return int(differ[0]) if len(differ) else size

    def leave(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Finish all nodes from a depth on: source pairs (ancestor, node) with their corrections."""
        (sources, own, missing), counts = self.nodes, self.counts
        below, above = np.nonzero(np.arange(len(counts))[None, :] < np.arange(depth, len(counts))[:, None])
        below += depth
        p, p0, q, q0 = own[below], missing[below], own[above], missing[above]
        change = np.abs(p - q) - np.abs(p - q0) - np.abs(p0 - q) + np.abs(p0 - q0)
        self.nodes, self.counts = self.nodes[:, :depth], counts[:depth]
        return sources[above], sources[below], change * counts[below]

    def enter(self, row: np.ndarray) -> None:
        """Add the rest of a row below the path, and the row to all its nodes."""
        new = row[:, self.nodes.shape[1] :]
        self.nodes = np.concatenate([self.nodes, new], axis=1)
        self.counts = np.concatenate([self.counts, np.zeros(new.shape[1], dtype=np.int64)]) + 1


def summed(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Corrections of equal pairs added up."""
    a, b, change = (np.concatenate(columns) for columns in zip(*found))
    order = np.lexsort((b, a))
    a, b, change = a[order], b[order], change[order]
    begins = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return a[begins], b[begins], np.add.reduceat(change, begins)


def tree_corrections(rows: DataFrame) -> DataFrame:
    """(a, b, change) of source pairs for the terms that both have; ``rows`` holds (nodes), sorted within partitions.

    Nodes are (source number, share, share of a missing term). Numbers are unique across languages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, found, held = SharedPath(), [], 0

        def passed_on() -> pa.RecordBatch:
            return pa.record_batch([pa.array(column) for column in summed(found)], names=["a", "b", "change"])

        for batch in batches:
            lists = batch.column(0)
            offsets, nodes = lists.offsets.to_numpy(), np.stack([f.to_numpy() for f in lists.values.flatten()])
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                row = nodes[:, low:high]
                depth = path.shared(row)
                if depth < len(path.counts):
                    found.append(path.leave(depth))
                    held += len(found[-1][0])
                path.enter(row)
                if held > HELD:
                    yield passed_on()
                    found, held = [], 0
        found.append(path.leave(0))
        if sum(len(f[0]) for f in found):
            yield passed_on()

    return rows.mapInArrow(run, "a long, b long, change long")


def single_corrections(groups: DataFrame) -> DataFrame:
    """(a, b, change): for every other source b, the terms of a as if b had none of them, and those that neither has.

    ``groups`` holds number, missing, terms, shares (an array of share and the terms that have
    it) and others (number and missing of all sources of the language).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = np.array([(s["share"], s["n"]) for s in row["shares"] or []], dtype=np.int64).reshape(-1, 2)
                found = found[np.argsort(found[:, 0])]
                counts = np.concatenate([[0], np.cumsum(found[:, 1])])
                sums = np.concatenate([[0], np.cumsum(found[:, 0] * found[:, 1])])
                others = np.array([(o["number"], o["missing"]) for o in row["others"] if o["number"] != row["number"]], dtype=np.int64).reshape(-1, 2)
                numbers, missing = others.T
                at = np.searchsorted(found[:, 0], missing)
                apart = missing * (2 * counts[at] - counts[-1]) + sums[-1] - 2 * sums[at]
                base = np.abs(missing - row["missing"])
                own = np.full(len(numbers), row["number"])
                yield pa.record_batch([pa.array(own), pa.array(numbers), pa.array(apart - base * counts[-1] + base * row["terms"])], names=["a", "b", "change"])
                yield pa.record_batch([pa.array(numbers), pa.array(own), pa.array(apart - base * counts[-1])], names=["a", "b", "change"])

    return groups.select("number", "missing", "terms", "shares", "others").mapInArrow(run, "a long, b long, change long")


def ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    """Rank items of each group by value, ties by item."""
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    rows = rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return rows if top is None else rows.where(F.col("rank") <= top)


def numbered_groups(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every occurring (lang, source) with a unique number that rises with them, and its totals over the kept terms."""
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = terms.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    ordered = groups.repartitionByRange("lang", "source").sortWithinPartitions("lang", "source")
    missing = F.when(F.col("terms") > 0, share(F.lit(0), "total")).otherwise(0)
    return stored(ordered.select("*", F.monotonically_increasing_id().alias("number"), missing.alias("missing")), "groups")


def pair_differences(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference of every source and each other one of its language."""
    rows = entries.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "share", "missing"))).alias("nodes")).select("nodes")
    tree = tree_corrections(rows.sortWithinPartitions("nodes"))
    shares = entries.groupBy("number", "share").agg(F.count("*").alias("n")).groupBy("number").agg(F.collect_list(F.struct("share", "n")).alias("shares"))
    others = groups.groupBy("lang").agg(F.collect_list(F.struct("number", "missing")).alias("others"))
    single = single_corrections(groups.join(shares, "number", "left").join(others, "lang"))
    changes = single.union(tree).union(tree.select("b", "a", "change"))
    pairs = changes.groupBy("a", "b").agg(F.sum("change").alias("value"))
    left = groups.select(F.col("number").alias("a"), "lang", "source")
    right = groups.select(F.col("number").alias("b"), F.col("source").alias("item"))
    return pairs.join(left, "a").join(right, "b")


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Differences of source pairs (part ``pair``) and the terms that stand out most in a source (part ``term``)."""
    docs = docs.select(*(F.coalesce(docs[name].cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = term_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("found"))
    terms = stored(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")
    groups = numbered_groups(docs, terms)
    entries = terms.select("lang", "term", "lang_n", F.inline("found")).join(groups, ["lang", "source"])
    entries = stored(entries.select("lang", "source", "term", "number", "missing", share("n", "total").alias("share"), share("lang_n", "lang_total").alias("lang_share")), "entries")
    standing_out = entries.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return ranked(pair_differences(entries, groups), "pair").union(ranked(standing_out, "term", top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary differences between the sources of all documents."""
    return divergence(read_table(spark, data_dir, "documents"))
