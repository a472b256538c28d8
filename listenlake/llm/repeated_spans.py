"""Remove passages that already stand in a document with a smaller id.

A window is ``WINDOW`` consecutive words of one document. A word goes if any window that
covers it also begins in a document with a smaller doc_id, so of every repeated passage the
copy in the first document stays. Windows are judged on the input, not on what is left.

Documents are gathered into chunks. A chunk asks once for every distinct window it holds,
with the smallest doc_id it knows for it; equal windows of all chunks meet in one task, which
tells each chunk whether the window stands in a smaller document elsewhere. Work and shuffled
data grow with the number of words. (Suffix automata of reference shards, through which every
document streams, give the same spans for a fixed reference; here the reference is the corpus
itself, and each document would have to pass through every shard.)

Kept words are joined by one space. Null and empty texts have no words. Rows without a doc_id
keep all their words and take none from others. Rows that repeat a doc_id don't count as
earlier than each other. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm import chunks, exchange
from listenlake.llm.stored import stored
from listenlake.llm.text_arrays import WHITE_SPACE, Texts, covered, grams, slices
from listenlake.sources.tables import read_table

WINDOW = 13
_NO_ID = np.iinfo(np.int64).max


def _windows(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends, each text's first word, and the number of the first word and the hash of every window."""
    starts, ends = texts.spans(WHITE_SPACE)
    firsts = texts.per_text(starts)
    at, hashes = grams(texts.hashes(starts, ends), firsts, window)
    return starts, ends, firsts, at, hashes


def _joined(texts: Texts, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """The given words of each text, joined by one space."""
    lengths = ends - starts + 1
    total = np.concatenate([[0], np.cumsum(lengths)])
    steps = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
    source = np.repeat(starts, lengths) + steps
    data = np.append(texts.data, np.uint8(32))[np.minimum(source, len(texts.data))]
    data[total[1:] - 1] = 32
    last = np.zeros(total[-1], dtype=bool)
    full = firsts[1:] > firsts[:-1]
    last[total[firsts[1:][full]] - 1] = True  # no space after a text's last word
    offsets = np.concatenate([[0], np.cumsum(np.diff(total[firsts]) - full)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~last])])


class ChunkWindows:
    """The windows of a chunk's texts: their distinct hashes, and the smallest doc_id of each."""

    def __init__(self, docs: pa.RecordBatch, window: int) -> None:
        hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        for low, high, texts in slices(docs.column(1)):
            _, _, firsts, at, found = _windows(texts, window)
            hashes.append(found)
            rows.append(np.repeat(np.arange(low, high, dtype=np.int32), np.diff(np.searchsorted(at, firsts))))
        together = np.concatenate(hashes)
        self.ids = docs.column(0).fill_null(_NO_ID).to_numpy()[np.concatenate(rows)]
        order, begins, often = chunks.groups(together)
        self.keys = together[order[begins]]
        self.lowest = np.minimum.reduceat(self.ids[order], begins) if len(order) else self.ids
        self.number = np.empty(len(order), np.int32)
        self.number[order] = np.repeat(np.arange(len(begins), dtype=np.int32), often)

    def repeated(self, elsewhere: np.ndarray) -> np.ndarray:
        """Which windows stand in an earlier document, given the keys that do so in other chunks."""
        return (elsewhere[self.number] | (self.ids > self.lowest[self.number])) & (self.ids != _NO_ID)


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every document, without passages of earlier ones."""
    parts = exchange.partitions(docs.sparkSession)
    texts = stored(chunks.chunked(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))), "chunks")

    def ask_for(chunk: int, rows: pa.RecordBatch) -> pa.RecordBatch:
        own = ChunkWindows(rows, window)
        return chunks.asked(parts, chunk, own.keys, own.lowest)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield ask_for(chunk, chunks.from_bytes(data.as_buffer()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, (keys, lowest) = chunks.requests(batches, "u8", "i8")
        order, begins, often = chunks.groups(keys)
        earlier = np.zeros(len(keys), bool)
        if len(keys):
            earlier[order] = np.repeat(np.minimum.reduceat(lowest[order], begins), often) < lowest[order]
        for chunk, part, data in chunks.answers(rows, earlier):
            yield pa.record_batch([pa.array([chunk]), pa.array([part], pa.int32()), pa.array([data])], names=["chunk", "part", "found"])

    def clean_chunk(rows: pa.RecordBatch, found: pa.Scalar) -> Iterator[pa.RecordBatch]:
        own = ChunkWindows(rows, window)
        gone, before = own.repeated(chunks.answered(parts, own.keys, found, "?")), 0
        del own
        for low, high, part in slices(rows.column(1)):
            starts, ends, firsts, at, _ = _windows(part, window)
            removed = covered(at[gone[before : before + len(at)]], window, len(starts))
            before += len(at)
            dropped = np.concatenate([[0], np.cumsum(removed)])
            yield pa.record_batch(
                [rows.column(0).slice(low, high - low), pa.array(np.diff(firsts)), pa.array(np.diff(dropped[firsts])), _joined(part, starts[~removed], ends[~removed], firsts - dropped[firsts])],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, found in zip(batch.column(1), batch.column(2)):
                yield from clean_chunk(chunks.from_bytes(data.as_buffer()), found)

    asked = exchange.deal(texts.mapInArrow(ask, "part int, keys binary, value0 binary, chunk long"), parts)
    answers = asked.mapInArrow(compare, "chunk long, part int, found binary")
    return chunks.with_answers(texts, answers).mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")


def first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document earlier ones hold already, with a checksum of the rest."""
    cleaned = remove_repeated(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
