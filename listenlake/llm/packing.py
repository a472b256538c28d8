"""Pack tokenized documents into training sequences of a fixed length with little padding.

Each task tokenizes its documents and gathers them into groups of ``GROUP`` sequences. Full
sequences are cut from long documents at once; what remains is shared out by multiway
differencing (Karmarkar and Karp): every remainder starts as a partition with one filled
window, and the two partitions with the largest imbalance are merged again and again, the
fullest windows of one onto the emptiest of the other. The windows end up nearly equal. If
one exceeds the capacity, the group gets another window and is shared out anew. The last
tokens of a task fill sequences whose lengths are powers of two, which need no padding.

Nothing is shuffled: a task holds one group at a time, and work grows with the text. Cutting
depends on the order in which a task reads its rows, which is fixed for a scan of files.
Null and empty texts are documents that hold only the end token. Repeated rows are packed
each. Extra columns are ignored.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.text_arrays import slices
from listenlake.sources.tables import read_table

CAPACITY = 2048
END = 1
GROUP = 192
#: Free places left in a window on average, so that nearly equal windows fit.
SLACK = 6
#: A remainder is shared out in pieces of at most this many tokens.
PIECE = 512
CACHED_WORDS = 400_000
#: A longer run of white space is more than the splitting pattern can go back over.
LONG_SPACE = re.compile(r"\s{100000}")
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary with its tokens as bytes; printable bytes stand for themselves, the others for 256 and up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(byte_of[c] for c in token): number for token, number in vocabulary.items()}


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text under a byte-level vocabulary file, without special tokens added.

    A space between two words always begins a new token, so each word's ids can be
    remembered. Texts with longer runs of white space around a space are encoded whole, and
    those with runs beyond LONG_SPACE by the slower reader of the vocabulary file.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {token: number for token, number in spec["model"]["vocab"].items() if token not in special}
    tokens = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=byte_ranks(vocabulary), special_tokens=special)
    leads = np.zeros(max(spec["model"]["vocab"].values()) + 1, dtype=bool)
    leads[[number for token, number in vocabulary.items() if token[0] == chr(256 + 32)]] = True
    known: dict[str, bytes] = {}

    def encode(text: str) -> np.ndarray:
        first, *words = text.split(" ")
        new = {w for w in words if w not in known}
        if first[-1:].isspace() or not first or any(w.strip() != w or not w for w in new) or any(s in text for s in special):
            if LONG_SPACE.search(text):
                return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, dtype="<u4")
            return np.array(tokens.encode(text, allowed_special="all"), dtype="<u4")
        if len(known) > CACHED_WORDS:
            known.clear()
            new = set(words)
        if new:  # all at once: a word's ids begin at a token that begins with a space
            ids = np.array(tokens.encode_ordinary(" " + " ".join(new)), dtype="<u4")
            raw, at = ids.tobytes(), [*(4 * np.flatnonzero(leads[ids])).tolist(), 4 * len(ids)]
            known.update((word, raw[a:b]) for word, a, b in zip(new, at[:-1], at[1:], strict=True))
        start = np.array(tokens.encode_ordinary(first), dtype="<u4").tobytes()
        return np.frombuffer(start + b"".join(map(known.__getitem__, words)), dtype="<u4")

    return encode


def difference(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """Share items out over windows by multiway differencing: each item's window, and the fullest window's size."""
    states = [np.zeros(windows, dtype=np.int64) for _ in sizes]
    for state, size in zip(states, sizes):
        state[-1] = size
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        sums = states[a] + states[b][::-1]
        order = np.argsort(sums, kind="stable")
        merges.append((a, b, order))
        states[a] = states[b] = None
        merged = sums[order]
        states.append(merged)
        heapq.heappush(heap, (-int(merged[-1] - merged[0]), len(states) - 1))
    places: dict[int, np.ndarray] = {len(states) - 1: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        own = places.pop(len(sizes) + k)
        before = np.empty(windows, dtype=np.int64)
        before[order] = own
        places[a], places[b] = before, before[::-1]
    return np.array([places[i][-1] for i in range(len(sizes))]), int(states[-1][-1])


def share_out(sizes: list[int], capacity: int) -> np.ndarray:
    """Windows for the items, none over capacity; there are more windows whenever one would be."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        places, fullest = difference(sizes, windows)
        if fullest <= capacity:
            return places
        windows += 1


class Packer:
    """Takes documents one by one and gives back groups of finished pieces."""

    def __init__(self, first_sequence: int, capacity: int, group: int) -> None:
        self.sequence, self.capacity = first_sequence, capacity
        self.room = group * (capacity - SLACK)
        self.waiting: list[tuple] = []
        self.held = 0
        self.done: list[tuple] = []

    def _piece(self, doc: int, ids: np.ndarray, start: int, end: int) -> tuple:
        return doc, start, end - start, ids[start:end].tobytes(), len(ids)

    def add(self, doc: int, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.capacity:
            self.done.append((*self._piece(doc, ids, start, start + self.capacity), self.sequence, 0))
            self.sequence += 1
            start += self.capacity
        while start < len(ids):
            end = min(len(ids), start + PIECE, start + self.room - self.held)
            self.waiting.append(self._piece(doc, ids, start, end))
            self.held += end - start
            start = end
            if self.held == self.room:
                self._close()

    def _close(self) -> None:
        if self.waiting:
            places = share_out([p[2] for p in self.waiting], self.capacity)
            filled = np.zeros(places.max() + 1, dtype=np.int64)
            numbers = np.full(len(filled), -1)
            for piece, place in zip(self.waiting, places):
                if numbers[place] < 0:
                    numbers[place], self.sequence = self.sequence, self.sequence + 1
                self.done.append((*piece, int(numbers[place]), int(filled[place])))
                filled[place] += piece[2]
        self.waiting, self.held = [], 0

    def finish(self) -> None:
        """Close the last group: whole windows as before, the rest in sequences of a power of two."""
        rest = self.held % (self.capacity - SLACK)
        tail: list[tuple] = []
        while rest:
            doc, start, length, ids, size = self.waiting.pop()
            taken = min(rest, length)
            keep = length - taken
            tail.append((doc, start + keep, taken, ids[4 * keep :], size))
            if keep:
                self.waiting.append((doc, start, keep, ids[: 4 * keep], size))
            rest, self.held = rest - taken, self.held - taken
        left = sum(p[2] for p in tail)
        self._close()
        while left:
            length, offset = 1 << (left.bit_length() - 1), 0
            while offset < length:
                doc, start, size, ids, total = tail.pop()
                taken = min(size, length - offset)
                self.done.append((doc, start, taken, ids[: 4 * taken], total, self.sequence, offset))
                if taken < size:
                    tail.append((doc, start + taken, size - taken, ids[4 * taken :], total))
                offset += taken
            self.sequence += 1
            left -= length

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * 7
        self.done = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Pieces of all documents with their token ids (little-endian, 32 bits each) and their places.

    `tokenizer` is the path of a byte-level vocabulary file that every executor has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 33, capacity, group)
        for batch in batches:
            for low, high, _ in slices(batch.column(1)):
                for doc, text in zip(batch.column(0)[low:high].to_pylist(), batch.column(1)[low:high].to_pylist()):
                    packer.add(doc, np.append(encode(text or ""), np.array([END], dtype="<u4")))
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_kept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the given documents, ids included."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
