"""Work on a corpus in chunks that ask a hashed table about their keys.

Documents are gathered into chunks of bounded size, each one compressed value. A chunk asks
once for every distinct key it holds; the requests are dealt by hash, so that equal keys of
all chunks meet in one task, and the answers return to the chunks. However frequent a key
is, it moves once for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm import exchange
from listenlake.llm.text_arrays import slices

#: A chunk is closed when it has this much text or this many documents.
CHUNK_BYTES = 12 << 20
CHUNK_DOCS = 50_000


def squeeze(values: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones: small numbers take little room.

    Fractions fill all their bytes but often repeat, so each distinct one is kept once, as its distance from the one before.
    """
    if values.dtype.kind == "f":
        distinct, place = np.unique(values.view(np.int64), return_inverse=True)
        table = squeeze(np.diff(distinct, prepend=np.int64(0)))
        return len(distinct).to_bytes(4, "little") + len(table).to_bytes(4, "little") + table + squeeze(place.astype(np.int32))
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return pa.compress(raw.T.tobytes(), codec="zstd", asbytes=True)


def expand(data: bytes, kind: str, length: int) -> np.ndarray:
    if np.dtype(kind).kind == "f":
        count, end = int.from_bytes(data[:4], "little"), 8 + int.from_bytes(data[4:8], "little")
        return np.cumsum(expand(data[8:end], "i8", count)).view(kind)[expand(data[end:], "i4", length)]
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, length * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, length).T).view(kind).reshape(length)


def to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def chunked(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(chunk, docs): runs of rows, each run as one compressed value; the last column is the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        size = count = 0

        def close() -> pa.RecordBatch:
            together = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            return pa.record_batch([pa.array([number]), pa.array([to_bytes(together)], pa.binary())], names=["chunk", "docs"])

        for batch in batches:
            for low, high, texts in slices(batch.columns[-1]):
                held.append(batch.slice(low, high - low))
                size, count = size + len(texts.data), count + len(texts)
                if size >= chunk_bytes or count >= CHUNK_DOCS:
                    yield close()
                    held, size, count, number = [], 0, 0, number + 1
        if held:
            yield close()

    return docs.mapInArrow(run, "chunk long, docs binary")


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where each first stands, and for every key its number among them."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    del ranked
    first = order[new]
    number = np.empty(len(keys), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return keys[first], first, number


def asked(parts: int, chunk: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row for each partition with the keys a chunk asks it about, and their values, all compressed.

    Sorted keys lie close together, so their differences are sent; their number comes first.
    """
    order, ends = exchange.places(parts, keys)
    sizes = np.diff(ends, prepend=0)
    spans = [order[end - size : end] for end, size in zip(ends.tolist(), sizes.tolist()) if size]
    packed = [len(span).to_bytes(4, "little") + squeeze(np.diff(keys[span], prepend=np.uint64(0))) for span in spans]
    columns = [pa.array([squeeze(own[span]) for span in spans], pa.binary()) for own in values]
    return pa.record_batch(
        [pa.array(np.flatnonzero(sizes), pa.int32()), pa.array(packed, pa.binary()), *columns, pa.array([chunk] * len(spans), pa.int64())],
        names=["part", "keys", *(f"value{i}" for i in range(len(values))), "chunk"],
    )


def singly(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Each row as a batch of its own, so that Spark need not hold all packed values of a chunk at once."""
    return (rows.slice(at, 1) for at in range(len(rows)))


def requests(batches: Iterator[pa.RecordBatch], *kinds: str) -> tuple[list[tuple[int, int, int]], list[np.ndarray]]:
    """(chunk, part, number of keys) of every row a task received, and their keys and values."""
    rows: list[tuple[int, int, int]] = []
    found: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in kinds]
    for batch in batches:
        for part, *packed, chunk in zip(*batch.columns):
            part, chunk, packed = part.as_py(), chunk.as_py(), [data.as_buffer() for data in packed]
            size = int.from_bytes(packed[0][:4], "little")
            found[0].append(np.cumsum(expand(packed[0][4:], kinds[0], size), dtype=kinds[0]))
            for array, data, kind in zip(found[1:], packed[1:], kinds[1:]):
                array.append(expand(data, kind, size))
            rows.append((chunk, part, size))
    return rows, [np.concatenate(found.pop(0)) for _ in kinds]  # the pieces of each are freed at once


def answers(rows: list[tuple[int, int, int]], values: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    at = 0
    for chunk, part, size in rows:
        yield chunk, part, squeeze(values[at : at + size])
        at += size


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts the keys, where each distinct one begins in it, and how often it occurs."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order, begins, np.diff(np.append(begins, len(keys)))


def nearby(keys: np.ndarray, most: int = 1 << 19) -> Iterator[np.ndarray]:
    """Places of the keys in runs of about `most`, for work that takes many times a key's memory.

    Equal keys are in the same run. Runs go by the third lowest bit and those above it, as callers may mark keys in the lowest two.
    """
    runs = 1 << min(14, (len(keys) // most).bit_length())
    run = keys.astype(np.uint16) >> 2 & runs - 1
    for number in range(runs):
        at = np.flatnonzero(run == number)
        if len(at):
            yield at


def with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Every chunk with the answers to it, in order of their parts."""
    own = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "found"))).alias("answers"))
    return chunks.join(own, "chunk", "left").select(*chunks.columns, F.col("answers.found").alias("found"))


def collected(found: pa.Scalar, ends: np.ndarray, kind: str) -> np.ndarray:
    """All answers to a chunk, in the order in which its keys were packed."""
    values = np.empty(ends[-1] if len(ends) else 0, kind)
    sizes = np.diff(ends, prepend=0)
    for data, end, size in zip(found.values or [], ends[sizes > 0].tolist(), sizes[sizes > 0].tolist(), strict=True):
        values[end - size : end] = expand(data.as_buffer(), kind, size)
    return values


def answered(parts: int, keys: np.ndarray, found: pa.Scalar, kind: str) -> np.ndarray:
    """The answer to each of a chunk's keys."""
    order, ends = exchange.places(parts, keys)
    values = np.empty(len(keys), kind)
    values[order] = collected(found, ends, kind)
    return values
