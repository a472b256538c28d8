"""Shuffle millions of 64-bit keys as packed arrays instead of rows.

A task packs the keys it found into one binary value for each partition they go to, along
with values of the same length. Spark deals these few rows out, and the receiving task sees
all equal keys side by side in numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def partitions(spark: SparkSession) -> int:
    """How many partitions the session shuffles to; it is set to fit the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def schema(values: int) -> str:
    return ", ".join(["part int", "keys binary", *(f"value{i} binary" for i in range(values))])


def places(parts: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which keys are packed, partition by partition, and where each partition's end."""
    part = ((keys >> np.uint64(33)) % np.uint64(parts)).astype(np.uint16 if parts < 65536 else np.uint32)
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))


def pack(parts: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row for each partition with its keys and their values."""
    order, ends = places(parts, keys)

    def cut(array: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((array.itemsize * np.concatenate([[0], ends])).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), parts, [None, offsets, pa.py_buffer(np.ascontiguousarray(array[order]))])

    rows = pa.record_batch([pa.array(np.arange(parts, dtype=np.int32)), *map(cut, (keys, *values))], names=["part", "keys", *(f"value{i}" for i in range(len(values)))])
    return rows.filter(pa.array(np.diff(ends, prepend=0) > 0))


def deal(rows: DataFrame, parts: int) -> DataFrame:
    """Bring the rows of each partition number together, one number to a task."""
    return rows.repartitionById(parts, "part")


def blob(column: pa.Array, kind: str) -> np.ndarray:
    """All values of a binary column as one array."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]].view(kind) if len(column) else np.zeros(0, kind)


def unpack(batches: Iterator[pa.RecordBatch], *kinds: str) -> list[np.ndarray]:
    """Keys and values of all rows a task received; `kinds` are the numpy types of the columns after `part`."""
    found: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in kinds]
    for batch in batches:
        for column, kind, arrays in zip(batch.columns[1:], kinds, found):
            arrays.append(blob(column, kind).copy())
    return [np.concatenate(arrays) for arrays in found]
