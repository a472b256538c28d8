"""Per-key ordering that does not put a whole key into one task.

A heavy listener may hold a large share of all plays. Numbering or windowing over
``Window.partitionBy(user)`` would send all of that listener's rows to one task.
Instead, rows are cut into coarse buckets that follow the order (a day, an offset
range), each (key, bucket) is ordered on its own, and a small per-(key, bucket)
count table carries the running total across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_order_bucket"
_BEFORE = "_rows_before"


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "seq",
) -> DataFrame:
    """Add ``name``: 1-based row number per ``keys`` by ``order``, without gaps.

    ``bucket`` must not decrease along ``order`` within a key (for example the day
    of the ordering time, or ``offset div 65536``).
    """
    keys = list(keys)
    # Null keys form a group of their own: the count table is joined back on a
    # non-null surrogate (the key as text and an is-null flag) with a plain equi-join.
    surrogate: list[str] = []
    tagged = df.withColumn(_BUCKET, bucket)
    for i, k in enumerate(keys):
        tagged = tagged.withColumn(f"_kv{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))).withColumn(
            f"_kn{i}", F.col(k).isNull()
        )
        surrogate += [f"_kv{i}", f"_kn{i}"]
    counts = tagged.groupBy(*surrogate, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*surrogate).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*surrogate, _BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_BEFORE))
    within = Window.partitionBy(*surrogate, _BUCKET).orderBy(*order)
    joined = tagged.join(starts, [*surrogate, _BUCKET])
    return joined.withColumn(name, (F.col(_BEFORE) + F.row_number().over(within)).cast("long")).drop(
        _BUCKET, _BEFORE, *surrogate
    )


def trailing_values(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: Column,
    n: int,
    name: str,
    bucket_size: int = 1 << 14,
) -> DataFrame:
    """Add ``name``: the values of the last ``n`` rows up to and including each row.

    ``position`` is a gapless 1-based per-key row number (see ``number_rows``). Rows
    are windowed per (key, position bucket). Each of the last ``n - 1`` rows of a
    bucket is also exploded into the next bucket as a halo row, in the same pass,
    so windows that straddle a boundary are whole and the input is read once.
    """
    if bucket_size < n:
        raise ValueError("bucket_size must be at least n")
    keys = list(keys)
    own = F.floor((F.col(position) - 1) / F.lit(bucket_size))
    near_end = F.pmod(F.col(position) - 1, F.lit(bucket_size)) >= bucket_size - (n - 1)
    targets = F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))
    spread = (
        df.withColumn("_value", value)
        .withColumn("_own", own)
        .withColumn(_BUCKET, F.explode(targets))
        .withColumn("_halo", F.col(_BUCKET) != F.col("_own"))
    )
    window = Window.partitionBy(*keys, _BUCKET).orderBy(position).rowsBetween(-(n - 1), Window.currentRow)
    return (
        spread.withColumn(name, F.collect_list("_value").over(window))
        .where(~F.col("_halo"))
        .drop("_halo", "_own", _BUCKET, "_value")
    )
