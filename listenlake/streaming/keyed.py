"""Per-key state of streaming jobs, kept as a table that each micro-batch updates in part.

Keys are dealt into buckets by hash. A batch reads and rewrites only the buckets whose keys it
touches and notes for every bucket which batch holds its newest rows. When the newest rows lie
in too many batches, the next one rewrites all, so a key's state is read from few places and
rarely touched keys cost little. A batch that is repeated after a failure reads what its
predecessor left and overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.sources.tables import newest_part, read_if_there

BUCKETS = 1024
HOLDERS = 16


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder in whatever store it lies; only for folders that the caller wrote itself."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


class KeyedState:
    """State rows by ``key`` under one folder; ``schema`` lists their columns, the key included."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str, holders: int = HOLDERS) -> None:
        self.spark, self.folder, self.key, self.schema, self.holders = spark, folder, key, schema, holders
        self.written: set[int] = set()
        self.unused: list[int] = []

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")

    def _places(self, batch_id: int) -> dict[int, int]:
        """For every used bucket, the batch that holds its newest rows after the given one."""
        found = read_if_there(self.spark, f"{self.folder}/_places/batch={batch_id}")
        return {} if found is None else {r.bucket: r.holder for r in found.collect()}

    def _read(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        held: dict[int, list[int]] = {}
        for bucket, holder in places.items():
            held.setdefault(holder, []).append(bucket)
        parts = [self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.folder}/batch={n}").where(F.col("bucket").isin(own)) for n, own in held.items()]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows.drop("bucket")

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """State before a batch, of all keys in the buckets of ``keys``; `save` must get the new state of all of them."""
        places = self._places(batch_id - 1)
        if len(set(places.values())) >= self.holders:
            self.touched = set(range(BUCKETS))
        else:
            self.touched = {r[0] for r in keys.select(self._bucket()).distinct().collect()}  # at most BUCKETS
        self.places = places
        return self._read({b: n for b, n in places.items() if b in self.touched})

    def save(self, batch_id: int, state: DataFrame) -> None:
        """Write the new state of the touched buckets. Folders of this run that no bucket needs any more are removed."""
        rows = state.withColumn("bucket", self._bucket())
        rows.repartition("bucket").sortWithinPartitions("bucket").write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")
        places = self.places | dict.fromkeys(self.touched, batch_id)
        noted = self.spark.createDataFrame(list(places.items()), "bucket int, holder int")
        noted.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/_places/batch={batch_id}")
        for n in self.unused:  # a reader may still have been at these while the last batch ran
            remove_folder(self.spark, f"{self.folder}/batch={n}")
        needed = set(places.values()) | set(self.places.values()) | {batch_id}
        self.written = {n for n in self.written if n not in self.unused} | {batch_id}
        self.unused = [n for n in self.written if n not in needed]

    def latest(self) -> DataFrame:
        """The newest state of all keys."""
        last, _ = newest_part(self.spark, f"{self.folder}/_places", "batch")
        return self._read(self._places(last))
