"""Import landed JSON documents into the typed tables that the jobs read.

A collector saves what the services return: history snapshots with their entries, and result
pages of issues, runs and artifacts. Each kind has a folder of text files, with one document a
line or, with ``whole_files``, one document a file, spread over any number of lines.

Each file is imported once: the checkpoint keeps which ones were. Rows that an earlier document
already held are not added again, so overlapping pages and snapshots that landed twice leave
one copy. Documents that are not exactly one JSON value of their kind's shape are set aside. Every output
of a batch has its own folder, which is overwritten when the batch is repeated after a failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, TimestampNTZType

from listenlake.functions.messages import is_json
from listenlake.functions.times import parse_iso_instant
from listenlake.schemas import ARTIFACT, HISTORY_ENTRY, ISSUE, RUN
from listenlake.sources.log import BATCH_BYTES
from listenlake.sources.tables import read_if_there, table_path

_BROKEN = "_broken"


@dataclass(frozen=True)
class Landing:
    """One kind of document: its folder, the table its rows go to, and where a document holds them."""

    source: str
    table: str
    row: StructType
    #: Field of the document with the list of rows; None when the document is that list.
    items: str | None
    #: Columns that stand beside the list, once for all its rows.
    shared: tuple[str, ...]
    owner: str
    nested: str | None
    latest: str | None


LANDINGS = (
    Landing("history", "listen_history", HISTORY_ENTRY, "entries", ("user_id", "poll_id", "polled_at"), "user_id", "artists", "polled_at"),
    Landing("issues", "issues", ISSUE, None, (), "repo", "labels", "updated_at"),
    Landing("runs", "workflow_runs", RUN, "workflow_runs", (), "repo", None, "created_at"),
    Landing("artifacts", "run_artifacts", ARTIFACT, "artifacts", (), "repo", None, None),
)


def _as_sent(kind: DataType) -> DataType:
    """Times arrive as ISO text."""
    return StringType() if isinstance(kind, TimestampNTZType) else kind


def parse_documents(documents: DataFrame, landing: Landing) -> DataFrame:
    """Add ``items``, the list of a document's rows; null when the document is broken or of another shape.

    ``documents`` holds the text of one document in ``value``.
    """
    fields = {f.name: StructField(f.name, _as_sent(f.dataType)) for f in landing.row.fields}
    items = landing.items or "items"
    item = StructType([f for name, f in fields.items() if name not in landing.shared])
    shape = StructType([*(fields[name] for name in landing.shared), StructField(items, ArrayType(item)), StructField(_BROKEN, StringType())])
    text = F.col("value") if landing.items else F.concat(F.lit('{"items":'), F.col("value"), F.lit("}"))
    read = F.from_json(text, shape, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})

    def typed(found: Column) -> Column:
        columns = []
        for f in landing.row.fields:
            value = (F.col("_read") if f.name in landing.shared else found).getField(f.name)
            columns.append((parse_iso_instant(value) if isinstance(f.dataType, TimestampNTZType) else value).alias(f.name))
        return F.struct(*columns)

    whole = is_json(F.col("value")) & F.col("_read").getField(_BROKEN).isNull()
    return documents.withColumn("_read", read).withColumn("items", F.when(whole, F.transform(F.col("_read").getField(items), typed))).drop("_read")


def page_rows(documents: DataFrame, landing: Landing) -> DataFrame:
    """All rows of all documents as one typed table, repeated ones too; broken documents give none."""
    return parse_documents(documents, landing).select(F.inline("items"))


def _digested(documents: DataFrame, landing: Landing) -> DataFrame:
    """(row, digest, at, place): all rows of a batch with their time and a number that orders them."""
    exact = F.to_json("row", {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    at = F.col(f"row.{landing.latest}") if landing.latest else F.lit(None).cast("timestamp")
    rows = documents.select(F.explode("items").alias("row"))
    return rows.select("row", F.unhex(F.sha2(exact, 256)).alias("digest"), at.alias("at"), F.monotonically_increasing_id().alias("place"))


def _known(rows: DataFrame, seen: DataFrame | None) -> DataFrame:
    """(digest, at, first, landed, old): the distinct rows of a batch, and whether an earlier batch had them.

    Equal rows have equal times, so only digests from the time range of the batch are read.
    """
    found = rows.groupBy("digest").agg(F.min("at").alias("at"), F.min("place").alias("first"), F.count("*").alias("landed"))
    if seen is None:
        return found.withColumn("old", F.lit(False))
    first, last = rows.agg(F.min("at"), F.max("at")).first()
    near = seen.where(F.col("at").isNull() if first is None else F.col("at").isNull() | F.col("at").between(first, last))
    return found.join(near.select("digest", F.lit(True).alias("old")), "digest", "left").withColumn("old", F.coalesce("old", F.lit(False)))


def _mark_new(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``new``: true for the first copy of a row that no earlier batch had.

    ``repeated`` has the digests with copies. They are few as a rule, and then the rows stay where they are.
    """
    copies = repeated.select("digest", "first", "old")
    new = F.col("old").isNull() | (~F.col("old") & (F.col("place") == F.col("first")))
    return rows.join(copies, "digest", "left").select("row", "at", new.alias("new"))


def _summary(rows: DataFrame, landing: Landing) -> DataFrame:
    """What one batch brought for each owner."""
    new = F.col("new").cast("long")
    nested = F.greatest(F.coalesce(F.size(f"row.{landing.nested}"), F.lit(0)), F.lit(0)) if landing.nested else F.lit(0)
    return rows.groupBy(F.lit(landing.source).alias("source"), F.col(f"row.{landing.owner}").alias("owner")).agg(
        F.sum(new).alias("records"), F.sum(1 - new).alias("copies"), F.sum(new * nested).alias("nested"), F.max("at").alias("latest")
    )


def start_import(
    spark: SparkSession, landing_dir: str, out_dir: str, landing: Landing, whole_files: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Import new files of ``<landing_dir>/<source>``.

    Writes the table to ``<out_dir>/<table>.parquet``, broken documents with their file to
    ``rejects/<source>``, counts to ``summaries/<source>`` and row digests to ``digests/<source>``.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    documents = reader.text(f"{landing_dir}/{landing.source}", wholetext=whole_files).select("value", F.col("_metadata.file_path").alias("file"))
    parsed = parse_documents(documents.where(F.col("value").rlike(r"\S")), landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        part = f"batch={batch_id}"
        batch.where("items is null").select("file", "value").write.mode("overwrite").parquet(f"{out_dir}/rejects/{landing.source}/{part}")
        seen = read_if_there(batch.sparkSession, f"{out_dir}/digests/{landing.source}")
        rows = _digested(batch, landing).persist()
        known = _known(rows, None if seen is None else seen.where(F.col("batch") < batch_id)).persist()
        known.where(~F.col("old")).select("digest", "at").write.mode("overwrite").parquet(f"{out_dir}/digests/{landing.source}/{part}")
        repeated = known.where(F.col("old") | (F.col("landed") > 1)).persist()
        repeated.count()  # once it is held, its size is known and the join can be planned by it
        marked = _mark_new(rows, repeated)
        _summary(marked, landing).write.mode("overwrite").parquet(f"{out_dir}/summaries/{landing.source}/{part}")
        marked.where("new").select("row.*").write.mode("overwrite").parquet(f"{table_path(out_dir, landing.table)}/{part}")
        for held in (repeated, known, rows, batch):
            held.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoints/{landing.source}")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def import_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Imported rows for each source and owner: records, further copies dropped, nested items, latest time."""
    written = [read_if_there(spark, f"{out_dir}/summaries/{landing.source}") for landing in LANDINGS]
    columns = ["source", "owner", "records", "copies", "nested", "latest"]
    empty = spark.createDataFrame([], "source string, owner string, records long, copies long, nested long, latest timestamp")
    for summary in written:
        empty = empty if summary is None else empty.union(summary.select(*columns))
    return empty.groupBy("source", "owner").agg(*(F.sum(name).alias(name) for name in columns[2:5]), F.max("latest").alias("latest"))
