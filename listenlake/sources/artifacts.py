"""Downloaded telemetry artifacts: zip archives of JSON files, read into records.

Each archive is one file named ``<artifact_id>.zip`` (as downloaded from the
artifact's URL) or one row of a landed table. Spark reads the archives; a pandas step
per Arrow batch only unzips them, and the JSON text is parsed on the JVM side.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from listenlake.functions.messages import is_json, looks_like_object
from listenlake.operators.report import telemetry_artifacts
from listenlake.schemas import TELEMETRY_RECORD

ENTRIES = "path string, file_path string, text string, problem string"


#: What the zip reader raises on damaged, cut-off, encrypted or unknown content, whatever the method of compression.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, RuntimeError, struct.error, IndexError)
#: How much of a file that is only checked is held at once.
PIECE = 1 << 20


def _files(content: bytes | None) -> Iterator[tuple[str | None, str | None, str | None]]:
    """(name, text, problem) of every JSON file in a zip, and of other files that can't be unpacked.

    There is a problem instead of text where a file or the whole archive can't be read.
    """
    if content is None:
        yield None, None, "not_downloaded"
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE:
        yield None, None, "damaged_archive"
        return
    for info in archive.infolist():
        if info.is_dir():
            continue
        try:
            with archive.open(info) as file:
                if not info.filename.lower().endswith(".json"):
                    while file.read(PIECE):  # reading to the end compares the checksum
                        pass
                    continue
                unpacked = file.read()
        except UNREADABLE:
            yield info.filename, None, "damaged_file"
            continue
        try:
            yield info.filename, unpacked.decode("utf-8"), None
        except UnicodeDecodeError:
            yield info.filename, None, "not_utf8"


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [(path, *file) for path, content in zip(pdf["path"], pdf["content"]) for file in _files(content)]
        yield pd.DataFrame(rows, columns=["path", "file_path", "text", "problem"], dtype=object)


def downloads(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of every zip under ``folder``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
    return reader.load(folder).select("path", "content")


def landed_downloads(archives: DataFrame) -> DataFrame:
    """(path, content) of a table of (artifact_id, content), named as the archives' files would be."""
    return archives.select(F.concat(F.col("artifact_id").cast("string"), F.lit(".zip")).alias("path"), "content")


def archive_entries(archives: DataFrame) -> DataFrame:
    """(path, file_path, text, problem) of every JSON file inside every archive.

    A file or a whole archive that can't be read has a problem and no text.
    """
    files = archives.mapInPandas(_unzip, ENTRIES)
    broken = F.col("text").isNotNull() & ~is_json(F.col("text"))
    return files.select(
        "path",
        "file_path",
        F.when(~broken, F.col("text")).alias("text"),
        F.when(broken, F.lit("not_json")).otherwise(F.col("problem")).alias("problem"),
    )


def check_files(archives: DataFrame, artifacts: DataFrame) -> DataFrame:
    """(artifact_id, file_path, problem) of every JSON file in the archives of telemetry artifacts.

    ``problem`` is null for a file that holds exactly one JSON object. A damaged archive has a
    row without a path, and one for each file in it that can't be unpacked. Other artifacts'
    archives are not unzipped.
    """
    wanted = archives.where(F.col("content").isNotNull()).join(telemetry_artifacts(artifacts).select("artifact_id"), "artifact_id", "left_semi")
    entries = archive_entries(landed_downloads(wanted))
    problem = F.when(F.col("text").isNotNull() & ~looks_like_object(F.col("text")), F.lit("not_an_object")).otherwise(F.col("problem"))
    return entries.select(artifact_number(F.col("path")).alias("artifact_id"), "file_path", problem.alias("problem"))


def audit(archives: DataFrame, artifacts: DataFrame, files: DataFrame) -> DataFrame:
    """Whether each telemetry artifact's archive can be used: ``missing``, ``damaged`` or ``ok``.

    ``files`` is the result of `check_files`. For usable archives, ``json_files`` counts the files
    named ``*.json`` and ``bad_files`` those among them that don't hold exactly one JSON object.
    """
    named, broken = F.col("file_path").endswith(".json"), F.col("problem").isin("damaged_archive", "damaged_file")
    found = files.groupBy("artifact_id").agg(
        F.max(F.coalesce(broken, F.lit(False))).alias("damaged"), F.count_if(named).alias("json_files"), F.count_if(named & F.col("problem").isNotNull()).alias("bad_files")
    )
    there = archives.where(F.col("content").isNotNull()).select("artifact_id", F.lit(True).alias("there"))
    status = F.when(F.col("there").isNull(), "missing").when(F.col("damaged"), "damaged").otherwise("ok")
    counts = [F.when(F.col("status") == "ok", F.coalesce(name, F.lit(0))).otherwise(F.lit(0)).cast("long").alias(name) for name in ("json_files", "bad_files")]
    listed = telemetry_artifacts(artifacts).join(there, "artifact_id", "left").join(found, "artifact_id", "left")
    return listed.withColumn("status", status).select("artifact_id", "repo", "run_id", "status", *counts)


def artifact_number(path: Column) -> Column:
    """The artifact an archive's file is named after."""
    return F.regexp_extract(path, r"([0-9]+)\.zip$", 1).cast("long")


def telemetry(archives: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Telemetry records of the archives, attributed to repository and run.

    ``artifacts`` is the artifact listing; only telemetry artifacts (by name,
    ignoring case) are attributed, so archives of look-alike artifacts are left out.
    A file that holds an array gives a record for each object in it. What could not be read
    is left out; `check_files` lists it.
    """
    entries = archive_entries(archives).where(F.col("problem").isNull()).withColumn("artifact_id", artifact_number(F.col("path")))
    several = F.when(F.col("text").rlike(r"^\s*\["), F.col("text")).otherwise(F.concat(F.lit("["), F.col("text"), F.lit("]")))
    parsed = entries.select(
        "artifact_id", "file_path", F.explode(F.from_json(several, ArrayType(TELEMETRY_RECORD))).alias("r")
    ).where(F.col("r").isNotNull())
    owners = telemetry_artifacts(artifacts).select("repo", "run_id", "artifact_id")
    return parsed.join(owners, "artifact_id").select(
        "repo",
        "run_id",
        "artifact_id",
        "file_path",
        F.col("r.tokenUsage").alias("tokenUsage"),
        F.col("r.commentCount").alias("commentCount"),
        F.col("r.loopCount").alias("loopCount"),
    )


def read_telemetry_archives(spark: SparkSession, folder: str, artifacts: DataFrame) -> DataFrame:
    """`telemetry` of the zips under ``folder``."""
    return telemetry(downloads(spark, folder), artifacts)
