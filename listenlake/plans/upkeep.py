"""Upkeep of the play archive: compact it into days, repair metadata, erase an account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.enrich import lookup
from listenlake.operators.topic import belongs_to
from listenlake.plans.jobs import archive_job
from listenlake.session import run_dir, use_utc
from listenlake.sources.days import committed_runs, day_files, new_run, read_days, replace_days, replaced_folders
from listenlake.sources.tables import ENRICHED_PLAYS, read_catalog, read_if_there, table_path

#: Landed tables that name the account in ``user_id``.
ACCOUNT_TABLES = ("listen_history", "ingest_cursors", "track_feedback")


def compact_job(spark: SparkSession, archive_dir: str, table: str) -> DataFrame:
    """Add the archive's new files to a table with one partition for each UTC day of play.

    Returns the plays and files of every day. A day is rewritten only when plays of it arrived. The
    table remembers which archive files it holds, so a rerun, also after a stop, takes each once.
    Plays without a time share a partition whose day is null.
    """
    use_utc(spark)
    archive = read_if_there(spark, archive_dir)
    if archive is None:
        return day_files(spark, table)
    files = spark.createDataFrame([(f,) for f in archive.inputFiles()], "file string")
    taken = read_if_there(spark, f"{table}/_taken")
    if taken is not None:
        files = files.join(taken.join(committed_runs(spark, table), "run", "left_semi"), "file", "left_anti")
        new = [r.file for r in files.collect()]  # names only, of files that came since the last run
        if not new:
            return day_files(spark, table)
        archive = spark.read.schema(archive.schema).parquet(*new)
    rows = archive.withColumn("day", F.to_date("ts"))
    days = [r.day for r in rows.select("day").distinct().collect()]  # one row for each calendar day
    run = new_run()
    files.write.parquet(f"{table}/_taken/run={run}")
    before = read_days(spark, table, days)
    replace_days(rows if before is None else before.unionByName(rows), table, days, run)
    return day_files(spark, table)


def repair_job(spark: SparkSession, table: str, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Fill in duration and release date of archived plays whose catalog lookup had failed.

    Returns one row for each play that lacked both, repaired or not. Only days with a repaired play
    are rewritten, and values already there are never replaced. Tracks that still lack metadata are
    listed in ``<out_dir>/<run>/missing_tracks``.
    """
    use_utc(spark)
    run = f"{out_dir}/{new_run()}"
    plays = read_days(spark, table)
    if plays is None:
        return spark.createDataFrame([], "partition int, offset long, track_id string, duration_ms long, release_date string, repaired boolean")
    lacking = F.col("duration_ms").isNull() & F.col("release_date").isNull() & F.col("track_id").isNotNull()
    repairs = lookup(plays.where(lacking), catalog).select(
        "partition",
        "offset",
        "track_id",
        F.col("lookup_duration_ms").alias("duration_ms"),
        F.col("lookup_release_date").alias("release_date"),
        F.col("matched").alias("repaired"),
        "day",
    )
    repairs.write.parquet(f"{run}/repairs")
    repairs = spark.read.parquet(f"{run}/repairs")
    repairs.where("not repaired").select("track_id").distinct().write.parquet(f"{run}/missing_tracks")
    days = [r.day for r in repairs.where("repaired").select("day").distinct().collect()]  # one row for each calendar day
    if days:
        found = lookup(read_days(spark, table, days), catalog)
        mend = lacking & F.col("matched")
        values = {c: F.when(mend, F.col(f"lookup_{c}")).otherwise(F.col(c)) for c in ("duration_ms", "release_date")}
        replace_days(found.select(*(values.get(c, F.col(c)).alias(c) for c in plays.columns)), table, days)
    return repairs.drop("day")


def erase_job(spark: SparkSession, data_dir: str, out_dir: str, account: str, table: str | None = None) -> DataFrame:
    """Write the landed tables to ``out_dir`` without one account's rows, and count what went.

    The account's plays also leave ``table``, the archive in days, where one is given. Nothing is
    deleted: ``data_dir`` and the folders listed in ``<out_dir>/folders_to_delete`` still hold the
    account's rows until their owner removes them.
    """
    use_utc(spark)
    counts = F.count_if("gone").alias("erased"), F.count_if(~F.col("gone")).alias("kept")
    reports = []
    for name in ACCOUNT_TABLES:
        rows = spark.read.parquet(table_path(data_dir, name))
        gone = F.col("user_id").eqNullSafe(F.lit(account))
        rows.where(~gone).write.parquet(table_path(out_dir, name))
        reports.append(rows.select(gone.alias("gone")).agg(*counts).select(F.lit(name).alias("source"), "erased", "kept"))
    log = spark.read.parquet(table_path(data_dir, "topic_records"))
    gone = belongs_to(account)
    log.where(~gone).write.parquet(table_path(out_dir, "topic_records"))
    reports.append(log.select(F.col("topic").alias("source"), gone.alias("gone")).groupBy("source").agg(*counts))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    report.write.parquet(f"{out_dir}/erased")
    if table is not None:
        _erase_archived(spark, log.where(gone & (F.col("topic") == ENRICHED_PLAYS)), account, table)
        replaced_folders(spark, table).write.parquet(f"{out_dir}/folders_to_delete")
    return spark.read.parquet(f"{out_dir}/erased")


def _erase_archived(spark: SparkSession, erased: DataFrame, account: str, table: str) -> None:
    """Drop the account's plays from the archive, and nameless ones that came from an erased record."""
    plays = read_days(spark, table)
    if plays is None:
        return
    positions = erased.select("partition", "offset", F.lit(True).alias("_erased"))

    def marked(rows: DataFrame) -> DataFrame:
        nameless = F.col("user_id").isNull() & F.col("_erased").isNotNull()
        return rows.join(positions, ["partition", "offset"], "left").withColumn("_gone", F.col("user_id").eqNullSafe(F.lit(account)) | nameless)

    days = [r.day for r in marked(plays).where("_gone").select("day").distinct().collect()]  # one row for each calendar day
    if days:
        replace_days(marked(read_days(spark, table, days)).where("not _gone").select(*plays.columns), table, days)


# --- the jobs as queries: each runs into a fresh folder and returns what it reports -------


def archived_days(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Archive the enriched topic, compact the archive and return the table's folder."""
    archive_job(spark, data_dir, f"{folder}/archive")
    compact_job(spark, f"{folder}/archive", f"{folder}/days")
    return f"{folder}/days"


def repaired_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the archive from the catalog; returns every play that lacked metadata."""
    folder = run_dir(spark, "repair")
    return repair_job(spark, archived_days(spark, data_dir, folder), read_catalog(spark, data_dir), f"{folder}/repairs")


def erased_rows(spark: SparkSession, data_dir: str, account: str = "user_1") -> DataFrame:
    """Erase one account from the landed tables and the archive; returns the counts of each source."""
    folder = run_dir(spark, "erase")
    return erase_job(spark, data_dir, f"{folder}/tables", account, archived_days(spark, data_dir, folder))
