"""Batch jobs: read the landed tables, compute, and write every output they own.

Each job takes the input folder and an output folder and writes Parquet (or
JSON) below it; nothing is collected to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators import ingest, report, rubrics, topic
from listenlake.operators.publish import play_messages, recommendation_messages
from listenlake.plans.queries import REPORT_AS_OF, bot_report, rubric_scoring
from listenlake.session import finish, run_dir, use_utc
from listenlake.sources import artifacts, sinks
from listenlake.sources.log import publish, send
from listenlake.sources.tables import (
    ENRICHED_PLAYS,
    RAW_PLAYS,
    RECOMMENDATIONS,
    read_catalog,
    read_cursors,
    read_history,
    read_table,
    read_topic,
)
from listenlake.streaming import landed


def archive_job(spark: SparkSession, data_dir: str, archive_dir: str) -> None:
    """Append the enriched play topic to the Parquet play archive; reruns add nothing."""
    use_utc(spark)
    sinks.archive_append(spark, read_topic(spark, data_dir, ENRICHED_PLAYS), archive_dir)


def archive_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job into a fresh folder and return the archive."""
    archive_dir = f"{run_dir(spark, 'archive')}/plays"
    archive_job(spark, data_dir, archive_dir)
    return spark.read.parquet(archive_dir)


def dedup_job(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Merge the enriched play topic into the deduplicated message table."""
    use_utc(spark)
    sinks.merge_messages(spark, read_topic(spark, data_dir, ENRICHED_PLAYS), table_dir)


def read_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """The deduplicated archive as it stands (newest version), decoded."""
    _, current = sinks.latest_version(spark, table_dir)
    return topic.archive_dedup(current)


def import_job(spark: SparkSession, landing_dir: str, out_dir: str, whole_files: bool = False) -> DataFrame:
    """Import landed JSON documents into the tables under ``out_dir`` and report what they hold.

    All other jobs and queries can then read ``out_dir``. A rerun imports only new files.
    """
    use_utc(spark)
    imports = [landed.start_import(spark, landing_dir, out_dir, landing, whole_files) for landing in landed.LANDINGS]
    for query in imports:
        finish(query)
    return landed.import_report(spark, out_dir)


def ingest_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    partitions: int = 12,
    reset: bool = False,
    limit: int = ingest.HEAD_LIMIT,
    servers: str | None = None,
    before_saving: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replay landed snapshots past the saved cursors and return the plays of this run.

    Sets aside entries whose time does not parse, writes the plays, appends them as keyed
    messages to the raw plays topic (on the Kafka brokers in ``servers``, if any) and saves the
    moved cursors, which the next run starts from (the first one starts from the landed
    cursors). A rerun on the same snapshots publishes nothing. Cursors are saved last, after
    ``before_saving`` was called with the plays: a run that stops before that publishes its
    plays again, as message logs do, and the archive merges such copies.
    """
    use_utc(spark)
    history = read_history(spark, data_dir)
    _, saved = sinks.latest_version(spark, f"{out_dir}/cursors")
    cursors = read_cursors(spark, data_dir) if saved is None else saved
    start = cursors.withColumn("last_ts", F.lit(None).cast("timestamp")) if reset else cursors
    sinks.append_new(spark, ingest.history_rejects(history), f"{out_dir}/rejects", ["poll_id", "pos"])
    run = f"{out_dir}/plays/{uuid.uuid4().hex}"
    ingest.enriched_published(history, start, read_catalog(spark, data_dir), limit).write.parquet(run)
    plays = spark.read.parquet(run)
    send(play_messages(plays), f"{out_dir}/topic", RAW_PLAYS, servers, partitions)
    if before_saving is not None:
        before_saving(plays)
    sinks.merge_cursors(spark, ingest.moved_cursors(plays, cursors), f"{out_dir}/cursors", cursors)
    return plays


def archive_audit_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Check all telemetry archives before a report uses them, and return their status.

    Damaged archives are listed in ``<out_dir>/damaged_archives``, files that don't hold exactly one JSON
    object in ``<out_dir>/unreadable_files``; both replace those of an earlier run.
    """
    use_utc(spark)
    archives, listed = read_table(spark, data_dir, "artifact_archives"), read_table(spark, data_dir, "run_artifacts")
    run = f"{out_dir}/checked/{uuid.uuid4().hex}"
    artifacts.check_files(archives, listed).write.parquet(f"{run}/files")
    files = spark.read.parquet(f"{run}/files")
    artifacts.audit(archives, listed, files).write.parquet(f"{run}/archives")
    checked = spark.read.parquet(f"{run}/archives")
    checked.where("status = 'damaged'").write.mode("overwrite").parquet(f"{out_dir}/damaged_archives")
    usable = checked.where("status = 'ok'").select("artifact_id")
    files.where("problem is not null").join(usable, "artifact_id", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/unreadable_files")
    return checked


def report_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Weekly bot report: JSON summaries, the report log, and trackers to create. Returns the report."""
    use_utc(spark)
    run = f"{out_dir}/reports/{uuid.uuid4().hex}"
    bot_report(spark, data_dir, as_of, days).write.parquet(run)
    full = spark.read.parquet(run)
    sinks.write_summaries(full, f"{out_dir}/summary")
    sinks.append_rows(full.select("repo", "issue_number", "generated_at", "body"), f"{out_dir}/report_log")
    trackers = report.missing_trackers(full.select("repo"), full.where("issue_number is not null").select("repo"))
    trackers.write.mode("overwrite").parquet(f"{out_dir}/trackers_to_create")
    return full


def rubric_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Per-item rubric scores and per-output totals with pass or fail. Returns the item scores."""
    use_utc(spark)
    rubric_scoring(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/item_scores")
    items = spark.read.parquet(f"{out_dir}/item_scores")
    rubrics.rubric_scores(items, read_table(spark, data_dir, "rubrics")).write.mode("overwrite").parquet(f"{out_dir}/scores")
    return items


def quarantine_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Set aside topic records whose value is missing or not a JSON object; reruns add nothing."""
    use_utc(spark)
    rejected = topic.undecodable_messages(read_topic(spark, data_dir))
    sinks.append_new(spark, rejected, out_dir, ["topic", "partition", "offset"])


def publish_recommendations(records: DataFrame, topic_dir: str) -> None:
    """Append recommendation records, without key, to the recommendations topic."""
    publish(recommendation_messages(records), topic_dir, RECOMMENDATIONS)


# --- the jobs as queries: each runs into a fresh folder and returns what it wrote ---------


def ingested_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the plays it published."""
    return ingest_job(spark, data_dir, run_dir(spark, "ingest")).drop("has_album")


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the message of every play it published."""
    messages = play_messages(ingest_job(spark, data_dir, run_dir(spark, "ingest")))
    return messages.select("user_id", "seq", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def saved_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cursors after the landed polls into a cursor table; returns each account's new cursor."""
    use_utc(spark)
    folder, cursors = run_dir(spark, "cursors"), read_cursors(spark, data_dir)
    ingest.advance_cursor(read_history(spark, data_dir), cursors).write.parquet(f"{folder}/advanced")
    advanced = spark.read.parquet(f"{folder}/advanced")
    sinks.merge_cursors(spark, advanced, f"{folder}/cursors", cursors)
    return advanced


def merged_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the enriched topic into the deduplicated archive and return it."""
    table_dir = run_dir(spark, "messages")
    dedup_job(spark, data_dir, table_dir)
    return read_dedup(spark, table_dir)


def written_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return every repository's report."""
    return report_job(spark, data_dir, run_dir(spark, "report"))


def report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return the report log."""
    folder = run_dir(spark, "report")
    report_job(spark, data_dir, folder)
    return spark.read.parquet(f"{folder}/report_log")


def written_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rubric job and return the score of every item."""
    return rubric_job(spark, data_dir, run_dir(spark, "rubrics"))


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarantine job and return the records it set aside."""
    folder = f"{run_dir(spark, 'quarantine')}/records"
    quarantine_job(spark, data_dir, folder)
    return spark.read.parquet(folder)


def telemetry_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive audit and return the status of every telemetry artifact's archive."""
    return archive_audit_job(spark, data_dir, run_dir(spark, "archive-audit"))
