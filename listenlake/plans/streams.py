"""Streaming queries over the landed tables in ``data_dir``.

Each function starts its stream on the table read as a file stream, runs it until
all available input is processed (``availableNow``), and returns the sink read
back. Sinks and checkpoints go to a fresh folder under the session's checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlake.schemas import HISTORY_ENTRY
from listenlake.session import finish, run_dir, use_utc
from listenlake.sources.log import BATCH_BYTES, read_kafka_stream, read_landed_log
from listenlake.sources.tables import ENRICHED_PLAYS, RAW_PLAYS, RECOMMENDATIONS, read_catalog, read_cursors, stream_table
from listenlake.operators.topic import decode_topic
from listenlake.streaming import archive, hourly, ingest, views, windows
from listenlake.streaming.views import SNAPSHOT_COLUMNS, latest_snapshot


def _log(spark: SparkSession, data_dir: str, topics: list[str], kafka_servers: str | None = None) -> DataFrame:
    """The topics as a stream: from Kafka when ``kafka_servers`` is given, else from the landed log table."""
    use_utc(spark)
    if kafka_servers:
        return read_kafka_stream(spark, kafka_servers, topics)
    return read_landed_log(spark, data_dir, topics)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(HISTORY_ENTRY).option("maxBytesPerTrigger", BATCH_BYTES)
    return stream_table(reader, data_dir, "listen_history")


def archive_topic_stream(spark: SparkSession, data_dir: str, kafka_servers: str | None = None) -> DataFrame:
    base = run_dir(spark, "archive_stream")
    finish(archive.start_archive(_log(spark, data_dir, [ENRICHED_PLAYS], kafka_servers), f"{base}/archive", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/archive")


def enrich_topic_stream(spark: SparkSession, data_dir: str, kafka_servers: str | None = None) -> DataFrame:
    base = run_dir(spark, "enrich_stream")
    records = _log(spark, data_dir, [RAW_PLAYS], kafka_servers)
    finish(archive.start_enricher(records, read_catalog(spark, data_dir), f"{base}/topic", f"{base}/checkpoint"))
    return decode_topic(spark.read.parquet(f"{base}/topic"))


def ingest_polls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "ingest_stream")
    snapshots = _snapshots(spark, data_dir)
    cursors, catalog = read_cursors(spark, data_dir), read_catalog(spark, data_dir)
    finish(ingest.start_quarantine(snapshots, f"{base}/rejects", f"{base}/checkpoint_rejects"))
    finish(ingest.start_ingest(snapshots, cursors, catalog, base, f"{base}/checkpoint"))
    return ingest.read_ingested(spark, base, f"{base}/checkpoint", catalog)


def history_stream(spark: SparkSession, data_dir: str, n: int = 10, kafka_servers: str | None = None) -> DataFrame:
    base = run_dir(spark, "history_stream")
    records = _log(spark, data_dir, [ENRICHED_PLAYS], kafka_servers)
    finish(windows.start_windows(records, f"{base}/windows", f"{base}/checkpoint", n))
    return windows.read_windows(spark, f"{base}/windows")


def recommendation_feed_stream(spark: SparkSession, data_dir: str, kafka_servers: str | None = None) -> DataFrame:
    base = run_dir(spark, "feed_stream")
    records = _log(spark, data_dir, [RECOMMENDATIONS], kafka_servers)
    finish(windows.start_feed(records, f"{base}/feed", f"{base}/checkpoint"))
    return windows.read_feed(spark, f"{base}/feed")


def recent_views_stream(spark: SparkSession, data_dir: str, kafka_servers: str | None = None) -> DataFrame:
    base = run_dir(spark, "views_stream")
    records = _log(spark, data_dir, [RAW_PLAYS, RECOMMENDATIONS], kafka_servers)
    finish(views.start_views(records, f"{base}/snapshots", f"{base}/checkpoint"))
    return latest_snapshot(spark, f"{base}/snapshots").select(*[c for c in SNAPSHOT_COLUMNS if c != "partition"])


def hourly_plays_stream(spark: SparkSession, data_dir: str, kafka_servers: str | None = None) -> DataFrame:
    base = run_dir(spark, "hourly_stream")
    records = _log(spark, data_dir, [ENRICHED_PLAYS], kafka_servers)
    finish(hourly.start_hourly_plays(records, f"{base}/hours", f"{base}/checkpoint"))
    return hourly.read_hourly_plays(spark, f"{base}/hours")
