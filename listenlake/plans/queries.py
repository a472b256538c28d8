"""Batch queries over the landed tables in ``data_dir``.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected. Parameters take the service defaults; the report and recommendation
clocks are fixed parameters so that reruns are reproducible.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators import analytics, enrich, feedback, ingest, recommend, report, rubrics, topic, views
from listenlake.session import use_utc
from listenlake.sources.artifacts import landed_downloads, telemetry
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

REPORT_AS_OF = datetime(2025, 12, 28, tzinfo=timezone.utc)
BACKTEST_SPLIT = datetime(2025, 10, 1, tzinfo=timezone.utc)
RECORDS_NOW = datetime(2025, 12, 28, tzinfo=timezone.utc)


def _records(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, data_dir, *topics)


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_history(spark, data_dir), read_cursors(spark, data_dir)


# --- message log ---------------------------------------------------------------


def decode_topic(spark: SparkSession, data_dir: str, topic_name: str = ENRICHED_PLAYS) -> DataFrame:
    return topic.decode_topic(_records(spark, data_dir, topic_name))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.event_times(_records(spark, data_dir, RAW_PLAYS, ENRICHED_PLAYS)).drop("user_id")


def flatten_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.flatten_plays(_records(spark, data_dir, ENRICHED_PLAYS))


def peek_topic(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return topic.peek_topic(_records(spark, data_dir), n)


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.undecodable_messages(_records(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    return topic.late_messages(_records(spark, data_dir, RAW_PLAYS, ENRICHED_PLAYS), threshold_seconds)


def archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.archive_dedup(_records(spark, data_dir, ENRICHED_PLAYS))


def top_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_tracks(archive_dedup(spark, data_dir), k)


def daily_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_listening_time(archive_dedup(spark, data_dir))


def listener_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = analytics.SESSION_GAP_SECONDS) -> DataFrame:
    """Listening sessions over the deduplicated archive (gaps over 30 minutes split)."""
    return analytics.listener_sessions(archive_dedup(spark, data_dir), gap_seconds)


def artist_reach_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.artist_reach_by_week(topic.distinct_plays(_records(spark, data_dir, ENRICHED_PLAYS)))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.listener_retention(archive_dedup(spark, data_dir))


def track_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.track_reach_approx(_records(spark, data_dir, ENRICHED_PLAYS))


# --- ingest ---------------------------------------------------------------------


def history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.history_entries(_history(spark, data_dir)[0])


def snapshot_head(spark: SparkSession, data_dir: str, limit: int = ingest.HEAD_LIMIT) -> DataFrame:
    return ingest.snapshot_head(_history(spark, data_dir)[0], limit)


def play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.play_times(_history(spark, data_dir)[0])


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.history_rejects(_history(spark, data_dir)[0])


def local_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.local_play_time(_history(spark, data_dir)[0])


def primary_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.primary_artist(_history(spark, data_dir)[0])


def message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.message_keys(_history(spark, data_dir)[0])


def normalize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalize_plays(_history(spark, data_dir)[0])


def resume_cursor(spark: SparkSession, data_dir: str, reset: bool = False) -> DataFrame:
    history, cursors = _history(spark, data_dir)
    return ingest.resume_cursor(history, cursors, reset)


def after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.after_cursor(*_history(spark, data_dir))


def replay_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.replay_polls(*_history(spark, data_dir))


def publish_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.publish_order(*_history(spark, data_dir))


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.advance_cursor(*_history(spark, data_dir))


def dropped_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dropped_late_plays(*_history(spark, data_dir))


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    history, cursors = _history(spark, data_dir)
    return ingest.ingest_polls(history, cursors, read_catalog(spark, data_dir))


def encode_play_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    from listenlake.operators.publish import play_messages

    history, cursors = _history(spark, data_dir)
    plays = ingest.enriched_published(history, cursors, read_catalog(spark, data_dir))
    return play_messages(plays).select(
        "user_id", "seq", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# --- catalog ----------------------------------------------------------------------


def catalog_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return enrich.catalog_durations(read_catalog(spark, data_dir)).drop("outcome")


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_plays(_records(spark, data_dir, RAW_PLAYS), read_catalog(spark, data_dir))


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    history, _ = _history(spark, data_dir)
    return enrich.enrichment_gaps(ingest.distinct_entries(history, "videoId"), read_catalog(spark, data_dir))


# --- recommendations ------------------------------------------------------------


def track_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.track_labels(_records(spark, data_dir, ENRICHED_PLAYS))


def trailing_history(spark: SparkSession, data_dir: str, n: int = recommend.WINDOW) -> DataFrame:
    return recommend.trailing_history(_records(spark, data_dir, ENRICHED_PLAYS), n)


def full_windows(spark: SparkSession, data_dir: str, n: int = recommend.WINDOW) -> DataFrame:
    return recommend.full_windows(_records(spark, data_dir, ENRICHED_PLAYS), n)


def recommendation_prompts(spark: SparkSession, data_dir: str, n: int = recommend.WINDOW) -> DataFrame:
    return recommend.recommendation_prompts(_records(spark, data_dir, ENRICHED_PLAYS), n)


def colisten_recommendations(spark: SparkSession, data_dir: str, n: int = recommend.WINDOW, k: int = 3) -> DataFrame:
    return recommend.colisten_recommendations(_records(spark, data_dir, ENRICHED_PLAYS), n, k)


def recommender_backtest(spark: SparkSession, data_dir: str, split: datetime = BACKTEST_SPLIT) -> DataFrame:
    return recommend.recommender_backtest(_records(spark, data_dir, ENRICHED_PLAYS), split)


def feedback_prompts(spark: SparkSession, data_dir: str, n: int = recommend.WINDOW) -> DataFrame:
    plays = _records(spark, data_dir, ENRICHED_PLAYS)
    return feedback.feedback_prompts(plays, read_table(spark, data_dir, "track_feedback"), n)


def recommendation_hit_rate(spark: SparkSession, data_dir: str, days: int = feedback.HIT_DAYS) -> DataFrame:
    recs = _records(spark, data_dir, RECOMMENDATIONS)
    return feedback.recommendation_hit_rate(recs, archive_dedup(spark, data_dir), days)


def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = topic.decode_recommendations(_records(spark, data_dir, RECOMMENDATIONS))
    return recommend.clean_responses(recs)


# --- views ------------------------------------------------------------------------


def nonempty_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.nonempty_recommendations(_records(spark, data_dir, RECOMMENDATIONS))


def retain_last_plays(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return views.retain_last_plays(_records(spark, data_dir, RAW_PLAYS), n)


def retain_last_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return views.retain_last_recommendations(_records(spark, data_dir, RECOMMENDATIONS), n)


def recent_plays(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return views.recent_plays(_records(spark, data_dir, RAW_PLAYS), k)


def latest_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_recommendation(
        _records(spark, data_dir, RAW_PLAYS), _records(spark, data_dir, RECOMMENDATIONS)
    )


def recommendation_feed(spark: SparkSession, data_dir: str, after: int = 0) -> DataFrame:
    return views.recommendation_feed(_records(spark, data_dir, RECOMMENDATIONS), after)


# --- bot report -------------------------------------------------------------------


def _report_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    return (
        read_table(spark, data_dir, "issues"),
        read_table(spark, data_dir, "workflow_runs"),
        read_table(spark, data_dir, "run_artifacts"),
        read_table(spark, data_dir, "telemetry_records"),
    )


def exclude_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    issues = _report_inputs(spark, data_dir)[0]
    return report.exclude_pull_requests(issues).select("repo", "number", "title", "state", "updated_at")


def issues_in_lookback(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    issues = _report_inputs(spark, data_dir)[0]
    return report.issues_in_lookback(issues, as_of, days).select("repo", "number", "state", "updated_at")


def runs_in_lookback(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    runs = _report_inputs(spark, data_dir)[1]
    return report.runs_in_lookback(runs, as_of, days).select("repo", "run_id", "created_at")


def telemetry_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    artifacts = _report_inputs(spark, data_dir)[2]
    return report.telemetry_artifacts(artifacts).select("repo", "run_id", "artifact_id", "name", "archive_download_url")


def read_telemetry_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry records inside the downloaded archives."""
    archives = landed_downloads(read_table(spark, data_dir, "artifact_archives"))
    return telemetry(archives, read_table(spark, data_dir, "run_artifacts"))


def tracked_labels(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    issues = _report_inputs(spark, data_dir)[0]
    return report.tracked_labels(report.issues_in_lookback(issues, as_of, days))


def run_telemetry(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    _, runs, artifacts, records = _report_inputs(spark, data_dir)
    return report.run_telemetry(runs, artifacts, records, as_of, days)


def counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.counter_values(_report_inputs(spark, data_dir)[3])


def find_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.find_tracker(_report_inputs(spark, data_dir)[0])


def missing_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    issues, runs, _, _ = _report_inputs(spark, data_dir)
    return report.missing_trackers(report.repositories(issues, runs), report.find_tracker(issues))


def _label_totals(spark: SparkSession, data_dir: str, as_of: datetime, days: int) -> tuple[DataFrame, DataFrame]:
    issues, runs, _, _ = _report_inputs(spark, data_dir)
    repos = report.repositories(issues, runs)
    return repos, report.issue_label_totals(report.issues_in_lookback(issues, as_of, days))


def issue_count(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return report.issue_count(*_label_totals(spark, data_dir, as_of, days))


def label_counts(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return report.label_counts(*_label_totals(spark, data_dir, as_of, days))


def label_score(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return report.label_score(*_label_totals(spark, data_dir, as_of, days))


def telemetry_totals(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    issues, runs, artifacts, records = _report_inputs(spark, data_dir)
    repos = report.repositories(issues, runs)
    return report.telemetry_totals(repos, report.run_telemetry(runs, artifacts, records, as_of, days))


def token_ratios(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return report.token_ratios(telemetry_totals(spark, data_dir, as_of, days))


def bot_summary(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return report.bot_summary(*_report_inputs(spark, data_dir), as_of, days)


def render_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return report.render_report(bot_summary(spark, data_dir, as_of, days)).select("repo", "body")


def bot_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return report.bot_report(*_report_inputs(spark, data_dir), as_of, days)


def append_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return bot_report(spark, data_dir, as_of, days).select("repo", "issue_number", "generated_at", "body")


# --- rubrics ----------------------------------------------------------------------


def _rubric_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    return (
        read_table(spark, data_dir, "agent_outputs"),
        read_table(spark, data_dir, "rubrics"),
        read_table(spark, data_dir, "agent_grades"),
    )


def rubric_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rubrics.rubric_items(_rubric_inputs(spark, data_dir)[1])


def schema_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs, rubric_table, _ = _rubric_inputs(spark, data_dir)
    return rubrics.schema_valid(outputs, rubric_table)


def no_hallucinated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs, rubric_table, _ = _rubric_inputs(spark, data_dir)
    return rubrics.no_hallucinated_versions(outputs, rubric_table)


def tool_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs, rubric_table, _ = _rubric_inputs(spark, data_dir)
    return rubrics.tool_allowlist(outputs, rubric_table)


def question_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs, rubric_table, _ = _rubric_inputs(spark, data_dir)
    return rubrics.question_mapping(outputs, rubric_table)


def secret_request_ban(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs, rubric_table, _ = _rubric_inputs(spark, data_dir)
    return rubrics.secret_request_ban(outputs, rubric_table)


def judge_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return rubrics.judge_points(*_rubric_inputs(spark, data_dir))


def rubric_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return rubrics.rubric_scoring(*_rubric_inputs(spark, data_dir))


def rubric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs, rubric_table, grades = _rubric_inputs(spark, data_dir)
    return rubrics.rubric_scores(rubrics.rubric_scoring(outputs, rubric_table, grades), rubric_table)


def agent_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rubrics.agent_pass_rates(rubric_scores(spark, data_dir))
