"""Weekly support-bot report per repository: label feedback, score and token usage.

Every aggregate is keyed by ``repo`` and left-joined onto the repository list
(distinct repos of issues and workflow runs), so a repository with no activity
still gets a row of zeros.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.numbers import counter_value, ratio_2dp

# The seven feedback labels the report tracks, with their score weights
# (escalated is counted but not scored).
LABEL_WEIGHTS = {
    "bot:helpful": 2,
    "bot:needs-work": -2,
    "bot:wrong-category": -2,
    "bot:off-topic-correct": 1,
    "bot:off-topic-wrong": -1,
    "bot:resolved": 2,
    "bot:escalated": 0,
}
TRACKED_LABELS = list(LABEL_WEIGHTS)

BOT_WORKFLOW = "supportbot.yml"
TELEMETRY_ARTIFACT = "supportbot-telemetry"
TRACKER_LABEL = "bot:performance"
TRACKER_TITLE = "Bot Performance Summary"
SUMMARY_PATH = "perf/bot_performance_summary.json"
LOOKBACK_DAYS = 7


def cutoff(as_of: datetime, days: int = LOOKBACK_DAYS) -> datetime:
    """as_of minus days, cut to whole seconds; there is no upper bound."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return (as_of - timedelta(days=days)).replace(microsecond=0)


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def repositories(issues: DataFrame, runs: DataFrame) -> DataFrame:
    return issues.select("repo").unionByName(runs.select("repo")).distinct()


def exclude_pull_requests(issues: DataFrame) -> DataFrame:
    return issues.where(F.col("pull_request").isNull())


def issues_in_lookback(issues: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Issues (not pull requests) updated at or after the cutoff; page repeats count."""
    return exclude_pull_requests(issues).where(F.col("updated_at") >= _ts(cutoff(as_of, days)))


def runs_in_lookback(runs: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS, workflow: str = BOT_WORKFLOW) -> DataFrame:
    return runs.where((F.col("workflow") == workflow) & (F.col("created_at") >= _ts(cutoff(as_of, days))))


def telemetry_artifacts(artifacts: DataFrame, name: str = TELEMETRY_ARTIFACT) -> DataFrame:
    """Artifacts whose name equals ``name`` ignoring case (no trimming)."""
    return artifacts.where(F.lower(F.col("name")) == name.lower())


def tracked_labels(in_window: DataFrame) -> DataFrame:
    """One row per label element matching a tracked label ignoring case."""
    return (
        in_window.select("repo", "number", F.explode("labels").alias("l"))
        .select("repo", "number", F.lower(F.col("l.name")).alias("label"), F.col("l.name").alias("raw"))
        .where(F.col("label").isin(TRACKED_LABELS))
    )


def _label_count(label: str) -> Column:
    matches = F.filter(F.col("labels"), lambda l: F.lower(l.getField("name")) == label)
    return F.coalesce(F.size(matches), F.lit(0))


def issue_label_totals(in_window: DataFrame) -> DataFrame:
    """Per repository: issue count and each tracked label's occurrences, in one pass.

    Label counts are taken per issue row with array filters, so the aggregation
    combines map-side without exploding labels.
    """
    aggs = [F.count(F.lit(1)).alias("issue_count")]
    aggs += [F.sum(_label_count(l)).cast("long").alias(l) for l in TRACKED_LABELS]
    return in_window.groupBy("repo").agg(*aggs)


def issue_count(repos: DataFrame, totals: DataFrame) -> DataFrame:
    return repos.join(totals, "repo", "left").select(
        "repo", F.coalesce(F.col("issue_count"), F.lit(0)).cast("long").alias("issue_count")
    )


def _filled(totals: DataFrame, repos: DataFrame) -> DataFrame:
    j = repos.join(totals, "repo", "left")
    return j.select(
        "repo",
        F.coalesce(F.col("issue_count"), F.lit(0)).cast("long").alias("issue_count"),
        *[F.coalesce(F.col(f"`{l}`"), F.lit(0)).cast("long").alias(l) for l in TRACKED_LABELS],
    )


def label_counts(repos: DataFrame, totals: DataFrame) -> DataFrame:
    """Seven rows per repository: (repo, label, n), zeros included."""
    f = _filled(totals, repos)
    pairs = F.array(*[F.struct(F.lit(l).alias("label"), F.col(f"`{l}`").alias("n")) for l in TRACKED_LABELS])
    return f.select("repo", F.inline(pairs))


def score_expr() -> Column:
    return sum((F.col(f"`{l}`") * F.lit(w) for l, w in LABEL_WEIGHTS.items()), F.lit(0)).cast("long")


def label_score(repos: DataFrame, totals: DataFrame) -> DataFrame:
    return _filled(totals, repos).select("repo", score_expr().alias("score"))


def run_telemetry(
    runs: DataFrame,
    artifacts: DataFrame,
    records: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Telemetry records of in-window bot runs that have a telemetry artifact.

    Semi joins keep each record once however many matching artifacts its run has.
    """
    keys = ["repo", "run_id"]
    runs_ok = runs_in_lookback(runs, as_of, days).select(*keys).join(
        telemetry_artifacts(artifacts).select(*keys), keys, "left_semi"
    )
    return records.join(runs_ok, keys, "left_semi").select(
        "repo",
        "run_id",
        "file_path",
        counter_value(F.col("tokenUsage.totalTokens")).alias("tokens"),
        counter_value(F.col("commentCount")).alias("comments"),
        counter_value(F.col("loopCount")).alias("loops"),
    )


def counter_values(records: DataFrame) -> DataFrame:
    return records.select(
        "run_id",
        "file_path",
        counter_value(F.col("tokenUsage.totalTokens")).alias("tokens"),
        counter_value(F.col("commentCount")).alias("comments"),
        counter_value(F.col("loopCount")).alias("loops"),
    )


def telemetry_totals(repos: DataFrame, telemetry: DataFrame) -> DataFrame:
    sums = telemetry.groupBy("repo").agg(
        F.count(F.lit(1)).alias("telemetry_runs"),
        F.sum("tokens").alias("total_tokens"),
        F.sum("comments").alias("total_comments"),
        F.sum("loops").alias("total_loops"),
    )
    cols = ["telemetry_runs", "total_tokens", "total_comments", "total_loops"]
    return repos.join(sums, "repo", "left").select(
        "repo", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def token_ratios(totals: DataFrame) -> DataFrame:
    return totals.select(
        "repo",
        ratio_2dp(F.col("total_tokens"), F.col("total_comments")).alias("avg_tokens_per_comment"),
        ratio_2dp(F.col("total_tokens"), F.col("total_loops")).alias("avg_tokens_per_loop"),
    )


def iso_z(value: datetime) -> str:
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc)
    return value.strftime("%Y-%m-%dT%H:%M:%SZ")


def bot_summary(
    issues: DataFrame,
    runs: DataFrame,
    artifacts: DataFrame,
    records: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """The eleven-field summary per repository."""
    repos = repositories(issues, runs)
    labels = _filled(issue_label_totals(issues_in_lookback(issues, as_of, days)), repos)
    tel = telemetry_totals(repos, run_telemetry(runs, artifacts, records, as_of, days))
    joined = labels.join(tel, "repo")
    label_map = F.map_from_arrays(
        F.array(*[F.lit(l) for l in TRACKED_LABELS]), F.array(*[F.col(f"`{l}`") for l in TRACKED_LABELS])
    )
    return joined.select(
        "repo",
        F.lit(iso_z(as_of)).alias("generated_at"),
        F.lit(days).cast("int").alias("window_days"),
        "issue_count",
        label_map.alias("labels"),
        score_expr().alias("score"),
        "telemetry_runs",
        "total_tokens",
        "total_comments",
        "total_loops",
        ratio_2dp(F.col("total_tokens"), F.col("total_comments")).alias("avg_tokens_per_comment"),
        ratio_2dp(F.col("total_tokens"), F.col("total_loops")).alias("avg_tokens_per_loop"),
    )


def render_report(summary: DataFrame, summary_path: str = SUMMARY_PATH) -> DataFrame:
    """Multi-line report text per repository, ready to post."""
    lines = [
        F.concat(F.lit("# Support bot report for "), F.col("repo")),
        F.concat(F.lit("Window: last "), F.col("window_days").cast("string"), F.lit(" days up to "), F.col("generated_at")),
        F.concat(F.lit("Issues: "), F.col("issue_count").cast("string")),
        F.concat(F.lit("Score: "), F.col("score").cast("string")),
        *[F.concat(F.lit(f"{l}: "), F.element_at("labels", F.lit(l)).cast("string")) for l in TRACKED_LABELS],
        F.concat(F.lit("Telemetry records: "), F.col("telemetry_runs").cast("string")),
        F.concat(F.lit("Tokens: "), F.col("total_tokens").cast("string")),
        F.concat(F.lit("Tokens per comment: "), F.format_string("%.2f", F.col("avg_tokens_per_comment"))),
        F.concat(F.lit("Tokens per loop: "), F.format_string("%.2f", F.col("avg_tokens_per_loop"))),
        F.lit(f"Summary: {summary_path}"),
    ]
    return summary.withColumn("body", F.concat_ws("\n", *lines))


def find_tracker(issues: DataFrame, label: str = TRACKER_LABEL, title: str = TRACKER_TITLE) -> DataFrame:
    """Highest-numbered open issue per repository with the tracker label and title."""
    has_label = F.exists(F.col("labels"), lambda l: F.lower(l.getField("name")) == label.lower())
    candidates = issues.where(
        (F.lower(F.col("state")) == "open") & has_label & (F.lower(F.col("title")) == title.lower())
    )
    return candidates.groupBy("repo").agg(F.max("number").alias("issue_number"))


def missing_trackers(
    repos: DataFrame, trackers: DataFrame, label: str = TRACKER_LABEL, title: str = TRACKER_TITLE
) -> DataFrame:
    return repos.join(trackers, "repo", "left_anti").select("repo", F.lit(title).alias("title"), F.lit(label).alias("label"))


def bot_report(
    issues: DataFrame,
    runs: DataFrame,
    artifacts: DataFrame,
    records: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    summary_path: str = SUMMARY_PATH,
) -> DataFrame:
    """Summary columns, the tracking issue number and the report body per repository."""
    summary = render_report(bot_summary(issues, runs, artifacts, records, as_of, days), summary_path)
    with_issue = summary.join(find_tracker(issues), "repo", "left")
    return with_issue.select(*[c for c in summary.columns if c != "body"], "issue_number", "body")
