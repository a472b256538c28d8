"""Jobs that write (archive, merges, report) and the dashboard views."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from listenlake.operators import analytics, report, rubrics, topic
from listenlake.plans import jobs, queries
from listenlake.sources import sinks
from listenlake.sources.tables import ENRICHED_PLAYS, read_topic


def test_track_reach_within_five_percent(spark, sf01):
    approx = queries.track_reach_approx(spark, sf01)
    plays = topic.decode_plays(read_topic(spark, sf01, ENRICHED_PLAYS)).where(
        F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
    )
    exact = plays.groupBy("track_id").agg(F.countDistinct("user_id").alias("exact"), F.count("*").alias("n"))
    j = approx.join(exact, "track_id", "full")
    assert j.where(F.col("listeners").isNull() | F.col("exact").isNull()).count() == 0
    assert j.where(F.abs(F.col("listeners") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert j.where(F.col("plays") != F.col("n")).count() == 0


def test_archive_rerun_adds_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "archive")
    jobs.archive_job(spark, odd, out)
    first = spark.read.parquet(out).count()
    jobs.archive_job(spark, odd, out)
    assert spark.read.parquet(out).count() == first == queries.flatten_plays(spark, odd).count()


def test_merge_is_idempotent_and_subset_safe(spark, odd, tmp_path):
    table = str(tmp_path / "dedup")
    records = read_topic(spark, odd, ENRICHED_PLAYS)
    half = records.where(F.col("offset") % 2 == 0)
    sinks.merge_messages(spark, half, table)
    sinks.merge_messages(spark, records, table)
    sinks.merge_messages(spark, half, table)
    got = jobs.read_dedup(spark, table)
    expected = queries.archive_dedup(spark, odd)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_dedup_counts_copies(spark, odd):
    d = queries.archive_dedup(spark, odd)
    records = read_topic(spark, odd, ENRICHED_PLAYS).where(F.col("value").isNotNull()).count()
    assert d.agg(F.sum("copies")).first()[0] == records


def test_daily_time_sums_durations(spark):
    # made-up archive rows for the test
    rows = spark.createDataFrame(
        [
            ("u", datetime(2025, 11, 2, 3, 0, tzinfo=timezone.utc), 1000),
            ("u", datetime(2025, 11, 2, 5, 30, tzinfo=timezone.utc), None),
            ("u", datetime(2025, 11, 2, 6, 30, tzinfo=timezone.utc), 500),
            (None, datetime(2025, 11, 2, 6, 30, tzinfo=timezone.utc), 500),
        ],
        "user_id string, ts timestamp, duration_ms long",
    )
    got = sorted(tuple(r) for r in analytics.daily_listening_time(rows).collect())
    assert [(str(d), p, ms, u) for _, d, p, ms, u in got] == [("2025-11-01", 1, 1000, 0), ("2025-11-02", 2, 500, 1)]


def test_report_text_and_empty_repository(spark):
    issues = spark.createDataFrame(
        [
            ("o/a", 1, "x", "open", datetime(2025, 12, 27, tzinfo=timezone.utc), [("BOT:Helpful",), ("bot:escalated",), ("bug",)], None),
            ("o/a", 2, "Bot Performance Summary", "OPEN", datetime(2025, 1, 1, tzinfo=timezone.utc), [("Bot:Performance",)], None),
            ("o/a", 3, "pr", "open", datetime(2025, 12, 27, tzinfo=timezone.utc), [("bot:helpful",)], "{}"),
            ("o/a", 4, "old", "open", datetime(2025, 12, 20, 23, 59, 59, tzinfo=timezone.utc), [("bot:helpful",)], None),
        ],
        "repo string, number long, title string, state string, updated_at timestamp, labels array<struct<name:string>>, pull_request string",
    )
    runs = spark.createDataFrame(
        [("o/b", 7, "supportbot.yml", datetime(2025, 12, 22, tzinfo=timezone.utc))],
        "repo string, run_id long, workflow string, created_at timestamp",
    )
    artifacts = spark.createDataFrame([("o/b", 7, 70, "SupportBot-Telemetry")], "repo string, run_id long, artifact_id long, name string")
    records = spark.createDataFrame(
        [("o/b", 7, "a.json", ("1",), "8", "2.5"), ("o/b", 7, "d/b.json", None, "n/a", "3.5")],
        "repo string, run_id long, file_path string, tokenUsage struct<totalTokens:string>, commentCount string, loopCount string",
    )
    as_of = datetime(2025, 12, 28, tzinfo=timezone.utc)
    out = {r.repo: r for r in report.bot_report(issues, runs, artifacts, records, as_of).collect()}
    a, b = out["o/a"], out["o/b"]
    # the tracker (#2) was updated long before the window; #3 is a pull request; #4 is one second early
    assert (a.issue_count, a.score, a.issue_number) == (1, 2, 2)
    assert a.labels["bot:helpful"] == 1 and a.labels["bot:escalated"] == 1 and a.labels["bot:resolved"] == 0
    assert (b.issue_count, b.telemetry_runs, b.total_tokens, b.total_comments, b.total_loops) == (0, 2, 1, 8, 6)
    assert (b.avg_tokens_per_comment, b.avg_tokens_per_loop, b.issue_number) == (0.12, 0.17, None)
    assert b.body.split("\n") == [
        "# Support bot report for o/b",
        "Window: last 7 days up to 2025-12-28T00:00:00Z",
        "Issues: 0",
        "Score: 0",
        "bot:helpful: 0",
        "bot:needs-work: 0",
        "bot:wrong-category: 0",
        "bot:off-topic-correct: 0",
        "bot:off-topic-wrong: 0",
        "bot:resolved: 0",
        "bot:escalated: 0",
        "Telemetry records: 2",
        "Tokens: 1",
        "Tokens per comment: 0.12",
        "Tokens per loop: 0.17",
        "Summary: perf/bot_performance_summary.json",
    ]


def test_rubric_pass_threshold(spark, sf01):
    scores = queries.rubric_scores(spark, sf01)
    assert scores.where(F.col("total") != F.col("rule_points") + F.col("judge_points")).count() == 0
    assert scores.where(F.col("passed") != (F.col("total") >= 7)).count() == 0
    items = queries.rubric_scoring(spark, sf01)
    per_output = items.groupBy("output_id").count()
    assert per_output.where("count < 2").count() == 0
    assert rubrics.RULES == ["schema_valid", "no_hallucinated_versions", "tool_allowlist", "question_mapping", "secret_request_ban"]


def test_sessions_match_brute_force(spark, odd):
    gap = 30 * 60
    archive = queries.archive_dedup(spark, odd)
    pdf = archive.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", "partition", "offset", "ts", "track_id", "duration_ms"
    ).toPandas()
    expected = {}
    for user, g in pdf.sort_values(["ts", "partition", "offset"]).groupby("user_id", sort=False):
        session, prev, rows = 0, None, []
        for r in g.itertuples(index=False):
            if prev is None or (r.ts - prev).total_seconds() > gap:
                session += 1
                rows.append([])
            rows[-1].append(r)
            prev = r.ts
        for i, s in enumerate(rows, start=1):
            durations = [x.duration_ms for x in s if x.duration_ms == x.duration_ms and x.duration_ms is not None]
            tracks = {x.track_id for x in s if x.track_id is not None}
            expected[(user, i)] = (s[0].ts, s[-1].ts, len(s), len(tracks), int(sum(durations)))
    got = {
        (r.user_id, r.session): (r.started_at, r.ended_at, r.plays, r.tracks, r.listened_ms)
        for r in queries.listener_sessions(spark, odd).collect()
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert (g[2], g[3], g[4]) == v[2:], k
        assert g[0].replace(tzinfo=None) == v[0].to_pydatetime().replace(tzinfo=None), k
