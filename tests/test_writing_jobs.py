"""Jobs that write, each run twice. Data not read from the test tables is made up."""

from __future__ import annotations

import io
import json
import zipfile

from pyspark.sql import functions as F

from listenlake.operators import views
from listenlake.plans import jobs, queries
from listenlake.sources.artifacts import archive_entries, downloads, landed_downloads, read_telemetry_archives, telemetry
from listenlake.sources.sinks import latest_version
from listenlake.sources.tables import read_cursors, read_table


def test_ingest_job_publishes_once(spark, sf001, tmp_path):
    out = str(tmp_path)
    plays = jobs.ingest_job(spark, sf001, out)
    expected = queries.ingest_polls(spark, sf001)
    assert plays.drop("has_album").exceptAll(expected).count() == 0
    log = spark.read.parquet(f"{out}/topic/listening_events")
    count, rejects = log.count(), spark.read.parquet(f"{out}/rejects").count()
    assert count == plays.count() == expected.count() > 0
    saved = {r.user_id: r for r in latest_version(spark, f"{out}/cursors")[1].collect()}
    landed = {r.user_id: r for r in read_cursors(spark, sf001).collect()}
    assert set(landed) <= set(saved)
    for user, before in landed.items():
        assert before.last_ts is None or saved[user].last_ts >= before.last_ts
        assert saved[user].last_ts != before.last_ts or saved[user].saved_at == before.saved_at

    assert jobs.ingest_job(spark, sf001, out).count() == 0
    assert spark.read.parquet(f"{out}/topic/listening_events").count() == count
    assert spark.read.parquet(f"{out}/rejects").count() == rejects == queries.history_rejects(spark, sf001).count()
    assert {r.user_id: r for r in latest_version(spark, f"{out}/cursors")[1].collect()} == saved

    # a reset publishes all again, behind what the log holds
    again = jobs.ingest_job(spark, sf001, out, reset=True).count()
    log = spark.read.parquet(f"{out}/topic/listening_events")
    offsets = log.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.countDistinct("offset").alias("n"), F.count("*").alias("rows"))
    assert all((r.low, r.high + 1, r.n) == (0, r.rows, r.rows) for r in offsets.collect())
    assert log.count() == count + again >= 2 * count


def test_published_plays_keep_their_order_and_feed_the_views(spark, sf001, tmp_path):
    plays = jobs.ingest_job(spark, sf001, str(tmp_path))
    log = spark.read.parquet(f"{tmp_path}/topic/listening_events").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    at = log.select(F.col("key").cast("string").alias("key"), F.get_json_object(F.col("value").cast("string"), "$.track_id").alias("track_id"), "offset")
    by_user = {}
    for r in plays.select("user_id", "seq", "key", "track_id").join(at, ["key", "track_id"]).collect():
        by_user.setdefault(r.user_id, {}).setdefault(r.seq, []).append(r.offset)
    for offsets in by_user.values():
        single = [o[0] for _, o in sorted(offsets.items()) if len(o) == 1]
        assert single == sorted(single)
    assert views.recent_plays(log, 20).count() == plays.withColumn("_n", F.lit(1)).groupBy("user_id").count().select(F.sum(F.least("count", F.lit(20)))).first()[0]


def test_report_log_grows_and_summaries_are_replaced(spark, sf001, tmp_path):
    out = str(tmp_path)
    repos = jobs.report_job(spark, sf001, out).count()
    jobs.report_job(spark, sf001, out)
    assert spark.read.parquet(f"{out}/report_log").count() == 2 * repos
    assert spark.read.json(f"{out}/summary").count() == repos == queries.bot_report(spark, sf001).count()
    assert spark.read.parquet(f"{out}/trackers_to_create").count() == queries.missing_trackers(spark, sf001).count()


def test_quarantine_and_scores_do_not_grow(spark, sf001, tmp_path):
    for _ in range(2):
        jobs.quarantine_job(spark, sf001, f"{tmp_path}/quarantine")
        items = jobs.rubric_job(spark, sf001, f"{tmp_path}/rubrics")
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == queries.undecodable_messages(spark, sf001).count()
    assert items.count() == queries.rubric_scoring(spark, sf001).count()
    assert spark.read.parquet(f"{tmp_path}/rubrics/scores").count() == queries.rubric_scores(spark, sf001).count()


def test_recommendations_are_published_without_key(spark, tmp_path):
    records = spark.createDataFrame([("u", 7, "a song", "2025-01-01T00:00:00"), ("u", 9, "b song", "2025-01-01T00:00:00")], "user_id string, seq long, recommendations string, timestamp string")
    for _ in range(2):
        jobs.publish_recommendations(records, f"{tmp_path}/topic")
    log = spark.read.parquet(f"{tmp_path}/topic")
    feed = views.recommendation_feed(log).orderBy("position").collect()
    assert [(r.position, r.offset, r.recommendations) for r in feed] == [(1, 0, "a song"), (2, 1, "b song"), (3, 2, "a song"), (4, 3, "b song")]
    assert log.where("key is not null").count() == 0


def test_damaged_archives_are_set_aside(spark, tmp_path):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("deep/er/a.json", '{"commentCount": "3"}')
        z.writestr("b.json", b'{"commentCount": "\xff"}')
        z.writestr("notes.txt", "left out")
    (tmp_path / "1.zip").write_bytes(packed.getvalue())
    (tmp_path / "2.zip").write_bytes(packed.getvalue()[:40])
    artifacts = spark.createDataFrame([("o/a", 5, 1, "supportbot-telemetry"), ("o/a", 6, 2, "supportbot-telemetry")], "repo string, run_id long, artifact_id long, name string")
    found = read_telemetry_archives(spark, str(tmp_path), artifacts).collect()
    assert [(r.run_id, r.file_path, r.commentCount) for r in found] == [(5, "deep/er/a.json", "3")]
    rejects = {(r.path.rsplit("/", 1)[1], r.file_path, r.problem) for r in archive_entries(downloads(spark, str(tmp_path))).where("problem is not null").collect()}
    assert rejects == {("1.zip", "b.json", "not_utf8"), ("2.zip", None, "damaged_archive")}


def test_landed_archives_are_read_or_set_aside(spark, sf01):
    landed = read_table(spark, sf01, "artifact_archives")
    expected, problems = set(), set()
    names = {r.artifact_id for r in read_table(spark, sf01, "run_artifacts").collect() if r.name.lower() == "supportbot-telemetry"}
    for artifact, content in landed.select("artifact_id", "content").collect():
        if content is None or not zipfile.is_zipfile(io.BytesIO(content)):
            problems.add((f"{artifact}.zip", None))
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for name in z.namelist():
                if name.endswith(".json"):
                    try:
                        record = json.loads(z.read(name))
                    except ValueError:
                        problems.add((f"{artifact}.zip", name))
                        continue
                    if isinstance(record, dict) and artifact in names:
                        comments = record.get("commentCount")
                        expected.add((artifact, name, None if comments is None else str(comments)))
    found = [(r.artifact_id, r.file_path, r.commentCount) for r in queries.read_telemetry_archives(spark, sf01).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {(r.path, r.file_path) for r in archive_entries(landed_downloads(landed)).where("problem is not null").collect()} == problems != set()


def test_an_array_of_records_is_read_whole(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("a.json", '[{"commentCount": 1}, {"commentCount": 2}]')  # made up for the test
    archives = spark.createDataFrame([(1, packed.getvalue())], "artifact_id long, content binary")
    artifacts = spark.createDataFrame([("o/a", 5, 1, "supportbot-telemetry")], "repo string, run_id long, artifact_id long, name string")
    assert sorted(r.commentCount for r in telemetry(landed_downloads(archives), artifacts).collect()) == ["1", "2"]
