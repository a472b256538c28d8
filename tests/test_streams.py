"""Streams equal their batch queries across micro-batch splits and a restart.

Inputs are the odd copy of the tables, cut into several files in arrival order
(polls and listeners' plays are cut mid-way). Each run reads one file per
micro-batch; the first run sees only half of the files, the second resumes from
the checkpoint after the rest have landed.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from listenlake.operators import ingest, recommend, topic, views
from listenlake.operators.enrich import enrich_plays
from listenlake.plans import queries, streams
from listenlake.schemas import HISTORY_ENTRY
from listenlake.sources.log import read_log_stream
from listenlake.sources.tables import ENRICHED_PLAYS, RAW_PLAYS, RECOMMENDATIONS, as_instants, read_catalog, read_cursors, read_history, read_topic
from listenlake.streaming import archive, hourly, keyed, views as view_stream, windows
from listenlake.streaming.ingest import read_ingested, start_ingest
from listenlake.streaming.recommend import start_recommender

SLICES = 6


def land_slices(spark, df, order, folder, slices=SLICES):
    """Write ``df`` in ``order`` as ``slices`` files with rising modification times."""
    ordered = df.withColumn("_i", F.row_number().over(Window.orderBy(*order)) - 1)
    total = ordered.count()
    step = -(-total // slices)
    paths = []
    for k in range(slices):
        part = f"{folder}/slice={k:02d}"
        ordered.where((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).drop("_i").coalesce(1).write.parquet(part)
        paths.append(part)
    return paths


def move_files(parts, source, start_mtime):
    """Make the slices visible to the stream source, oldest first."""
    n = 0
    for part in parts:
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                target = f"{source}/{os.path.basename(part)}-{name}"
                os.link(f"{part}/{name}", target)
                os.utime(target, (start_mtime + n, start_mtime + n))
                n += 1


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def same(a, b, cols):
    pa = a.select(*cols).toPandas().astype(str).sort_values(cols).reset_index(drop=True)
    pb = b.select(*cols).toPandas().astype(str).sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(pa, pb)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def _staged_topic(spark, odd, work, topics, order=("offset", "partition", "topic")):
    records = read_topic(spark, odd, *topics)
    parts = land_slices(spark, records, order, f"{work}/staging")
    os.makedirs(f"{work}/source")
    return parts


def _two_runs(start, parts, work):
    move_files(parts[: SLICES // 2], f"{work}/source", 1_000_000_000)
    run(start())
    move_files(parts[SLICES // 2 :], f"{work}/source", 1_000_100_000)
    run(start())


def test_history_stream_equals_full_windows(spark, odd, work):
    parts = _staged_topic(spark, odd, work, [ENRICHED_PLAYS])

    def start():
        src = read_log_stream(spark, f"{work}/source", files_per_batch=1)
        return windows.start_windows(src, f"{work}/out", f"{work}/ck")

    _two_runs(start, parts, work)
    expected = recommend.full_windows(read_topic(spark, odd, ENRICHED_PLAYS))
    got = windows.read_windows(spark, f"{work}/out")
    assert got.count() == expected.count()
    same(got, expected, ["partition", "offset", "user_id", "position", "history"])


@pytest.mark.parametrize("order", [("offset", "partition"), ("partition", "offset")], ids=["partitions_advance_together", "one_partition_after_another"])
def test_feed_stream_equals_feed(spark, odd, work, order):
    parts = _staged_topic(spark, odd, work, [RECOMMENDATIONS], order)

    def start():
        src = read_log_stream(spark, f"{work}/source", files_per_batch=1)
        return windows.start_feed(src, f"{work}/out", f"{work}/ck")

    _two_runs(start, parts, work)
    expected = views.recommendation_feed(read_topic(spark, odd, RECOMMENDATIONS))
    same(windows.read_feed(spark, f"{work}/out"), expected, ["user_id", "position", "offset", "recommendations", "timestamp"])


def test_archive_stream_equals_flatten(spark, odd, work):
    parts = _staged_topic(spark, odd, work, [ENRICHED_PLAYS])

    def start():
        src = read_log_stream(spark, f"{work}/source", files_per_batch=1)
        return archive.start_archive(src, f"{work}/out", f"{work}/ck")

    _two_runs(start, parts, work)
    expected = topic.flatten_plays(read_topic(spark, odd, ENRICHED_PLAYS))
    same(spark.read.parquet(f"{work}/out"), expected, expected.columns)


def test_views_stream_equals_retained(spark, odd, work):
    parts = _staged_topic(spark, odd, work, [RAW_PLAYS, RECOMMENDATIONS])

    def start():
        src = read_log_stream(spark, f"{work}/source", files_per_batch=1)
        return view_stream.start_views(src, f"{work}/snap", f"{work}/ck")

    _two_runs(start, parts, work)
    got = view_stream.latest_snapshot(spark, f"{work}/snap")
    records = read_topic(spark, odd)
    expected = (
        views.retain_last_plays(records.where(F.col("topic") == RAW_PLAYS), 100)
        .select(F.lit("plays").alias("view"), "user_id", "rank", "offset")
        .unionByName(
            views.retain_last_recommendations(records.where(F.col("topic") == RECOMMENDATIONS), 10).select(
                F.lit("recommendations").alias("view"), "user_id", "rank", "offset"
            )
        )
    )
    same(got, expected, ["view", "user_id", "rank", "offset"])


def test_hourly_counts_equal_one_pass(spark, odd, work):
    parts = _staged_topic(spark, odd, work, [ENRICHED_PLAYS])

    def start():
        src = read_log_stream(spark, f"{work}/source", files_per_batch=1)
        return hourly.start_hourly_plays(src, f"{work}/out", f"{work}/ck")

    _two_runs(start, parts, work)
    expected = hourly.hourly_counts(read_topic(spark, odd))
    assert expected.agg(F.sum("plays")).first()[0] == topic.flatten_plays(read_topic(spark, odd, ENRICHED_PLAYS)).where("track_id is not null and ts is not null").count()
    same(hourly.read_hourly_plays(spark, f"{work}/out"), expected, expected.columns)

    # the last batch again, as after a stop between its output and its commit
    os.remove(f"{work}/ck/commits/{SLICES - 1}")
    if os.path.exists(f"{work}/ck/commits/.{SLICES - 1}.crc"):
        os.remove(f"{work}/ck/commits/.{SLICES - 1}.crc")
    run(start())
    same(hourly.read_hourly_plays(spark, f"{work}/out"), expected, expected.columns)


def test_keyed_state_rewrites_what_a_batch_touches(spark, work):
    def keys(*names):
        return spark.createDataFrame([(n, 1) for n in names], "name string, n long")

    state, expected = keyed.KeyedState(spark, work, "name", "name string, n long", holders=4), {}
    for batch, names in enumerate([["a", "b"], ["b", "c"], ["c"], [], ["a"], ["d", "e"], ["e"], ["b"], ["a"]]):
        for _ in range(2):  # each batch twice: a repetition starts from the same state
            before = state.before(batch, keys(*names))
            touched = {r.name for r in before.collect()}
            assert touched >= set(names) & set(expected)
            state.save(batch, before.unionByName(keys(*names)).groupBy("name").agg(F.sum("n").alias("n")))
        for name in names:
            expected[name] = expected.get(name, 0) + 1
        assert {r.name: r.n for r in keyed.KeyedState(spark, work, "name", "name string, n long").latest().collect()} == expected
    assert len([f for f in os.listdir(work) if f.startswith("batch=")]) < 7  # folders that nothing needs are gone


def test_recommender_stream_publishes_once(spark, odd, work):
    """A restart calls the model for new windows only; refused prompts are not published. The model is made up."""
    parts = _staged_topic(spark, odd, work, [ENRICHED_PLAYS])
    now = datetime(2025, 1, 1, tzinfo=timezone.utc)

    def factory():
        def model(prompt, max_tokens):
            if len(prompt) % 5 == 0:
                raise recommend.RateLimited(prompt)
            return f" {len(prompt)} "

        return model

    def start():
        src = read_log_stream(spark, f"{work}/source", files_per_batch=1)
        return start_recommender(src, factory, f"{work}/out", f"{work}/ck", now, pause_seconds=0.0)

    _two_runs(start, parts, work)
    prompts = recommend.recommendation_prompts(read_topic(spark, odd, ENRICHED_PLAYS))
    expected = recommend.recommendation_records(recommend.generate(prompts, factory, 0.0), now)
    same(spark.read.parquet(f"{work}/out/records"), expected, expected.columns)
    log = spark.read.parquet(f"{work}/out/topic")
    assert log.count() == log.select("partition", "offset").distinct().count() == expected.count() > 0


def test_ingest_stream_equals_batch_replay(spark, odd, work):
    history = read_history(spark, odd)
    parts = land_slices(spark, history, ["polled_at", "poll_id", "pos"], f"{work}/staging")
    os.makedirs(f"{work}/source")
    cursors, catalog = read_cursors(spark, odd), read_catalog(spark, odd)

    def start():
        src = as_instants(spark.readStream.schema(HISTORY_ENTRY).option("maxFilesPerTrigger", 1).parquet(f"{work}/source"))
        return start_ingest(src, cursors, catalog, f"{work}/out", f"{work}/ck")

    _two_runs(start, parts, work)
    expected = ingest.ingest_polls(history, cursors, catalog)
    got = read_ingested(spark, f"{work}/out", f"{work}/ck", catalog)
    written = spark.read.parquet(f"{work}/out/plays")
    assert written.count() == written.select("poll_id", "pos").distinct().count() > 0
    assert got.count() == expected.count()
    same(got, expected, ["user_id", "seq", "poll_id", "pos", "ts", "key", "track_id", "duration_ms", "release_date"])
    published = spark.read.parquet(f"{work}/out/topic")
    assert published.count() == published.select("partition", "offset").distinct().count() == expected.count()
    keys = sorted(r[0] for r in published.select(F.col("key").cast("string")).collect())
    assert keys == sorted(r[0] for r in expected.select("key").collect())


def test_enricher_stream_equals_enrich_plays(spark, odd, work):
    parts = _staged_topic(spark, odd, work, [RAW_PLAYS])
    catalog = read_catalog(spark, odd)

    def start():
        src = read_log_stream(spark, f"{work}/source", files_per_batch=1)
        return archive.start_enricher(src, catalog, f"{work}/out", f"{work}/ck")

    _two_runs(start, parts, work)
    got = topic.decode_topic(spark.read.parquet(f"{work}/out"))
    records = read_topic(spark, odd, RAW_PLAYS)
    expected = enrich_plays(records, catalog)
    same(got, expected, ["partition", "offset", "user_id", "track_id", "duration_ms", "release_date"])
    raw = topic.decode_topic(records).drop("duration_ms", "release_date")
    same(got.drop("duration_ms", "release_date"), raw, raw.columns)


def test_ready_made_streams_equal_their_batch_queries(spark, sf001):
    same(streams.archive_topic_stream(spark, sf001), queries.flatten_plays(spark, sf001), ["user_id", "track_id", "ts", "duration_ms"])
    same(streams.ingest_polls_stream(spark, sf001), queries.ingest_polls(spark, sf001), ["user_id", "seq", "poll_id", "pos", "key"])
