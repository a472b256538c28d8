"""Streams read tables that are folders of files. All records are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from listenlake.plans import streams
from listenlake.schemas import CURSOR, HISTORY_ENTRY, TOPIC_RECORD
from listenlake.sources.tables import ENRICHED_PLAYS, RAW_PLAYS, RECOMMENDATIONS

NOON = datetime(2025, 6, 1, 12)


def play(n):
    metadata = {"title": f"Song {n}", "album": None, "artist_name": "Ann", "release_date": None}
    return {"user_id": "u1", "track_id": f"t{n}", "artist_id": "a", "timestamp": "2025-06-01T08:00:00-04:00", "duration_ms": None, "metadata": metadata}


@pytest.fixture()
def landed(spark, tmp_path):
    """Twelve plays in each play topic and two recommendations; a later part of the log lies in a folder of its own."""
    records = [(topic, n, play(n)) for topic in (RAW_PLAYS, ENRICHED_PLAYS) for n in range(12)]
    records += [(RECOMMENDATIONS, n, {"user_id": "u1", "recommendations": f"Song {n}", "timestamp": None}) for n in range(2)]
    rows = [(None, bytearray(json.dumps(value).encode()), topic, 0, n, NOON, 0) for topic, n, value in records]
    log = f"{tmp_path}/topic_records.parquet"
    spark.createDataFrame(rows[::2], TOPIC_RECORD).repartition(2).write.parquet(log)
    spark.createDataFrame(rows[1::2], TOPIC_RECORD).write.parquet(f"{log}/batch=1")
    spark.createDataFrame([(f"t{n}", ("200", None)) for n in range(12)], "track_id string, microformat struct<lengthSeconds:string,releaseDate:string>").write.parquet(f"{tmp_path}/track_catalog.parquet")
    return str(tmp_path)


def test_archive(spark, landed):
    assert sorted(r.track_id for r in streams.archive_topic_stream(spark, landed).collect()) == sorted(f"t{n}" for n in range(12))
    assert streams.hourly_plays_stream(spark, landed).count() == 12


def test_enricher(spark, landed):
    assert sorted(r.offset for r in streams.enrich_topic_stream(spark, landed).collect()) == list(range(12))


def test_windows(spark, landed):
    found = {r.position: r.history for r in streams.history_stream(spark, landed).collect()}
    assert sorted(found) == [10, 11, 12] and found[12] == [f"Song {n} by Ann" for n in range(2, 12)]


def test_ingest(spark, landed):
    entries = [("u1", poll, NOON.replace(hour=13 + poll), 0, f"2025-06-01T12:0{poll}:00Z", None, None, f"t{poll}", "Song", None, None) for poll in range(4)]
    spark.createDataFrame(entries, HISTORY_ENTRY).repartition(2).write.parquet(f"{landed}/listen_history.parquet")
    spark.createDataFrame([("u1", NOON, NOON)], CURSOR).write.parquet(f"{landed}/ingest_cursors.parquet")
    assert sorted(r.track_id for r in streams.ingest_polls_stream(spark, landed).collect()) == ["t1", "t2", "t3"]


def test_feed(spark, landed):
    assert sorted((r.position, r.recommendations) for r in streams.recommendation_feed_stream(spark, landed).collect()) == [(1, "Song 0"), (2, "Song 1")]
