"""Ingest replay against a plain-Python replay of the polling loop.

The Python replay walks each account's polls one by one, exactly as the ingest
service does: keep the head of the snapshot, publish entries newer than the
cursor (oldest first), then move the cursor to the newest published time.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from listenlake.operators import ingest
from listenlake.plans import queries
from listenlake.schemas import HISTORY_ENTRY
from listenlake.sources.tables import as_instants, read_cursors, read_history


def python_replay(history_pdf, cursors_pdf, limit=50):
    """{(poll_id, pos): (user_id, seq, ts, cursor_before)} by looping over polls."""
    cursor = {u: (None if t is None or t != t else t) for u, t in zip(cursors_pdf["user_id"], cursors_pdf["last_ts"])}
    by_user = defaultdict(dict)
    for r in history_pdf.itertuples(index=False):
        if r.pos >= limit or r.rejected:
            continue
        by_user[r.user_id].setdefault((r.polled_at, r.poll_id), {})[r.pos] = r.ts
    out = {}
    for user, polls in by_user.items():
        cur = cursor.get(user)
        seq = 0
        for (polled_at, poll_id) in sorted(polls):
            entries = polls[(polled_at, poll_id)]
            published = sorted(((ts, pos) for pos, ts in entries.items() if cur is None or ts > cur))
            before = cur
            for ts, pos in published:
                seq += 1
                out[(poll_id, pos)] = (user, seq, ts, before)
            if published:
                top = max(ts for ts, _ in published)
                cur = top if cur is None else max(cur, top)
    return out


def _inputs(spark, data_dir):
    history = read_history(spark, data_dir)
    resolved = ingest.resolve_times(ingest.distinct_entries(history))
    hp = resolved.select(
        "user_id", "poll_id", "pos", "polled_at", "ts", "rejected"
    ).toPandas()
    cp = read_cursors(spark, data_dir).select("user_id", "last_ts").toPandas()
    return hp, cp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_publish_order_matches_python_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    hp, cp = _inputs(spark, data_dir)
    expected = python_replay(hp, cp)
    got = queries.publish_order(spark, data_dir).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        user, seq, ts, _ = expected[(r.poll_id, r.pos)]
        assert (r.user_id, r.seq, r.ts) == (user, seq, ts)


def test_replay_cursor_before_matches_python_replay(spark, sf001):
    hp, cp = _inputs(spark, sf001)
    expected = python_replay(hp, cp)
    got = queries.replay_polls(spark, sf001).toPandas()
    for r in got.itertuples(index=False):
        before = expected[(r.poll_id, r.pos)][3]
        assert (r.cursor_before if r.cursor_before == r.cursor_before else None) == before


def test_advance_cursor_never_moves_back(spark, odd):
    adv = queries.advance_cursor(spark, odd).alias("a")
    old = read_cursors(spark, odd).alias("o")
    back = adv.join(old, "user_id").where(F.col("a.last_ts") < F.col("o.last_ts"))
    assert back.count() == 0
    assert adv.groupBy("user_id").count().where("count > 1").count() == 0


def test_ingest_rows_equal_encoded_messages(spark, sf001):
    plays = queries.ingest_polls(spark, sf001)
    msgs = queries.encode_play_messages(spark, sf001)
    assert plays.count() == msgs.count()
    parsed = msgs.select(
        "user_id",
        "seq",
        F.from_json("value", "user_id string, track_id string, timestamp string, duration_ms bigint").alias("m"),
        "key",
    )
    joined = parsed.join(plays.select("user_id", "seq", "track_id", "local_time", "duration_ms", F.col("key").alias("k")), ["user_id", "seq"])
    bad = joined.where(
        ~F.col("m.track_id").eqNullSafe(F.col("track_id"))
        | ~F.col("m.timestamp").eqNullSafe(F.col("local_time"))
        | ~F.col("m.duration_ms").eqNullSafe(F.col("duration_ms"))
        | (F.col("key") != F.col("k"))
    )
    assert bad.count() == 0


def _history_rows(spark, rows):
    """Hand-made snapshot rows (invented for the test): (user, poll, polled_at, pos, time)."""
    schema = (
        "user_id string, poll_id bigint, polled_at timestamp, pos int, time string, videoAddedTime string, "
        "timestamp string, videoId string, title string, album struct<name:string,id:string>, "
        "artists array<struct<artistId:string,name:string>>"
    )
    data = [(u, p, at, pos, t, None, None, f"vid{pos:08d}x", None, None, None) for u, p, at, pos, t in rows]
    return spark.createDataFrame(data, schema)


def test_late_entries_and_ties(spark):
    t0 = datetime(2025, 6, 1, tzinfo=timezone.utc)
    t1 = datetime(2025, 6, 2, tzinfo=timezone.utc)
    history = _history_rows(
        spark,
        [
            ("u", 1, t0, 0, "2025-05-31T10:00:00Z"),
            ("u", 1, t0, 1, "2025-05-31T09:00:00Z"),
            ("u", 1, t0, 2, "2025-05-31T09:00:00Z"),  # tie within a poll: both publish
            ("u", 1, t0, 2, "2025-05-31T09:00:00Z"),  # the same row landed twice
            ("u", 2, t1, 0, "2025-05-31T10:00:00Z"),  # equal to the cursor: dropped
            ("u", 2, t1, 1, "2025-05-30T10:00:00Z"),  # late: dropped for good
            ("u", 2, t1, 2, "2025-06-01T23:00:00-04:00"),
            ("u", 2, t1, 3, "yesterday"),  # rejected
        ],
    )
    cursors = spark.createDataFrame([], "user_id string, last_ts timestamp, saved_at timestamp")
    got = ingest.publish_order(history, cursors).orderBy("seq").select("poll_id", "pos", "seq").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1), (1, 2, 2), (1, 0, 3), (2, 2, 4)]
    rejects = ingest.history_rejects(history).collect()
    assert [(r.poll_id, r.pos, r.raw_time) for r in rejects] == [(2, 3, "yesterday")]
    dropped = ingest.dropped_late_plays(history, cursors).select("videoId", "reason").collect()
    # pos 0 of poll 2 repeats a play poll 1 published, so only pos 1 is lost
    assert sorted(tuple(r) for r in dropped) == [("vid00000001x", "late")]


@pytest.mark.parametrize("query", [ingest.history_entries, ingest.message_keys, ingest.normalize_plays])
def test_entries_are_dealt_out_once_before_copies_are_collapsed(spark, query):
    """No task holds the distinct rows of its part of a file, and one shuffle serves all steps. The entry is made up."""
    noon = datetime(2025, 6, 1, 12)
    entry = ("u1", 1, noon, 0, "2025-06-01T12:00:00Z", None, None, "t1", "Song", None, None)
    found = query(as_instants(spark.createDataFrame([entry, entry], HISTORY_ENTRY)))
    after, *before = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "HashAggregate" in after and len(before) == 1 and "HashAggregate" not in before[0]
    assert found.count() == 1
