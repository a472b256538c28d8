"""Windows, numbering and co-listen scores against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from listenlake.operators import recommend
from listenlake.operators.sequence import number_rows, trailing_values
from listenlake.sources.tables import ENRICHED_PLAYS, read_topic


def _plays(spark, data_dir):
    return recommend.listener_plays(read_topic(spark, data_dir, ENRICHED_PLAYS))


def _by_user(pdf):
    out = defaultdict(list)
    for r in pdf.sort_values(["offset", "partition"]).itertuples(index=False):
        out[r.user_id].append(r)
    return out


def test_numbering_and_windows_across_small_buckets(spark, odd):
    plays = _plays(spark, odd)
    # Buckets of 7 offsets and 16 positions force many bucket boundaries.
    numbered = number_rows(plays, ["user_id"], [F.col("offset"), F.col("partition")], F.floor(F.col("offset") / 7), "position")
    windows = trailing_values(numbered, ["user_id"], "position", F.col("label"), 10, "history", bucket_size=16)
    got = {(r.partition, r.offset): (r.position, list(r.history)) for r in windows.select("partition", "offset", "position", "history").collect()}
    expected = {}
    for user, rows in _by_user(plays.select("user_id", "partition", "offset", "label").toPandas()).items():
        for i, r in enumerate(rows, start=1):
            expected[(r.partition, r.offset)] = (i, [x.label for x in rows[max(0, i - 10):i]])
    assert got == expected


def test_full_windows_count(spark, odd):
    plays = _plays(spark, odd).groupBy("user_id").count().collect()
    expected = sum(max(0, r["count"] - 9) for r in plays)
    assert recommend.full_windows(read_topic(spark, odd, ENRICHED_PLAYS)).count() == expected


@pytest.mark.parametrize("n, k", [(10, 3), (4, 1), (2, 20)])
def test_colisten_matches_brute_force(spark, odd, n, k):
    pdf = _plays(spark, odd).where(F.col("track_id").isNotNull()).select("user_id", "partition", "offset", "track_id").toPandas()
    seqs = {u: [r.track_id for r in rows] for u, rows in _by_user(pdf).items()}
    c = Counter()
    for tracks in seqs.values():
        for i, b in enumerate(tracks):
            for a in tracks[max(0, i - (n - 1)):i]:
                if a != b:
                    c[(a, b)] += 1
    by_a = defaultdict(dict)
    for (a, b), v in c.items():
        by_a[a][b] = v
    expected = {}
    for user, tracks in seqs.items():
        recent = set(tracks[-n:])
        scores, best = Counter(), {}
        for a in sorted(recent):
            for b, v in by_a.get(a, {}).items():
                if b in recent:
                    continue
                scores[b] += v
                if b not in best or v > best[b][0]:
                    best[b] = (v, a)
        ranked = sorted((b for b, s in scores.items() if s > 0), key=lambda b: (-scores[b], b))[:k]
        for rank, b in enumerate(ranked, start=1):
            expected[(user, rank)] = (b, scores[b], best[b][1])
    got = recommend.colisten_recommendations(read_topic(spark, odd, ENRICHED_PLAYS), n, k).collect()
    assert {(r.user_id, r.rank): (r.track_id, r.score, r.reason_track_id) for r in got} == expected


def test_backtest_looks_only_back(spark, odd):
    records, split, n, k = read_topic(spark, odd, ENRICHED_PLAYS), datetime(2025, 10, 1, tzinfo=timezone.utc), 10, 3
    before = records.where(F.col("timestamp") < F.lit(split))
    columns = ["user_id", "partition", "offset", "track_id"]
    past, later = (_by_user(recommend.listener_plays(r).where("track_id is not null").select(*columns).toPandas()) for r in (before, records.where(F.col("timestamp") >= F.lit(split))))
    listeners = set(past) & set(later)
    counts = Counter(r.track_id for rows in past.values() for r in rows)
    ranked = sorted(counts, key=lambda t: (-counts[t], t))
    made = {"popular": {(u, t) for u in listeners for t in [t for t in ranked if t not in {r.track_id for r in past[u][-n:]}][:k]}}
    made["colisten"] = {(r.user_id, r.track_id) for r in recommend.colisten_recommendations(before, n, k).collect() if r.user_id in listeners}
    played = {(u, r.track_id) for u in listeners for r in later[u]}
    found = {r.method: (r.listeners, r.recommended, r.hits) for r in recommend.recommender_backtest(records, split, n, k).collect()}
    assert found == {method: (len(listeners), len(recs), len(recs & played)) for method, recs in made.items()}
    none = recommend.recommender_backtest(records.limit(0), split).collect()
    assert sorted(tuple(r) for r in none) == [("colisten", 0, 0, 0, None), ("popular", 0, 0, 0, None)]


def test_few_followers_of_a_popular_track_are_scored(spark):
    """Made-up counts: 'hit' is followed by 2,000 tracks once and by a few often."""
    pairs = [("hit", f"t{i:04}", 1) for i in range(2000)] + [("hit", f"s{i}", 50 + i) for i in range(6)] + [("b", "s1", 9), ("b", "t0005", 3)]
    recent = spark.createDataFrame([("u", ["b", "hit"]), ("v", ["b"]), ("w", ["none"])], "user_id string, _recent array<string>")
    found = recommend.promising_tracks(recent, spark.createDataFrame(pairs, "a string, b string, c long"), n=10, k=3)
    by_user = defaultdict(set)
    for r in found.collect():
        by_user[r.user_id].add(r.b)
    assert {"s1", "s5", "s4"} <= by_user["u"] <= {f"s{i}" for i in range(6)}
    assert by_user["v"] == {"s1", "t0005"} and "w" not in by_user


def test_prompts_follow_windows(spark, sf001):
    prompts = recommend.recommendation_prompts(read_topic(spark, sf001, ENRICHED_PLAYS)).collect()
    for p in prompts[:50]:
        lines = p.prompt.split("\n\n")
        assert lines[0] == "Tracks I played recently:"
        assert p.prompt.endswith("\n\nSuggest 3 more songs I might like, and say why each fits.")
        assert lines[1].startswith("1. ")
