"""Feedback prompts and the hit rate of recommendations against plain-Python versions."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from listenlake.operators import feedback, recommend, topic
from listenlake.sources.tables import ENRICHED_PLAYS, RECOMMENDATIONS, read_table, read_topic


def test_feedback_prompts(spark, odd):
    plays = recommend.listener_plays(read_topic(spark, odd, ENRICHED_PLAYS)).select("user_id", "offset", "track_id", "label").collect()
    reactions = {}
    for r in sorted(read_table(spark, odd, "track_feedback").collect(), key=lambda r: (r.given_at, r.feedback_id)):
        reactions[r.user_id, r.track_id] = r.reaction
    left = defaultdict(list)
    for p in sorted(plays, key=lambda p: p.offset):
        reaction = reactions.get((p.user_id, p.track_id)) if p.track_id is not None else None
        if reaction != "skip":
            left[p.user_id].append(p.label + (" (liked)" if reaction == "like" else ""))
    expected = {u: "\n".join(f"{i}. {label}" for i, label in enumerate(labels[-10:], start=1)) for u, labels in left.items() if len(labels) >= 10}
    found = feedback.feedback_prompts(read_topic(spark, odd, ENRICHED_PLAYS), read_table(spark, odd, "track_feedback")).collect()
    header, request = recommend.PROMPT_HEADER, recommend.PROMPT_REQUEST
    assert {r.user_id: r.prompt for r in found} == {u: f"{header}\n\n{body}\n\n{request}" for u, body in expected.items()}
    assert any("(liked)" in r.prompt for r in found)


def plain_hits(lines, plays) -> dict:
    """Every line is compared with every play of its listener."""
    by_user = defaultdict(set)
    for p in plays:
        if p.ts is not None and p.title and p.artist_name:
            by_user[p.user_id].add((p.ts, p.title, p.artist_name))
    out = {}
    for user, ts, line in lines:
        hit = any(ts < at <= ts + timedelta(days=7) and (f" {t} by {a}" in line or f" {t} ({a})" in line) for at, t, a in by_user[user])
        recommended, hits = out.get(user, (0, 0))
        out[user] = (recommended + 1, hits + hit)
    return out


def test_hit_rate_on_the_tables(spark, sf01):
    recs = read_topic(spark, sf01, RECOMMENDATIONS)
    plays = topic.archive_dedup(read_topic(spark, sf01, ENRICHED_PLAYS))
    seen = {(r.user_id, r.recommendations, r.timestamp) for r in topic.decode_recommendations(recs).collect() if r.user_id and r.recommendations and r.timestamp}
    lines = []
    for user, text, stamp in seen:
        if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?", stamp):
            lines += [(user, datetime.fromisoformat(stamp), line) for line in text.split("\n") if re.match(r"[0-9]+\.", line)]
    found = {r.user_id: (r.recommended, r.hits) for r in feedback.recommendation_hit_rate(recs, plays).collect()}
    assert found == plain_hits(lines, plays.collect()) and sum(h for _, h in found.values()) > 0


def test_hit_rate_of_ambiguous_lines(spark):
    """Made-up replies and plays: titles within titles, artists within artists, marks inside names, limits of the week."""
    start = datetime(2025, 3, 1, 12)
    texts = ["1. Stand by Me by Ben E. King\n2. Up (Live) (Abba) now\nno number by Me", "3. x by by y", "10. Up (Abba", "4.  Two by A B C", "5. Me by Ben", "6. Up by Abba\n6. Up by Abba"]
    played = [("Stand by Me", "Ben E. King", 1), ("Me", "Ben", 0), ("Up (Live)", "Abba", 24 * 7), ("by", "y", 5), ("x by", "y", 200), (" Two", "A B", 3), ("Up", "Abba", 100), ("Up", "Abba", 90), ("", "Abba", 2), (None, None, 2)]
    value = F.to_json(F.struct("user_id", "recommendations", "timestamp")).cast("binary")
    recs = spark.createDataFrame([("u", t, start.isoformat()) for t in texts], "user_id string, recommendations string, timestamp string")
    recs = recs.select(value.alias("value"), F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    plays = spark.createDataFrame([("u", start + timedelta(hours=h), t, a) for t, a, h in played], "user_id string, ts timestamp, title string, artist_name string")
    lines = [("u", start, line) for t in texts for line in t.split("\n") if re.match(r"[0-9]+\.", line)]
    found = feedback.recommendation_hit_rate(recs.union(recs), plays).collect()
    assert {r.user_id: (r.recommended, r.hits) for r in found} == plain_hits(lines, plays.collect())
    assert found[0].hits == 6 and found[0].hit_rate == 6 / 8
