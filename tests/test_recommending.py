"""Jobs that call a language model. Prompts, models and stops are made up for the test."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import datetime, timezone

import pytest

from listenlake.operators.recommend import RateLimited
from listenlake.plans import jobs, queries
from listenlake.plans.recommending import answer_job, music_job

NOW = datetime(2025, 12, 28, tzinfo=timezone.utc)
PROMPT = "partition int, offset long, user_id string, position long, prompt string"


def prompts(spark, n):
    return spark.createDataFrame([(o % 3, o, f"u{o % 4}", o, f"prompt {o}") for o in range(1, n + 1)], PROMPT)


def test_refused_prompts_are_asked_again(spark, tmp_path):
    def make(attempt):
        def model(prompt, max_tokens):
            if int(prompt.split()[1]) % 5**attempt == 0:
                raise RateLimited()
            return f" answer to {prompt}\n"

        return model

    out = str(tmp_path)
    result = {r.offset: r for r in answer_job(spark, prompts(spark, 130), make, out, NOW, pause_seconds=0).collect()}
    assert len(result) == 130
    assert [(result[o].calls, result[o].status) for o in (11, 15, 25, 125)] == [(1, "ok"), (2, "ok"), (3, "ok"), (3, "gave_up")]
    assert result[15].recommendations == "answer to prompt 15" and result[125].recommendations is None
    topic = spark.read.parquet(f"{out}/topic")
    assert topic.count() == topic.select("value").distinct().count() == 129
    assert [r.offset for r in spark.read.parquet(f"{out}/gave_up/v=1").collect()] == [125]

    # a later run gets the open prompt answered, and publishes only that
    later = answer_job(spark, spark.read.parquet(f"{out}/gave_up/v=1"), lambda attempt: lambda prompt, max_tokens: "late", out, NOW, pause_seconds=0)
    assert [(r.offset, r.calls, r.status, r.recommendations) for r in later.collect()] == [(125, 4, "ok", "late")]
    assert spark.read.parquet(f"{out}/topic").count() == 130
    assert spark.read.parquet(f"{out}/gave_up/v=2").count() == 0


def test_answers_survive_a_stop(spark, tmp_path):
    asked = tmp_path / "asked"
    asked.mkdir()

    def make(broken):
        def build(attempt):
            def model(prompt, max_tokens):
                if broken and prompt == "prompt 7":
                    time.sleep(4)
                    raise OSError("the service is gone")
                with open(os.path.join(asked, prompt), "a") as f:
                    f.write("x")
                return prompt

            return model

        return build

    some = prompts(spark, 40).repartition(4, "offset")
    with pytest.raises(Exception, match="the service is gone"):
        answer_job(spark, some, make(True), f"{tmp_path}/out", NOW, pause_seconds=0)
    kept = {r.prompt for r in spark.read.parquet(f"{tmp_path}/out/calls").collect()}
    assert 0 < len(kept) < 40
    result = answer_job(spark, some, make(False), f"{tmp_path}/out", NOW, pause_seconds=0)
    assert {(r.status, r.calls) for r in result.collect()} == {("ok", 1)}
    assert all((asked / p).read_text() == "x" for p in kept)
    topic = spark.read.parquet(f"{tmp_path}/out/topic")
    assert topic.count() == topic.select("value").distinct().count() == 40


def test_no_prompts_and_no_answers(spark, tmp_path):
    def refuse(attempt):
        def model(prompt, max_tokens):
            raise RateLimited()

        return model

    assert answer_job(spark, prompts(spark, 3).limit(0), refuse, f"{tmp_path}/none", NOW).count() == 0
    result = answer_job(spark, prompts(spark, 3), refuse, f"{tmp_path}/refused", NOW, pause_seconds=0)
    assert {(r.calls, r.status) for r in result.collect()} == {(3, "gave_up")}


def test_music_flow_publishes_each_play_and_reply_once(spark, odd, tmp_path):
    def make():
        return lambda prompt, max_tokens: f" {prompt}\n"

    out = str(tmp_path)
    result = music_job(spark, odd, out, make, NOW).collect()
    plays = {}
    for r in sorted(queries.ingest_polls(spark, odd).collect(), key=lambda r: (r.user_id, r.seq)):
        plays.setdefault(r.user_id, []).append(r)
    expected = Counter()
    for user, own in plays.items():
        for i in range(9, len(own)):
            lines = "\n".join(f"{k}. {p.title} by {p.artist_name}" for k, p in enumerate(own[i - 9 : i + 1], 1))
            expected[(user, i + 1, own[i].track_id, lines)] += 1
    assert Counter((r.user_id, r.seq, r.track_id, r.recommendations.split("\n\n", 1)[1].rsplit("\n\n", 1)[0]) for r in result) == expected
    assert expected

    def counts():
        topics = ("listening_events", "listening_events_enriched", "song_recommendations")
        return [spark.read.parquet(f"{out}/topic/{t}").count() for t in topics] + [spark.read.parquet(f"{out}/archive").count()]

    total = sum(map(len, plays.values()))
    assert counts() == [total, total, len(result), total]
    assert spark.read.parquet(f"{out}/topic/song_recommendations").where("key is not null").count() == 0
    assert spark.read.parquet(f"{out}/rejects").count() == queries.history_rejects(spark, odd).count()
    assert music_job(spark, odd, out, make, NOW).count() == 0
    assert counts() == [total, total, len(result), total]
    assert jobs.ingest_job(spark, odd, out).count() == 0
