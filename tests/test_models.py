"""Steps that call a caller-supplied model, with small models made up for the tests."""

from __future__ import annotations

from listenlake.operators import recommend, rubrics


def test_generate_marks_refused_prompts(spark):
    def factory():
        def model(prompt: str, max_tokens: int) -> str:
            if "busy" in prompt:
                raise recommend.RateLimited(prompt)
            return f" {prompt.upper()} {max_tokens}\n"

        return model

    prompts = spark.createDataFrame([(0, 1, "u", 10, "one"), (0, 2, "u", 11, "busy"), (1, 3, None, 10, "two")], "partition int, offset long, user_id string, position long, prompt string")
    found = {r.offset: (r.text, r.status) for r in recommend.generate(prompts, factory, pause_seconds=0.0, max_tokens=7).collect()}
    assert found == {1: (" ONE 7\n", "ok"), 2: (None, "rate_limited"), 3: (" TWO 7\n", "ok")}


def test_published_records_leave_refused_prompts_out(spark):
    from datetime import datetime, timezone

    replies = spark.createDataFrame([("u", 5, " a\nb ", "ok"), ("u", 6, None, "rate_limited")], "user_id string, offset long, text string, status string")
    found = recommend.recommendation_records(replies, datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)).collect()
    assert [tuple(r) for r in found] == [("u", 5, "a\nb", "2025-01-02T03:04:05")]


def test_judged_points_stay_in_range(spark):
    rubric = spark.createDataFrame(
        [("r", "triage", 5, [("tone", "judge", 4, None, "Is it kind?"), ("schema", "rule", 1, "schema_valid", None)])],
        "rubricId string, agentName string, thresholdScore int, items array<struct<id:string,type:string,maxPoints:int,ruleId:string,instructions:string>>",
    )
    outputs = spark.createDataFrame([(1, " Triage ", "in", "9"), (2, "triage", "in", "-3"), (3, "triage", "in", None), (4, "other", "in", "2"), (5, "triage", "in", "2")], "output_id long, agent string, input string, output string")

    def factory():
        return lambda instructions, source, output: int(output) if output and instructions == "Is it kind?" else None

    found = {r.output_id: (r.item_id, r.points, r.raw_points) for r in rubrics.model_judge_points(outputs, rubric, factory).collect()}
    assert found == {1: ("tone", 4, 9), 2: ("tone", 0, -3), 3: ("tone", 0, None), 5: ("tone", 2, 2)}
