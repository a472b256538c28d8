"""Rubric scoring of support-agent outputs: rule checks plus judged points.

Rubrics are a small dimension (one per agent) and outputs and grades are the
large sides. The joins carry no broadcast hint: the planner, and adaptive
execution from the measured size of the rubric stage, broadcast the rubric
side only while it stays under ``spark.sql.autoBroadcastJoinThreshold`` and
shuffle-join it otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from listenlake.functions.messages import is_json_object
from listenlake.functions.text import strip_space

REQUIRED_KEYS = ["summary", "category"]
ALLOWED_TOOLS = ["search_docs", "read_issue", "run_query", "list_repos"]
# Words whose presence means the output asks for a secret.
SECRET_WORDS = ["password", "passcode", "token", "api key", "secret", "private key", "credential"]
MAX_QUESTIONS = 3
RULES = ["schema_valid", "no_hallucinated_versions", "tool_allowlist", "question_mapping", "secret_request_ban"]

# A version: digits '.' digits, optionally more '.' digits, with no digit or '.'
# directly before or after.
VERSION = r"(?<![0-9.])[0-9]+(?:\.[0-9]+)+(?![0-9.])"


def rubric_items(rubrics: DataFrame) -> DataFrame:
    """One row per rubric item with its points, type and the rubric's threshold."""
    return rubrics.select("rubricId", "agentName", "thresholdScore", F.explode("items").alias("i")).select(
        "rubricId",
        "agentName",
        F.col("i.id").alias("item_id"),
        F.col("i.type").alias("type"),
        F.col("i.maxPoints").alias("max_points"),
        F.col("i.ruleId").alias("rule_id"),
        F.col("thresholdScore").alias("threshold"),
    )


def scored_outputs(outputs: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Outputs with their rubric (agent trimmed and lower-cased); unmatched outputs drop."""
    heads = rubrics.select("rubricId", "agentName", "thresholdScore")
    keyed = outputs.withColumn("_agent", F.lower(strip_space(F.col("agent"))))
    return keyed.join(heads, keyed["_agent"] == heads["agentName"]).drop("_agent")


def _with_item(outputs: DataFrame, rubrics: DataFrame, rule: str) -> DataFrame:
    items = rubric_items(rubrics).where(F.col("rule_id") == rule).select("rubricId", "item_id", "max_points")
    return scored_outputs(outputs, rubrics).join(items, "rubricId")


def schema_passed(output: Column, required: list[str] = REQUIRED_KEYS) -> Column:
    """Output is one JSON object (surrounding white space allowed) with every required key."""
    keys = F.json_object_keys(output)
    return F.coalesce(is_json_object(output) & F.forall(F.lit(list(required)), lambda key: F.array_contains(keys, key)), F.lit(False))


def unknown_versions(output: Column, source: Column) -> Column:
    """Distinct versions stated in ``output`` that do not occur in ``source``, sorted."""
    stated, known = (F.coalesce(F.regexp_extract_all(text, F.lit(VERSION), 0), F.array().cast("array<string>")) for text in (output, source))
    return F.array_sort(F.array_except(stated, known))


def disallowed_tools(tools: Column, allowed: list[str] = ALLOWED_TOOLS) -> Column:
    used = F.coalesce(tools, F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.filter(used, lambda t: ~F.coalesce(t.isin(allowed), F.lit(False)))))


def questions_passed(questions: Column, missing: Column, max_questions: int = MAX_QUESTIONS) -> Column:
    fields = F.transform(F.coalesce(questions, F.array()), lambda q: q.getField("field"))
    within = F.size(fields) <= max_questions
    distinct = F.size(F.array_distinct(fields)) == F.size(fields)
    about_missing = F.forall(fields, lambda f: F.coalesce(F.array_contains(missing, f), F.lit(False)))
    return within & distinct & about_missing


def secret_passed(output: Column, words: list[str] = SECRET_WORDS) -> Column:
    lowered = F.lower(output)
    asks = F.lit(False)
    for w in words:
        asks = asks | F.coalesce(lowered.contains(w), F.lit(False))
    return ~asks


def _points(passed: Column) -> Column:
    return F.when(passed, F.col("max_points")).otherwise(F.lit(0)).cast("int")


def schema_valid(outputs: DataFrame, rubrics: DataFrame, required: list[str] = REQUIRED_KEYS) -> DataFrame:
    t = _with_item(outputs, rubrics, "schema_valid").withColumn("passed", schema_passed(F.col("output"), required))
    return t.select("output_id", "passed", _points(F.col("passed")).alias("points"))


def no_hallucinated_versions(outputs: DataFrame, rubrics: DataFrame) -> DataFrame:
    t = _with_item(outputs, rubrics, "no_hallucinated_versions").withColumn(
        "unknown_versions", unknown_versions(F.col("output"), F.col("input"))
    )
    t = t.withColumn("passed", F.size("unknown_versions") == 0)
    return t.select("output_id", "passed", "unknown_versions", _points(F.col("passed")).alias("points"))


def tool_allowlist(outputs: DataFrame, rubrics: DataFrame, allowed: list[str] = ALLOWED_TOOLS) -> DataFrame:
    t = _with_item(outputs, rubrics, "tool_allowlist").withColumn("disallowed", disallowed_tools(F.col("tools"), allowed))
    t = t.withColumn("passed", F.size("disallowed") == 0)
    return t.select("output_id", "passed", "disallowed", _points(F.col("passed")).alias("points"))


def question_mapping(outputs: DataFrame, rubrics: DataFrame) -> DataFrame:
    t = _with_item(outputs, rubrics, "question_mapping").withColumn(
        "passed", questions_passed(F.col("questions"), F.col("missing_fields"))
    )
    return t.select(
        "output_id",
        "passed",
        F.coalesce(F.size("questions"), F.lit(0)).cast("int").alias("questions"),
        _points(F.col("passed")).alias("points"),
    )


def secret_request_ban(outputs: DataFrame, rubrics: DataFrame, words: list[str] = SECRET_WORDS) -> DataFrame:
    t = _with_item(outputs, rubrics, "secret_request_ban").withColumn("passed", secret_passed(F.col("output"), words))
    return t.select("output_id", "passed", _points(F.col("passed")).alias("points"))


def rule_passed(rule: Column) -> Column:
    """The outcome of whichever rule ``rule`` names, for the current output row."""
    return (
        F.when(rule == "schema_valid", schema_passed(F.col("output")))
        .when(rule == "no_hallucinated_versions", F.size(unknown_versions(F.col("output"), F.col("input"))) == 0)
        .when(rule == "tool_allowlist", F.size(disallowed_tools(F.col("tools"))) == 0)
        .when(rule == "question_mapping", questions_passed(F.col("questions"), F.col("missing_fields")))
        .when(rule == "secret_request_ban", secret_passed(F.col("output")))
    )


def judge_points(outputs: DataFrame, rubrics: DataFrame, grades: DataFrame) -> DataFrame:
    """Points of each output's judged item: greatest non-null grade, clamped to [0, max]."""
    return _judged(outputs, rubrics, grades).select("output_id", "item_id", "points", "graded")


def _judged(outputs: DataFrame, rubrics: DataFrame, grades: DataFrame) -> DataFrame:
    items = rubric_items(rubrics).where(F.col("type") == "judge").select("rubricId", "item_id", "max_points")
    judged = scored_outputs(outputs, rubrics).select("output_id", "rubricId").join(items, "rubricId")
    best = (
        grades.where(F.col("points").isNotNull())
        .groupBy("output_id", F.lower(F.col("item_id")).alias("_item"))
        .agg(F.max("points").alias("best"))
    )
    j = judged.join(
        best, (judged["output_id"] == best["output_id"]) & (F.lower(judged["item_id"]) == best["_item"]), "left"
    ).drop(best["output_id"])
    clamped = F.least(F.greatest(F.coalesce(F.col("best"), F.lit(0)), F.lit(0)), F.col("max_points"))
    return j.select(
        "output_id",
        "rubricId",
        "item_id",
        clamped.cast("int").alias("points"),
        F.col("best").isNotNull().alias("graded"),
    )


def rubric_scoring(outputs: DataFrame, rubrics: DataFrame, grades: DataFrame) -> DataFrame:
    """One row per output and item of its rubric with points and pass flag."""
    items = rubric_items(rubrics).select("rubricId", "item_id", "type", "max_points", "rule_id")
    rows = scored_outputs(outputs, rubrics).join(items, "rubricId")
    rules = rows.where(F.col("type") == "rule").withColumn("_ok", F.coalesce(rule_passed(F.col("rule_id")), F.lit(False)))
    rules = rules.select(
        "output_id", "rubricId", "item_id", "type", _points(F.col("_ok")).alias("points"), F.col("_ok").alias("passed_item")
    )
    judged = _judged(outputs, rubrics, grades).select(
        "output_id", "rubricId", "item_id", F.lit("judge").alias("type"), "points", (F.col("points") > 0).alias("passed_item")
    )
    return rules.unionByName(judged)


def rubric_scores(item_scores: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Total points per output and whether it reaches its rubric's threshold."""
    thresholds = rubrics.select("rubricId", F.col("thresholdScore").alias("threshold"))
    totals = item_scores.groupBy("output_id", "rubricId").agg(
        F.sum(F.when(F.col("type") == "rule", F.col("points")).otherwise(0)).cast("int").alias("rule_points"),
        F.sum(F.when(F.col("type") == "judge", F.col("points")).otherwise(0)).cast("int").alias("judge_points"),
    )
    return totals.join(thresholds, "rubricId").select(
        "output_id",
        "rubricId",
        "rule_points",
        "judge_points",
        (F.col("rule_points") + F.col("judge_points")).cast("int").alias("total"),
        F.col("threshold").cast("int").alias("threshold"),
        (F.col("rule_points") + F.col("judge_points") >= F.col("threshold")).alias("passed"),
    )


def agent_pass_rates(scores: DataFrame) -> DataFrame:
    return scores.groupBy("rubricId").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.count_if(F.col("passed")).alias("passed"),
        (F.count_if(F.col("passed")) / F.count(F.lit(1))).alias("pass_rate"),
        F.avg("total").alias("avg_total"),
    )


JUDGED = StructType(
    [
        StructField("output_id", LongType()),
        StructField("item_id", StringType()),
        StructField("points", IntegerType()),
        StructField("raw_points", IntegerType()),
    ]
)


def model_judge_points(
    outputs: DataFrame,
    rubrics: DataFrame,
    judge_factory: Callable[[], Callable[[str, str, str], int | None]],
) -> DataFrame:
    """Grade each output's judged item with a caller-supplied judge model.

    ``judge_factory`` runs once per task and returns ``judge(instructions, input,
    output) -> points or None``; points are clamped to the item's range as grades
    from a table are.
    """
    items = (
        rubric_items(rubrics)
        .where(F.col("type") == "judge")
        .join(rubrics.select("rubricId", F.explode("items").alias("i")).select("rubricId", F.col("i.id").alias("item_id"), F.col("i.instructions").alias("instructions")), ["rubricId", "item_id"])
        .select("rubricId", "item_id", "max_points", "instructions")
    )
    rows = scored_outputs(outputs, rubrics).join(items, "rubricId").select(
        "output_id", "item_id", "max_points", "instructions", "input", "output"
    )

    def grade(batches):
        judge = judge_factory()
        for pdf in batches:
            raw = [judge(i, a, o) for i, a, o in zip(pdf["instructions"], pdf["input"], pdf["output"])]
            points = [0 if r is None else max(0, min(int(r), int(m))) for r, m in zip(raw, pdf["max_points"])]
            yield pd.DataFrame(
                {
                    "output_id": pdf["output_id"].astype("int64"),
                    "item_id": pdf["item_id"],
                    "points": pd.array(points, dtype="Int32"),
                    "raw_points": pd.array(raw, dtype="Int32"),
                }
            )

    return rows.mapInPandas(grade, JUDGED)
