"""Rules at their edges: exact counters, whole versions, cursors that only move ahead. All values are made up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from listenlake.functions.numbers import counter_value
from listenlake.functions.times import parse_iso_instant
from listenlake.operators.rubrics import unknown_versions
from listenlake.session import run_dir
from listenlake.sources.sinks import latest_version, merge_cursors


def test_counters_are_exact(spark):
    cases = {"9007199254740993": 9007199254740993, "2.5": 2, "3.5": 4, "-1.5": -2, ".5": 0, "7.": 7, "n/a": 0, "": 0, None: 0}
    cases |= {"2.50000000001": 3, "3.49999999999999": 3, "-2.5000000000000000000001": -3, "0.5": 0, "1.50": 2, "1e3": 1000, "25E-1": 2, "9" * 40: 0}
    rows = spark.createDataFrame([(k,) for k in cases], "text string")
    assert {r[0]: r[1] for r in rows.select("text", counter_value(F.col("text"))).collect()} == cases


def test_times_end_with_the_text(spark):
    rows = spark.createDataFrame([("2025-01-06T10:00:00Z",), ("2025-01-06T10:00:00Z\n",)], "text string")
    assert [r[0] is None for r in rows.select(parse_iso_instant(F.col("text"))).collect()] == [False, True]


def test_versions_are_compared_whole(spark):
    rows = spark.createDataFrame([("use 1.2.3", "has 11.2.35"), ("use 1.2.3", "has 1.2.3"), ("use 1.2.3", None)], "output string, source string")
    assert [r[0] for r in rows.select(unknown_versions(F.col("output"), F.col("source"))).collect()] == [["1.2.3"], [], ["1.2.3"]]


def test_cursors_only_move_ahead(spark):
    folder, schema = run_dir(spark, "test-cursors"), "user_id string, last_ts timestamp, advanced boolean"
    old, new = datetime(2025, 1, 1), datetime(2025, 2, 1)
    merge_cursors(spark, spark.createDataFrame([("a", new, True), ("b", old, True)], schema), folder)
    first = {r.user_id: r for r in latest_version(spark, folder)[1].collect()}
    merge_cursors(spark, spark.createDataFrame([("a", old, True), ("c", None, False)], schema), folder)
    second = {r.user_id: r for r in latest_version(spark, folder)[1].collect()}
    assert {k: r.last_ts for k, r in second.items()} == {"a": new, "b": old, "c": None}
    assert all(second[k].saved_at == first[k].saved_at for k in "ab")
