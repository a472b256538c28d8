"""Column functions on small hand-written rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listenlake.functions.numbers import counter_value, ratio_2dp, whole_seconds
from listenlake.functions.text import numbered_prompt, strip_space, track_label
from listenlake.functions.times import local_iso, naive_utc_iso, parse_iso_instant
from listenlake.operators import rubrics
from listenlake.operators.enrich import catalog_durations


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_iso_parsing_offsets_and_junk(spark):
    df = one_col(
        spark,
        [
            "2025-06-20T13:06:29.843392-04:00",
            "2025-06-20T17:06:29.843392Z",
            "2025-06-20T17:06:29.843392",
            "2025-13-45T99:00:00Z",
            "yesterday",
            " ",
            None,
        ],
    )
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_instant(F.col("v")))).collect()]
    assert got[0] == got[1] == got[2] == 1750439189843392
    assert got[3:] == [None, None, None, None]


@pytest.mark.parametrize(
    "utc_text,local",
    [
        ("2025-06-20T17:06:29.843392Z", "2025-06-20T13:06:29.843392-04:00"),
        ("2025-11-02T05:30:00Z", "2025-11-02T01:30:00-04:00"),
        ("2025-11-02T06:30:00Z", "2025-11-02T01:30:00-05:00"),
        ("2025-01-06T00:00:00.000100Z", "2025-01-05T19:00:00.000100-05:00"),
    ],
)
def test_new_york_local_text(spark, utc_text, local):
    df = one_col(spark, [utc_text])
    assert df.select(local_iso(parse_iso_instant(F.col("v")))).first()[0] == local


def test_naive_utc_text(spark):
    df = one_col(spark, ["2025-12-28T00:00:00Z", "2025-12-28T00:00:00.5Z"])
    got = [r[0] for r in df.select(naive_utc_iso(parse_iso_instant(F.col("v")))).collect()]
    assert got == ["2025-12-28T00:00:00", "2025-12-28T00:00:00.500000"]


def test_counter_values_round_half_even(spark):
    df = one_col(spark, ["2", " 2", "2.5", "3.5", None, "n/a", "", "7.0", "-1.5"])
    got = [r[0] for r in df.select(counter_value(F.col("v"))).collect()]
    assert got == [2, 2, 2, 4, 0, 0, 0, 7, -2]


def test_whole_seconds(spark):
    df = one_col(spark, ["215", " 90", "+5", "", "n/a", "215.5", "-3"])
    got = [r[0] for r in df.select(whole_seconds(F.col("v"))).collect()]
    assert got == [215, 90, 5, None, None, None, -3]


def test_ratio_two_places_half_even(spark):
    df = spark.createDataFrame([(1, 8), (1015, 1000), (10, 0), (5, 3), (3, 8)], "a long, b long")
    got = [r[0] for r in df.select(ratio_2dp(F.col("a"), F.col("b"))).collect()]
    assert got == [0.12, 1.02, 0.0, 1.67, 0.38]


def test_strip_unicode_space(spark):
    df = one_col(spark, ["  hi there\t\n", "   ", None, "　x ", "a b"])
    got = [r[0] for r in df.select(strip_space(F.col("v"))).collect()]
    assert got == ["hi there", "", None, "x", "a b"]


def test_labels_and_prompt(spark):
    df = spark.createDataFrame([(None, "A"), ("T ", None)], "t string, a string")
    got = [r[0] for r in df.select(track_label(F.col("t"), F.col("a"))).collect()]
    assert got == ["None by A", "T  by None"]
    p = spark.createDataFrame([(["a", "b\nc"],)], "h array<string>").select(numbered_prompt(F.col("h"))).first()[0]
    assert p == "Tracks I played recently:\n\n1. a\n2. b\nc\n\nSuggest 3 more songs I might like, and say why each fits."


def test_catalog_lookup_rules(spark):
    catalog = spark.createDataFrame(
        [
            ("a", ("215", "2020-01-01")),
            ("b", (None, "1999")),
            ("c", (" 90", None)),
            ("d", ("215.5", "2020")),
            ("e", ("n/a", "2020")),
            ("f", None),
            ("g", ("", "2020")),
        ],
        "track_id string, microformat struct<lengthSeconds:string, releaseDate:string>",
    )
    got = {r.track_id: (r.duration_ms, r.release_date, r.lookup_ok, r.outcome) for r in catalog_durations(catalog).collect()}
    assert got == {
        "a": (215000, "2020-01-01", True, "ok"),
        "b": (0, "1999", True, "no_length"),
        "c": (90000, None, True, "ok"),
        "d": (None, None, False, "failed"),
        "e": (None, None, False, "failed"),
        "f": (None, None, False, "failed"),
        "g": (None, None, False, "failed"),
    }


def test_rule_checks(spark):
    df = spark.createDataFrame(
        [
            ('{"summary": 1, "category": null}', "on 2.3.1", ["search_docs"], "ok"),
            (' {"summary": 1} ', "v14.4 and 22.04", ["shell"], "give me your API Key"),
            ('Here: {"summary": 1, "category": 2}', "", None, None),
            ("[1, 2]", "1.2", [], "Token please"),
            (None, "x", ["run_query", "shell", "shell", "a"], None),
        ],
        "output string, input string, tools array<string>, ask string",
    )
    got = df.select(
        rubrics.schema_passed(F.col("output")).alias("schema"),
        rubrics.unknown_versions(F.col("output"), F.col("input")).alias("versions"),
        rubrics.disallowed_tools(F.col("tools")).alias("tools"),
        rubrics.secret_passed(F.col("ask")).alias("secret"),
    ).collect()
    assert [r.schema for r in got] == [True, False, False, False, False]
    assert [r.tools for r in got] == [[], ["shell"], [], [], ["a", "shell"]]
    assert [r.secret for r in got] == [True, False, True, False, True]
    v = spark.createDataFrame(
        [("uses 2.3.1 and v1.2, 10.0.0.1 too", "1.2 only"), ("x 1.2.", "1.2"), (None, "")], "o string, i string"
    ).select(rubrics.unknown_versions(F.col("o"), F.col("i"))).collect()
    assert [r[0] for r in v] == [["10.0.0.1", "2.3.1"], [], []]
