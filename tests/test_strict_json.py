"""What counts as one JSON object, shared by decoding, the quarantine and the schema rule. All texts are made up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from listenlake.operators import rubrics, topic

PLAY = '{"user_id":"u","track_id":"t","metadata":{"title":"x"}}'
VALUES = {
    0: (PLAY.encode(), "u", None),
    1: (f" {PLAY}\n".encode(), "u", None),
    2: (f"{PLAY} and prose".encode(), None, "not_json"),
    3: (f"{PLAY}] junk".encode(), None, "not_json"),
    4: (f"{PLAY},{PLAY}".encode(), None, "not_json"),
    5: (b'{"user_id":42,"track_id":"t"}', None, None),
    6: (b'{"user_id":"u","user_id":"v"}', "v", None),
    7: (b'{"user_id":NaN}', None, "not_json"),
    8: (b'{"user_id":"\xff"}', None, "not_json"),
    9: (b"{'user_id':'u'}", None, "not_json"),
    10: (b'["u"]', None, "not_object"),
    11: (b"null", None, "not_object"),
    12: (b"", None, "not_json"),
    13: (None, None, "null_value"),
    14: (b'{"user_id":"u","duration_ms":"5","metadata":{"title":{"a":1}}}', "u", None),
}


def test_decoder_and_quarantine_agree(spark):
    rows = [(None, bytearray(v[0]) if v[0] is not None else None, "plays", 0, i, datetime(2025, 1, 1)) for i, v in VALUES.items()]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    decoded = {r.offset: r for r in topic.decode_topic(records).collect()}
    assert {i: r.user_id for i, r in decoded.items()} == {i: v[1] for i, v in VALUES.items()}
    assert decoded[5].track_id == "t" and decoded[0].title == "x"
    assert (decoded[14].duration_ms, decoded[14].title) == (None, None)
    problems = {r.offset: r.problem for r in topic.undecodable_messages(records).collect()}
    assert problems == {i: v[2] for i, v in VALUES.items() if v[2]}


def test_schema_rule_stays_on_the_jvm(spark):
    texts = {
        '{"summary":null,"category":1}': True,
        ' {"summary":"a","category":"b"} ': True,
        '{"summary":"a","category":"b"} done': False,
        '{"summary":"a","category":NaN}': False,
        '{"Summary":"a","category":"b"}': False,
        '[{"summary":"a","category":"b"}]': False,
        '{"summary":"a","category":"b"': False,
        None: False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "output string").select("output", rubrics.schema_passed(F.col("output")).alias("ok"))
    assert {r.output: r.ok for r in df.collect()} == texts
    assert "Python" not in df._jdf.queryExecution().toString()
