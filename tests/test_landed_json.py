"""The import of landed JSON documents. Documents are made up for the test."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from listenlake.operators import ingest
from listenlake.plans import jobs
from listenlake.sources.tables import read_history, read_table
from listenlake.streaming import landed
from listenlake.streaming.landed import LANDINGS, page_rows

ENTRIES = [
    {"pos": 0, "time": "2025-02-01T10:00:00Z", "videoId": "abc", "title": "Café \"x\"\t\n \U0001f3b5", "album": {}, "artists": [{"artistId": "a1", "name": "N"}, {"name": "M"}, {}]},
    {"pos": 1, "videoAddedTime": "", "videoId": "abd", "artists": []},
    {"pos": 3, "videoId": "abe"},
]
SNAPSHOT = {"user_id": "user_1", "poll_id": 7, "polled_at": "2025-02-01T12:00:00.000123Z", "entries": ENTRIES}
ISSUES = [{"repo": "o/r", "number": 4, "title": "t", "state": "open", "created_at": "2025-01-01T00:00:00Z", "updated_at": "2025-01-02T00:00:00Z", "labels": [{"name": "bug"}], "pull_request": "{\"url\": 1}"}]
RUNS = {"workflow_runs": [{"repo": "o/r", "run_id": 1, "workflow": "w", "created_at": "2025-01-03T00:00:00Z", "status": "done"}]}
BROKEN = ['{"user_id": "user_1", "entr', "[]", '{"entries": 5}', '{"message": "try later"}', f"{json.dumps(SNAPSHOT)} {{}}"]


def land(folder, source, name, *documents, indent=None):
    os.makedirs(f"{folder}/{source}", exist_ok=True)
    with open(f"{folder}/{source}/{name}", "w", encoding="utf-8") as f:
        f.write("\n".join(d if isinstance(d, str) else json.dumps(d, ensure_ascii=False, indent=indent) for d in documents))


def land_all(folder, history):
    land(folder, "history", "1.json", *history)
    land(folder, "issues", "1.json", ISSUES, ISSUES)
    land(folder, "runs", "1.json", RUNS)
    land(folder, "artifacts", "1.json", {"artifacts": []})


def report(df):
    return {(r.source, r.owner): (r.records, r.copies, r.nested, r.latest) for r in df.collect()}


def test_import_keeps_one_copy_and_sets_broken_documents_aside(spark, tmp_path):
    landing, out = str(tmp_path / "landed"), str(tmp_path / "tables")
    land_all(landing, [SNAPSHOT, *BROKEN, "", SNAPSHOT])
    found = jobs.import_job(spark, landing, out)
    expected = {
        ("history", "user_1"): (3, 3, 3, datetime(2025, 2, 1, 12, 0, 0, 123)),
        ("issues", "o/r"): (1, 1, 1, datetime(2025, 1, 2)),
        ("runs", "o/r"): (1, 0, 0, datetime(2025, 1, 3)),
    }
    assert report(found) == expected
    assert sorted(r.value for r in spark.read.parquet(f"{out}/rejects/history").collect()) == sorted(BROKEN)
    rows = {r.pos: r for r in read_table(spark, out, "listen_history").collect()}
    assert rows[0].title == ENTRIES[0]["title"] and rows[0].album == (None, None) and rows[0].artists == [("a1", "N"), (None, "M"), (None, None)]
    assert (rows[1].time, rows[1].videoAddedTime, rows[1].album, rows[1].artists, rows[3].artists) == (None, "", None, [], None)
    assert read_table(spark, out, "issues").first().pull_request == ISSUES[0]["pull_request"]

    assert report(jobs.import_job(spark, landing, out)) == expected  # the same files again
    later = SNAPSHOT | {"poll_id": 8, "polled_at": "2025-02-02T12:00:00Z"}
    land(landing, "history", "2.json", SNAPSHOT, later)
    again = report(jobs.import_job(spark, landing, out))
    assert again == expected | {("history", "user_1"): (6, 6, 6, datetime(2025, 2, 2, 12))}
    assert read_table(spark, out, "listen_history").count() == 6


def test_documents_over_several_lines(spark, tmp_path):
    landing, out = str(tmp_path / "landed"), str(tmp_path / "tables")
    for source, document in (("history", SNAPSHOT), ("issues", ISSUES), ("runs", RUNS), ("artifacts", {"artifacts": []})):
        land(landing, source, "1.json", document, indent=2)
    land(landing, "history", "2.json", "{\n\"user_id\": ")
    assert report(jobs.import_job(spark, landing, out, whole_files=True))["history", "user_1"][:3] == (3, 0, 3)
    assert spark.read.parquet(f"{out}/rejects/history").count() == 1


def test_imported_tables_equal_their_source(spark, odd, tmp_path):
    """Tables sent as documents and imported again hold the same distinct rows, and other jobs can read them."""
    landing, out = str(tmp_path / "landed"), str(tmp_path / "tables")
    for kind in LANDINGS:
        rows = read_table(spark, odd, kind.table)
        sent = rows.withColumns({f.name: F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") for f in rows.schema.fields if f.dataType.typeName() == "timestamp"})
        beside = list(kind.shared)
        lists = sent.groupBy(*beside, F.spark_partition_id().alias("_p")).agg(F.collect_list(F.struct(*(c for c in rows.columns if c not in beside))).alias(kind.items or "items"))
        value = F.struct(*beside, kind.items) if kind.items else F.col("items")
        lists.select(F.to_json(value).alias("value")).write.text(f"{landing}/{kind.source}")
        assert page_rows(spark.read.text(f"{landing}/{kind.source}"), kind).count() == rows.count()
    jobs.import_job(spark, landing, out)
    for kind in LANDINGS:
        rows, found = read_table(spark, odd, kind.table).distinct(), read_table(spark, out, kind.table).drop("batch")
        assert found.count() == rows.count()
        assert found.select(*rows.columns).exceptAll(rows).count() == 0
    entries = ingest.history_entries(read_history(spark, out))
    assert entries.exceptAll(ingest.history_entries(read_history(spark, odd))).count() == 0


def test_rows_stay_where_they_are_when_few_are_copies(spark):
    """Copies are found by digest, and a row itself is never shuffled."""
    history = LANDINGS[0]
    documents = spark.createDataFrame([(json.dumps(SNAPSHOT),), (json.dumps(SNAPSHOT),)], "value string")
    rows = landed._digested(landed.parse_documents(documents, history), history).persist()
    known = landed._known(rows, rows.where("row.pos = 3").select("digest", "at").distinct())
    assert "row" not in known.columns
    repeated = known.where("old or landed > 1").persist()
    assert repeated.count() == 3
    marked = landed._mark_new(rows, repeated)
    assert "BroadcastHashJoin" in marked._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.row.pos, r.new) for r in marked.collect()) == [(0, False), (0, True), (1, False), (1, True), (3, False), (3, False)]
    repeated.unpersist()
    rows.unpersist()
