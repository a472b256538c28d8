"""The play archive in days: compaction, repair and erasure against plain Python. Stops are made up for the test."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from listenlake.functions.times import parse_iso_instant
from listenlake.plans import jobs, queries, upkeep
from listenlake.sources import days
from listenlake.sources.tables import read_catalog, table_path

PLAY = "partition int, offset long, user_id string, track_id string, artist_id string, ts timestamp, duration_ms long, title string, artist_name string, release_date string"


def play(offset, day, user="u", track="t", length=None, released=None, hour=0):
    ts = None if day is None else datetime(2025, 3, day, hour)
    return (0, offset, user, track, None, ts, length, "a", "b", released)


def content(df):
    return Counter(tuple(r) for r in df.collect())


def test_compaction_keeps_every_row_and_joins_later_ones(spark, odd, tmp_path):
    archive = jobs.archive_plays(spark, odd)
    archive.where("offset % 3 > 0").repartition(9).write.parquet(f"{tmp_path}/archive")
    upkeep.compact_job(spark, f"{tmp_path}/archive", f"{tmp_path}/days")
    archive.where("offset % 3 = 0").repartition(5).write.mode("append").parquet(f"{tmp_path}/archive")
    report = upkeep.compact_job(spark, f"{tmp_path}/archive", f"{tmp_path}/days").collect()
    held = days.read_days(spark, f"{tmp_path}/days")
    assert content(held.select(*archive.columns)) == content(archive)
    by_day = Counter(None if r.ts is None else r.ts.date() for r in archive.collect())
    assert {r.day: (r.plays, r.files) for r in report} == {d: (n, 1) for d, n in by_day.items()}
    assert held.where("not day <=> to_date(ts)").count() == 0

    files = set(held.inputFiles())
    upkeep.compact_job(spark, f"{tmp_path}/archive", f"{tmp_path}/days")
    assert set(days.read_days(spark, f"{tmp_path}/days").inputFiles()) == files


def test_a_stopped_compaction_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    archive, table = f"{tmp_path}/archive", f"{tmp_path}/days"
    first = spark.createDataFrame([play(1, 1), play(2, 1), play(3, None)], PLAY)
    first.write.parquet(archive)
    upkeep.compact_job(spark, archive, table)
    later = spark.createDataFrame([play(4, 1), play(5, 2)], PLAY)
    later.write.mode("append").parquet(archive)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(days, "newest_part", stop)  # after the rows are written, before the commit
        with pytest.raises(RuntimeError, match="stopped"):
            upkeep.compact_job(spark, archive, table)
    assert content(days.read_days(spark, table).select(*first.columns)) == content(first)
    upkeep.compact_job(spark, archive, table)
    assert content(days.read_days(spark, table).select(*first.columns)) == content(first.union(later))


def test_a_large_day_gets_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(days, "ROWS_PER_FILE", 10)
    rows = spark.createDataFrame([play(n, 1) for n in range(200)] + [play(n, 2) for n in range(200, 205)], PLAY)
    days.replace_days(rows.withColumn("day", F.to_date("ts")), f"{tmp_path}/t", [datetime(2025, 3, 1).date(), datetime(2025, 3, 2).date()])
    found = {r.day.day: (r.plays, r.files) for r in days.day_files(spark, f"{tmp_path}/t").collect()}
    assert found[2] == (5, 1) and found[1][0] == 200 and found[1][1] > 3


def test_days_filter_reads_only_their_folders(spark, tmp_path):
    rows = spark.createDataFrame([play(1, 1), play(2, 2), play(3, None)], PLAY).withColumn("day", F.to_date("ts"))
    days.replace_days(rows, f"{tmp_path}/t", [r.day for r in rows.collect()])
    plan = days.read_days(spark, f"{tmp_path}/t").where("day = date'2025-03-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert days.read_days(spark, f"{tmp_path}/t", [None]).collect()[0].offset == 3


def test_repair_fills_in_only_what_was_missing(spark, odd, tmp_path):
    table = upkeep.archived_days(spark, odd, str(tmp_path))
    before = days.read_days(spark, table).collect()
    catalog = {r.track_id: r.microformat for r in read_catalog(spark, odd).collect()}

    def looked_up(track):
        found = catalog.get(track)
        if found is None:
            return None
        text = "0" if found.lengthSeconds is None else found.lengthSeconds.strip()
        return (int(text) * 1000, found.releaseDate) if text.lstrip("+-").isdigit() else None

    expected, repairs = Counter(), Counter()
    for r in before:
        row = r.asDict()
        if r.duration_ms is None and r.release_date is None and r.track_id is not None:
            found = looked_up(r.track_id)
            row["duration_ms"], row["release_date"] = found or (None, None)
            repairs[(r.partition, r.offset, r.track_id, row["duration_ms"], row["release_date"], found is not None)] += 1
        expected[tuple(row.values())] += 1
    result = upkeep.repair_job(spark, table, read_catalog(spark, odd), f"{tmp_path}/repairs")
    assert content(result) == repairs and {r[-1] for r in repairs} == {True, False}
    assert content(days.read_days(spark, table)) == expected
    missing = spark.read.parquet(f"{tmp_path}/repairs/*/missing_tracks")
    assert sorted(r.track_id for r in missing.collect()) == sorted({r[2] for r in repairs if not r[-1]})

    again = upkeep.repair_job(spark, table, read_catalog(spark, odd), f"{tmp_path}/again")
    assert content(again) == Counter({r: n for r, n in repairs.items() if not r[-1]})
    assert content(days.read_days(spark, table)) == expected


@pytest.mark.parametrize("account", ["user_1", "user_2", "nobody"])
def test_erasure_takes_one_account_everywhere(spark, odd, tmp_path, account):
    table = upkeep.archived_days(spark, odd, str(tmp_path))
    report = upkeep.erase_job(spark, odd, f"{tmp_path}/tables", account, table)
    expected, gone_plays = {}, set()
    for name in upkeep.ACCOUNT_TABLES:
        users = [r.user_id for r in spark.read.parquet(table_path(odd, name)).select("user_id").collect()]
        expected[name] = (users.count(account), len(users) - users.count(account))
    log = spark.read.parquet(table_path(odd, "topic_records"))
    keyed = parse_iso_instant(F.substring(F.col("key").cast("string"), len(account) + 2, 99)).isNotNull().alias("timed")
    for r in log.select("*", keyed).collect():
        try:
            value = json.loads(r.value)
            user = value["user_id"] if isinstance(value["user_id"], str) else None
        except (TypeError, ValueError, KeyError):
            user = None
        gone = user == account if user is not None else bool(r.key and r.key.decode().startswith(f"{account}-") and r.timed)
        erased, kept = expected.get(r.topic, (0, 0))
        expected[r.topic] = (erased + gone, kept + (not gone))
        if gone and r.topic == "listening_events_enriched":
            gone_plays.add((r.partition, r.offset))
    assert {r.source: (r.erased, r.kept) for r in report.collect()} == expected

    archive = {(r.partition, r.offset) for r in jobs.archive_plays(spark, odd).collect()}
    assert {(r.partition, r.offset) for r in days.read_days(spark, table).collect()} == archive - gone_plays
    assert (spark.read.parquet(f"{tmp_path}/tables/folders_to_delete").count() > 0) == bool(gone_plays)
    for name in (*upkeep.ACCOUNT_TABLES, "topic_records"):
        assert spark.read.parquet(table_path(f"{tmp_path}/tables", name)).schema == spark.read.parquet(table_path(odd, name)).schema
    again = upkeep.erase_job(spark, f"{tmp_path}/tables", f"{tmp_path}/again", account, table)
    assert {r.erased for r in again.collect()} == {0}
    assert queries.top_tracks(spark, f"{tmp_path}/tables").where(F.col("user_id") == account).count() == 0
