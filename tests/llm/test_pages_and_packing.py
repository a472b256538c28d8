"""Url rules and classifier, web archives, and packing."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlake.llm import packing, url_filter, warc
from listenlake.llm.url_seeds import labelled_urls
from listenlake.session import run_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_url_rules(spark):
    cases = [
        ("https://WWW.Example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/1?x=/fr/", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://site.net/es/x#y", "site.net", "/es/x", "net/es/", "block"),
        ("http://example.com", "example.com", "", None, None),
        ("http://example.com?q=/en/", "example.com", "", None, None),
        ("no scheme", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
        ("x://a://b/c\nd", "a:", "//b/c\nd", None, None),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, host string")
    weights = url_filter.train(labelled_urls(spark), steps=2)
    for row in url_filter.judge(pages, weights).collect():
        _, host, path, rule, verdict = cases[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_url_classifier(spark):
    """Hosts that are not in the labelled table, made up for the test: new compounds, and ordinary words that it lacks."""
    weights = url_filter.train(labelled_urls(spark))
    blocked = "casino-games grandcasino pokerstarz cheap-pills free-porn-cams sexshop torrentz getcracked onlinebetting spammers viagra4u jackpot-city".split()
    allowed = "city-museum mountain-weather school-library shoemaker blacksmith carpentry violin-lessons sailing-club woodland-trust teahouse ferry-timetable pottery knitting beekeeping allotments lighthouse".split()
    hosts = {f"{h}.test": "block" for h in blocked} | {f"{h}.test": "allow" for h in allowed}
    pages = spark.createDataFrame([(i, f"https://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    wrong = {r.host: r.block_chance for r in url_filter.judge(pages, weights).collect() if r.verdict != hosts[r.host]}
    assert len(wrong) <= 2, wrong


def test_callers_can_bring_their_own_labels(spark):
    labelled = spark.createDataFrame([("https://garden.test/", True), ("https://casino.test/", False)], "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://gardens.test/"), (2, "http://casinos.test/")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge(pages, url_filter.train(labelled)).orderBy("page_id").collect()] == ["block", "allow"]


def test_archive_round_trip(spark):
    long = "<p>same payload</p>" * 10
    rows = [(9, "http://b.test/2", long), (4, "http://b.test/1", long), (4, "http://b.test/1", long), (7, None, None), (8, "http://a.test/x\r\ny", "short"), (3, "http://a.test/", "short")]
    rows += [(20 + i, f"http://c.test/{i % 3}", text) for i, text in enumerate(["\r\n\r\n" * 40, "ends in part\r\n\r", "é" * 200 + "\r\n\r\n", "\n" * 150, "WARC/1.1\r\n\r\nno record\r\n\r\n" * 9, "x" * 300_000])]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    found = warc.capture_histories(pages, run_dir(spark, "test-archives")).collect()
    firsts = defaultdict(lambda: 1 << 60)
    for page, _, html in rows:
        firsts[html] = min(page, firsts[html])
    expected = []
    for page, _, html in rows:
        payload = (html or "").encode()
        revisit = len(payload) >= warc.MIN_SHARED and firsts[html] != page
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", firsts[html] if revisit else None))
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == sorted(expected)
    order = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert order == sorted(order)


def test_empty_archive(spark):
    assert warc.capture_histories(spark.createDataFrame([], "page_id long, url string, html string"), run_dir(spark, "test-archives")).count() == 0


def test_loser_tree():
    rng = np.random.default_rng(2)
    for runs in (0, 1, 2, 3, 7, 16):
        parts = [sorted((str(rng.integers(9)), "", int(rng.integers(5))) for _ in range(rng.integers(0, 30))) for _ in range(runs)]
        assert list(warc.LoserTree([iter(p) for p in parts])) == sorted(sum(parts, []))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no vocabulary file")
def test_packing_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [r for r in texts if r[0] not in (None, 3, 5)]
    for capacity, group in ((2048, 192), (64, 4)):
        pieces = packing.pack(docs.where("doc_id is not null and doc_id not in (3, 5)"), TOKENIZER, capacity, group).collect()
        ids, places = defaultdict(dict), defaultdict(list)
        for p in pieces:
            ids[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4")
            places[p.sequence_id].append((p.offset, p.length))
            assert p.length == len(p.ids) // 4
        for doc, text, *_ in rows:
            own = np.concatenate([ids[doc][start] for start in sorted(ids[doc])])
            assert own.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
            assert all(start == sum(len(v) for s, v in ids[doc].items() if s < start) for start in ids[doc])
        for own in places.values():
            own.sort()
            assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1].tolist()]
            assert sum(n for _, n in own) <= capacity


def test_no_documents_to_pack(no_docs):
    assert packing.pack(no_docs, TOKENIZER).count() == 0 if os.path.exists(TOKENIZER) else True


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(4).integers(1, 500, 800).tolist()
    places = packing.share_out(sizes, 2048)
    filled = np.bincount(places, weights=sizes)
    assert filled.max() <= 2048 and filled.max() - filled.min() < 60


def test_archives_reject_damage():
    with pytest.raises(ValueError):
        list(warc.records(iter([b"WARC/1.1\r\ncontent-length: 99", b"short"])))


def test_seeds_have_both_labels(spark):
    assert {r.blocked for r in labelled_urls(spark).select("blocked").distinct().collect()} == {True, False}
    assert labelled_urls(spark).where(F.col("url").isNull()).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no vocabulary file")
@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000])
def test_very_long_white_space(text):
    from tokenizers import Tokenizer

    assert packing.encoder(TOKENIZER)(text).tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
