"""Near duplicates, shared lines, repeated passages and benchmark passages against plain Python."""

from __future__ import annotations

import importlib.util
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from listenlake.llm import components, decontaminate, line_dedup, near_duplicates, repeated_spans

_spec = importlib.util.spec_from_file_location("plain_text_rules", Path(__file__).with_name("plain.py"))
plain = importlib.util.module_from_spec(_spec)
_spec.loader.exec_module(plain)


def tuples(df, *columns) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.select(*columns).collect())


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_duplicate_groups(docs, texts, words, percent):
    found = near_duplicates.duplicate_groups(docs, words, percent)
    assert set(tuples(found, "doc_id", "n_shingles", "component_id")) == plain.duplicate_groups(texts, words, percent)
    assert found.count() == len(texts)


def test_duplicate_groups_in_chunks(docs, texts, monkeypatch):
    """Blocks far over the limit are cut into chunks that meet in pairs, with the same links."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    found = near_duplicates.duplicate_groups(docs, 3, 90)
    assert set(tuples(found, "doc_id", "n_shingles", "component_id")) == plain.duplicate_groups(texts, 3, 90)


def test_linked_sets_share_a_signature():
    """Sets that just reach the threshold always share a part, whichever n-grams differ."""
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 200, 1000, 5000]:
        for percent in (80, 90):
            own = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            differ = (100 - percent) * size // (100 + percent)
            gone = rng.permutation(size)[:differ]
            other = np.unique(np.concatenate([np.delete(own, gone), rng.integers(0, 2**64, differ, dtype=np.uint64)]))
            keys = [set(near_duplicates.signatures(s, np.array([0, len(s)]), percent)[0].tolist()) for s in (own, other)]
            assert keys[0] & keys[1], (size, percent)


def test_signatures_where_the_package_is_not_installed():
    """Executors get the functions by value; nothing in them may need an import of the package."""
    sent = cloudpickle.dumps((near_duplicates.signatures, np.arange(50, dtype=np.uint64), np.array([0, 50]), 90))
    code = "import pickle, sys; f, *args = pickle.load(sys.stdin.buffer); print(len(f(*args)[0]))"
    ran = subprocess.run([sys.executable, "-I", "-c", code], input=sent, capture_output=True, cwd="/")
    assert int(ran.stdout) > 0, ran.stderr.decode()


def test_keep_one(spark, docs, texts):
    kept = near_duplicates.keep_one(spark, docs, "")
    rows = sorted({row[:2] for row in texts}, key=lambda row: (row[0] is None, row[0] or 0))
    groups = plain.duplicate_groups([(number, text) for number, (_, text) in enumerate(rows)], 5, 80)
    assert kept.columns == docs.columns
    assert tuples(kept, "doc_id", "text") == Counter(rows[number] for number in {group for _, _, group in groups})


def test_keep_one_leaves_texts_that_share_an_id(spark):
    """Made-up documents: a used id, no id, and a near copy of the second text under the used id."""
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, first), (1, second), (2, second + " more"), (None, third), (None, third), (None, first)]
    kept = near_duplicates.keep_one(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert tuples(kept, "doc_id", "text") == Counter([(1, first), (1, second), (None, third)])


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = components.components(spark.createDataFrame(chain, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(n, 90) for n in (90, 95, 100)}


def test_shared_lines(spark, docs, texts):
    for min_docs in (2, 5):
        lines = line_dedup.line_keys(docs)
        store = line_dedup.LineStore(spark, line_dedup.run_dir(spark, "test-lines"))
        for batch in range(6):  # more runs than one level holds
            store.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(6)) == batch))
        cleaned = line_dedup.drop_shared_lines(docs, lines, store.counts(), min_docs)
        expected = plain.without_shared_lines(texts, min_docs)
        assert tuples(cleaned, "doc_id", "n_lines", "n_dropped", "text") == expected


def test_runs_continue_the_counts_of_earlier_ones(spark):
    store = line_dedup.LineStore(spark, line_dedup.run_dir(spark, "test-runs"))
    for rows in ([(1, "a\nb"), (2, "a")], [(3, "a\nc"), (4, "c")]):
        store.add(line_dedup.line_keys(spark.createDataFrame(rows, "doc_id long, text string")))
    first, second = (sorted(r.docs for r in spark.read.parquet(run).collect()) for run in store.levels[0])
    assert (first, second) == ([1, 2], [2, 3])
    assert sorted(r.docs for r in store.counts().collect()) == [1, 2, 3]

    again = line_dedup.LineStore(spark, store.folder)  # as a later session opens it
    for doc in range(5, 9):
        again.add(line_dedup.line_keys(spark.createDataFrame([(doc, "c")], "doc_id long, text string")))
    reopened = line_dedup.LineStore(spark, store.folder)
    assert sorted(r.docs for r in reopened.counts().collect()) == [1, 3, 6] and len(reopened.levels) == 2


def test_many_shared_lines_in_one_document(spark):
    """Lines made up in their tens of thousands, half of them shared."""
    lines = [f"line {i}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(lines[::2]))], "doc_id long, text string")
    keys = line_dedup.line_keys(docs)
    counts = keys.groupBy("key").agg(F.count("*").alias("docs"))
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(docs, keys, counts, 2).collect()}
    assert found == {1: (60_000, 30_000, "\n".join(lines[1::2])), 2: (30_000, 30_000, "")}


def test_repeated_passages(docs, texts):
    for window in (13, 3):
        found = repeated_spans.remove_repeated(docs, window)
        assert tuples(found, "doc_id", "n_words", "n_removed", "text") == plain.without_earlier_windows(texts, window)


def test_benchmark_passages(spark, docs, texts):
    items = [("b1", texts[2][1]), ("b2", "ONE"), ("b3", None), ("b4", "..."), ("b5", texts[9][1]), ("b5", texts[9][1]), ("b6", "stone, the a")]
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert tuples(found, "doc_id", "n_words", "n_hit", "item_ids") == plain.benchmark_hits(texts, items, decontaminate.WINDOW)


def test_no_benchmark(spark, docs):
    found = decontaminate.find_items(docs, spark.createDataFrame([], "item_id string, text string"))
    assert found.where(F.col("n_hit") > 0).count() == 0 and found.count() == docs.count()


def test_empty_tables(spark, no_docs):
    assert near_duplicates.duplicate_groups(no_docs, 3, 90).count() == 0
    assert line_dedup.clean(spark, no_docs).count() == 0
    assert repeated_spans.remove_repeated(no_docs).count() == 0
    assert decontaminate.find_items(no_docs, spark.createDataFrame([("b", "a b c")], "item_id string, text string")).count() == 0


def test_asking_about_an_ngram_takes_few_bytes():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 200_000, dtype=np.uint64)
    asked = near_duplicates.ask_about(8, 0, hashes)
    assert sum(map(len, asked.column(1).to_pylist())) < 4 * len(hashes)
