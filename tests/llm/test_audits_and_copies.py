"""Exact copies, the filter audit and the source audit against plain Python."""

from __future__ import annotations

import hashlib
import importlib.util
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from listenlake.llm import exact_copies, filter_audit, source_divergence
from listenlake.session import run_dir

_spec = importlib.util.spec_from_file_location("plain_audit_rules", Path(__file__).with_name("plain.py"))
plain = importlib.util.module_from_spec(_spec)
_spec.loader.exec_module(plain)


def tuples(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def marked(found) -> Counter:
    return Counter((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in found.collect())


def expected_marks(texts) -> Counter:
    return Counter({(*row[:4], hashlib.sha256(row[4].encode()).hexdigest()): n for row, n in plain.equal_texts(texts).items()})


@pytest.mark.parametrize("batches", [1, 3])
def test_equal_texts(spark, docs, texts, batches):
    index = exact_copies.DigestIndex(spark, run_dir(spark, "test-digests"), buckets=3)
    assert marked(exact_copies.mark_copies(docs, index, batches)) == expected_marks(texts)
    assert index.entries().count() == len({row[4] for row in plain.equal_texts(texts)})


def test_index_is_kept_and_reopened(spark):
    folder = run_dir(spark, "test-digests")
    first = spark.createDataFrame([(7, "a  b"), (8, "c")], "doc_id long, text string")
    exact_copies.mark_copies(first, exact_copies.DigestIndex(spark, folder, buckets=2)).collect()
    spark.sql(f"DROP TABLE {exact_copies.DigestIndex(spark, folder).table}")  # as in a new session: only the files are left
    index = exact_copies.DigestIndex(spark, folder)
    later = spark.createDataFrame([(1, "a\tb"), (2, "d"), (3, "d")], "doc_id long, text string")
    for _ in range(2):  # adding a batch again changes nothing
        found = exact_copies.mark_copies(later, index).select("doc_id", "keep_id", "group_size", "kept")
        assert tuples(found) == Counter([(1, 7, 1, False), (2, 2, 2, True), (3, 2, 2, False)])
    assert index.entries().count() == 3


def test_index_is_joined_without_a_shuffle(spark):
    index = exact_copies.DigestIndex(spark, run_dir(spark, "test-digests"), buckets=4)
    rows = spark.createDataFrame([(1, bytearray(b"x"))], "doc_id long, digest binary")
    index.add(rows)
    plan = rows.join(index.entries().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and plan.count("Exchange") == 1


@pytest.fixture(scope="module")
def audited(spark):
    """Made-up documents around the limits of every filter, with copies, repeated ids and rows without an id."""
    rng = random.Random(5)
    bodies = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) + rng.choice(["", "", "X", "#"] if i % 3 else [""]) for _ in range(rng.choice([150, 199, 200, 260]))) for i in range(30)]
    bodies += [" ".join(f"w{i}" for i in range(200)), "A" + "b" * 49, None, "", " \n", "word " * 3000]
    rows = [(i, text, rng.choice(["s", "t", "", None])) for i, text in enumerate(bodies * 2)]
    return [*rows, rows[30], (None, bodies[30], "s"), (None, "only here", "t"), (5, "other text, used id", "t")]


def test_filter_orders(spark, audited):
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)}
    docs = spark.createDataFrame([(*row, "x", 1) for row in audited], "doc_id long, text string, source string, part string, mask int")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(0, 0, 0), (999, 1, 1)], "doc_id long, quality int, toxic int")
    assert tuples(filter_audit.audit(filter_audit.mask_counts(docs, labels))) == plain.filter_steps(audited, marks)


@pytest.fixture(scope="module")
def sourced():
    rng = random.Random(6)
    vocabulary = ["River", "river", "été", "ÉTÉ", "stone", "the", "the", "the", "cloud", "x1y", "日本", "a"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", "S3", None]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for _ in range(150)]
    return [*rows, ("en", "silent", None), ("fr", "s1", "few words"), ("fr", "s2", ""), ("xx", "alone", "the " * 5000), rows[0], rows[0]]


@pytest.mark.parametrize("held", [source_divergence.HELD, 3])
@pytest.mark.parametrize("min_docs", [1, 30])
def test_source_differences(spark, sourced, min_docs, held, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD", held)
    docs = spark.createDataFrame([(*row, 1, 2) for row in sourced], "lang string, source string, text string, number int, n int").repartition(3)
    assert tuples(source_divergence.divergence(docs, min_docs, top=4)) == plain.source_differences(sourced, min_docs, 4)


def test_tree_shares_nodes():
    """Three rows with the same beginning correct its pair once, three times over."""
    path = source_divergence.SharedPath()
    rows = [np.array([[1, 2, n], [50, 60, 70], [10, 10, 10]]) for n in (3, 4, 5)]
    corrected = 0
    for row in rows:
        corrected += len(path.leave(path.shared(row))[0])
        path.enter(row)
    assert path.counts.tolist() == [3, 3, 1]
    above, below, change = path.leave(0)
    assert (corrected, len(above)) == (4, 3) and dict(zip(zip(above, below), change))[1, 2] == 3 * (10 - 40 - 50 + 0)


def test_empty_tables(spark, no_docs):
    index = exact_copies.DigestIndex(spark, run_dir(spark, "test-digests"))
    assert exact_copies.mark_copies(no_docs, index).count() == 0
    none = no_docs.selectExpr("doc_id", "text", "lang", "lang source")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.mask_counts(none, labels)).count() == 0
    assert source_divergence.divergence(none).count() == 0
