"""Quality rules, language and language model."""

from __future__ import annotations

import importlib.util
import os
import time
import tracemalloc
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlake.llm import chunks, language, language_model, quality, stored

_spec = importlib.util.spec_from_file_location("plain_text_rules", Path(__file__).with_name("plain.py"))
plain = importlib.util.module_from_spec(_spec)
_spec.loader.exec_module(plain)


def test_quality_counts(docs, texts):
    found = quality.judge(docs, None).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    expected = []
    for doc, text, *_ in texts:
        counts = plain.quality_counts(text)
        expected.append((doc, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0]))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_viterbi_finds_the_best_labels():
    """Against the score of every label sequence."""
    rng = np.random.default_rng(1)
    field = quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    labels = field.content(features, np.array([0, 1, 9])).astype(int)

    def score(rows: np.ndarray, chosen: list[int]) -> float:
        return float((rows @ field.weights) @ np.array(chosen)) + sum(field.moves[a, b] for a, b in zip(chosen, chosen[1:]))

    best = max(([n >> i & 1 for i in range(8)] for n in range(256)), key=lambda chosen: score(features[1:], chosen))
    assert labels[1:].tolist() == best


def test_line_field_learns():
    """Lines made up for the test: shouting advertisements against plain sentences."""
    good = "The river runs slowly through the old town.\nPeople walk along it every evening.\nIt was warm."
    bad = "BUY NOW!!! $$$ CLICK HERE\n*** BEST PRICES *** 100% FREE\nWIN WIN WIN!!!"
    texts = language.pa.array([good, bad] * 10)
    ((_, _, slice_),) = quality.slices(texts)
    features, firsts, _, _ = quality.line_features(slice_)
    field = quality.train_field([features[a:b] for a, b in zip(firsts[:-1], firsts[1:])], [1, 0] * 10)
    assert field.content(features, firsts).tolist() == ([True] * 3 + [False] * 3) * 10
    assert quality.train_field([features], [1]) is None


def test_field_learns_from_late_lines(spark):
    """Made-up documents that differ only after fifty lines."""
    same = "\n".join(["The river runs slowly through the old town."] * 50)
    docs = spark.createDataFrame([(1, same + "\nIt was warm."), (2, same + "\n$$$ BUY NOW!!! $$$" * 50)], "doc_id long, text string")
    field = quality.fit(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert field.weights[1] < -0.1 and field.weights[2] < -0.1  # symbols and exclamation marks


def test_rows_are_kept_by_their_own_text(spark, tmp_path):
    """Made-up documents without an id or with a used one."""
    good, other = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(None, good), (None, "short"), (1, other), (1, "short"), (1, None)], "doc_id long, text string")
    assert {tuple(r) for r in quality.keep_good(spark, docs, str(tmp_path)).collect()} == {(None, good), (1, other)}


def test_empty_quality_tables(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.fit(docs, labels) is None
    assert quality.judge(no_docs, None).count() == 0


def test_held_out_languages(spark):
    found = language.predicted_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    truth = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right, low, high = found.where("held_out and lang_pred != 'und'").join(truth.where("lang is not null"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.95 and 0 <= low <= high <= 1


def test_language_of_odd_texts(spark, docs, no_docs, texts):
    model = language.fit(docs)
    found = language.predict(docs.withColumn("held_out", F.lit(False)), model).collect()
    assert len(found) == len(texts)
    without = {doc for doc, text, *_ in texts if doc not in (None, 5) and not any(map(str.isalpha, text or ""))}
    assert {r.doc_id for r in found if r.lang_pred == "und"} == without
    assert language.predict(docs.withColumn("held_out", F.lit(False)), language.fit(no_docs)).where("lang_pred != 'und'").count() == 0


@pytest.mark.parametrize(("chunk_docs", "order"), [(7, 2), (10_000, 2), (7, 3), (10_000, 4)])
def test_backoff_model(docs, texts, chunk_docs, order, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_DOCS", chunk_docs)
    held = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False)))
    found = sorted(map(tuple, language_model.score_texts(held, order).select("doc_id", "n_tokens", "n_known", "base_score", "score").collect()), key=str)
    expected = sorted(plain.backoff_scores([(r[0], r[0] is not None and r[0] % 4 == 1, r[1]) for r in texts], language_model.discounts, order), key=str)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3:] for r in found], [r[3:] for r in expected], rtol=1e-9)


def test_backoff_model_without_texts(spark, docs, no_docs):
    assert language_model.score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0
    untrained = language_model.score_texts(docs.withColumn("held_out", F.lit(True)))
    assert untrained.where("score != 0 or n_known != 0 or train_tokens != 0").count() == 0


def test_scoring_leaves_only_what_the_scores_need(spark, docs, tmp_path, monkeypatch):
    """Neither shuffled files of finished steps nor the tables of chunks and counts stay on disk."""
    monkeypatch.setattr(stored, "run_dir", lambda _, job: f"{tmp_path}/{uuid.uuid4().hex}")

    def on_disk() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        files = [files.apply(i) for i in range(files.size())]
        shuffled = {f.getPath() for f in files if "shuffle_" in f.getName() and f.length() > 1000}  # the one row of totals is smaller
        return shuffled | {str(path) for path in tmp_path.glob("*/*")}

    before = on_disk()
    scores = language_model.score_texts(docs.withColumn("held_out", F.lit(False)))
    for _ in range(50):  # shuffled files are removed in the background
        left = sorted(Path(path).name for path in on_disk() - before)
        if left == ["scores", "weights"]:
            break
        time.sleep(0.1)
    assert left == ["scores", "weights"]
    assert scores.count() == docs.count()


def test_counting_takes_little_memory():
    """The counts of two million keys, most of them asked for several times, in 40 bytes a key."""
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 56, 500_000, dtype=np.uint64)[rng.integers(0, 500_000, 2_000_000)]
    seen = rng.integers(0, 4, len(keys), dtype=np.int32)
    tracemalloc.start()
    found, summary = language_model.totals(keys, seen, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(keys)
    distinct, first, number = np.unique(keys, return_index=True, return_inverse=True)
    sums, held_out = np.bincount(number, seen >> 1).astype(int), np.bincount(number, seen & 1) > 0
    expected = (4 * sums + 2 * held_out)[number]
    expected[first] += sums > 0
    assert found.tolist() == expected.tolist()
    level = distinct & np.uint64(3)
    assert summary.tolist() == [(sums[level == 0] > 0).sum(), sums[level == 0].sum(), *((sums[level == k] == n).sum() for k in (1, 2) for n in range(1, 7))]


def test_packed_rows_are_sent_singly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "run_dir", lambda _, job: f"{tmp_path}/{uuid.uuid4().hex}")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")

    def sizes(batches):
        for batch in batches:
            yield chunks.pa.record_batch([chunks.pa.array([len(batch)])], names=["size"])

    rows = spark.range(0, 20, 1, 2).mapInArrow(sizes, "size long")
    assert [r.size for r in stored.stored(rows, "packed", packed=True).collect()] == [1] * 20
    assert [r.size for r in stored.stored(rows, "plain").collect()] == [10, 10]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_repeated_fractions_take_little_room():
    values = np.random.default_rng(3).normal(size=500)[np.arange(20_000) % 500] * [[1], [0]]
    for row in (*values, values[0, :0], np.array([0.0, -0.0, np.inf, 1e-300])):
        assert chunks.expand(chunks.squeeze(row), "f8", len(row)).tobytes() == row.tobytes()
    assert len(chunks.squeeze(values[0])) < 20_000
