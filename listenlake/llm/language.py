"""Tell a text's language by a string kernel over byte n-grams.

Two texts are alike as far as they share n-grams of one to three bytes (a blended-spectrum
presence kernel, scaled by the number of n-grams of each). ``LANDMARKS`` texts span the
kernel's feature space (Nyström approximation), and kernel ridge regression fits one scorer
for each language against the rest. A text's scores are products of its n-gram presences with
one weight column for each language, computed for batches of texts.

The scorers learn from at most ``SAMPLE`` labelled texts of each language. Only the text is
used for a prediction. Null texts and texts without a letter are ``und``, as are all if there
is nothing to learn from. Extra columns are ignored, repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.sampling import labelled_sample
from listenlake.llm.text_arrays import Texts, slices
from listenlake.sources.tables import read_table

SAMPLE = 400
LANDMARKS = 300
BUCKETS = 1 << 15
BATCH = 64
RIDGE = 0.1
UNKNOWN = "und"


def presences(texts: Texts, low: int, high: int) -> np.ndarray:
    """For texts low to high, which hashed byte n-grams occur in them, scaled to unit length."""
    found = np.zeros((high - low, BUCKETS), dtype=np.float32)
    data = texts.data[texts.offsets[low] : texts.offsets[high]].astype(np.uint32)
    two = data[:-1] | data[1:] << 8
    three = two[:-1] | data[2:] << 16
    two, three = ((two * np.uint32(2654435761)) >> 17, (three * np.uint32(2246822519)) >> 17)
    for row, (begin, end) in enumerate(zip(texts.offsets[low:high] - texts.offsets[low], texts.offsets[low + 1 : high + 1] - texts.offsets[low])):
        found[row, data[begin:end]] = 1
        found[row, two[begin : max(begin, end - 1)]] = 1
        found[row, three[begin : max(begin, end - 2)]] = 1
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """A weight for each n-gram and language, and a bias for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        return found @ self.weights + self.bias


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Kernel ridge regression on landmark features, one language against the rest."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    found = np.concatenate([presences(part, 0, len(part)) for _, _, part in slices(pa.array(texts, pa.string()), lower=True)])
    marks = found[np.linspace(0, len(found) - 1, min(LANDMARKS, len(found))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = (found @ marks.T) @ whiten
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    centre, bias = features.mean(axis=0), target.mean(axis=0)
    spread = features - centre
    fitted = np.linalg.solve(spread.T @ spread + RIDGE * np.eye(spread.shape[1]), spread.T @ (target - bias))
    # Landmark features are linear in the presences, so the kernel products fold into one matrix.
    return LanguageModel(names, (marks.T @ (whiten @ fitted)).astype(np.float32), (bias - centre @ fitted).astype(np.float32))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from up to `sample` texts of each language in (doc_id, text, lang)."""
    labelled = labelled.select("doc_id", "text", "lang")
    chosen = F.broadcast(labelled_sample(labelled, "lang", sample).select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")))
    rows = labelled.join(chosen, (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang"))).where("text is not null").select("lang", "text").collect()
    rows = sorted((r.lang, r.text) for r in rows)
    return train([text for _, text in rows], [lang for lang, _ in rows])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to (doc_id, held_out, text) and leaves the text out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch.column(2), lower=True):
                letters = [any(map(str.isalpha, text or "")) for text in batch.column(2)[low:high].to_pylist()]
                names, scores = [UNKNOWN] * (high - low), np.zeros(high - low)
                for begin in range(0, high - low if model.languages else 0, BATCH):
                    end = min(begin + BATCH, high - low)
                    found = model.scores(presences(texts, begin, end))
                    best = found.argmax(axis=1)
                    for row in range(begin, end):
                        if letters[row]:
                            names[row] = model.languages[best[row - begin]]
                            scores[row] = min(1.0, max(0.0, (1 + float(found[row - begin, best[row - begin]])) / 2))
                yield pa.record_batch([batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low), pa.array(names), pa.array(scores)], names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    return predict(docs, fit(docs.where("not held_out and doc_id is not null")))
