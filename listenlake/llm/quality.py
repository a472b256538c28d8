"""Document quality: counted rules, and a line labeller that tells content from boilerplate.

Every document gets plain counts (words, symbols, repeated lines and word windows). A
linear-chain conditional random field then labels each line as content or boilerplate by
its features and its neighbours' labels; Viterbi decoding finds the best label sequence.
A document is kept if it passes the counted rules and at least half of its words stand in
content lines.

The field is trained on all lines of at most ``SAMPLE`` labelled documents for each class; a
document's quality label is taken as the label of all its lines.
Without labels of both classes there is no field and every line counts as content.

Null and empty texts have no words and fail the rules. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.line_dedup import row_key
from listenlake.llm.sampling import labelled_sample
from listenlake.llm.text_arrays import WHITE_SPACE, Texts, covered, grams, mix, slices
from listenlake.sources.tables import read_table

SAMPLE = 1000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Bytes of text judged at once; there are many numbers for each byte.
SLICE = 1 << 20

STATS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_words long"


@dataclass
class LineField:
    """Weights of the line features for the label content, and of label changes (0 boilerplate, 1 content)."""

    weights: np.ndarray
    moves: np.ndarray

    def content(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The best label of every line, text by text (Viterbi)."""
        scores = (features @ self.weights).tolist()
        (m00, m01), (m10, m11) = self.moves.tolist()
        labels = np.zeros(len(scores), dtype=bool)
        for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            zero, one, came = 0.0, scores[first], []
            for score in scores[first + 1 : last]:
                from_one, stays = zero + m00 < one + m10, zero + m01 < one + m11
                came.append((from_one, stays))
                zero, one = (one + m10 if from_one else zero + m00), (one + m11 if stays else zero + m01) + score
            label = one > zero
            labels[last - 1] = label
            for at in range(last - 2, first - 1, -1):
                label = came[at - first][label]
                labels[at] = label
        return labels


def _counts(texts: Texts, members: bytes) -> np.ndarray:
    """Running count of the given bytes, to be differenced over spans."""
    table = np.zeros(256, dtype=np.int32)
    table[list(members)] = 1
    counts = np.zeros(len(texts.data) + 1, dtype=np.int32)
    np.cumsum(table[texts.data], out=counts[1:])
    return counts


def _repeats(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span: whether it occurs again in its text, and whether an equal one stands before it."""
    keys = mix(hashes + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, each text's first line number, words per line, and which lines repeat an earlier one."""
    starts, ends, firsts = texts.lines()
    word_starts, _ = texts.spans(WHITE_SPACE)
    words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
    _, later = _repeats(texts.hashes(starts, ends), text_of)
    later &= words > 0
    size = np.maximum(ends - starts, 1)

    def share(members: bytes) -> np.ndarray:
        counted = _counts(texts, members)
        return (counted[ends] - counted[starts]) / size

    upper = share(bytes(range(ord("A"), ord("Z") + 1)))
    last = texts.data[np.maximum(ends - 1, 0)] if len(texts.data) else np.zeros(len(ends), dtype=np.uint8)
    features = np.stack(
        [
            np.ones(len(starts)),
            np.minimum(20 * share(SYMBOLS), 2),
            np.minimum(20 * share(b"!"), 2),
            np.minimum(3 * upper, 2),
            np.minimum(10 * share(bytes(range(ord("0"), ord("9") + 1))), 2),
            np.log1p(words) / 4,
            later,
            np.isin(last, list(b".?!:")) & (ends > starts),
        ],
        axis=1,
    ).astype(np.float64)
    return features, firsts, words, later


def train_field(sequences: list[np.ndarray], labels: list[int], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineField | None:
    """Fit the field by gradient ascent on the log-likelihood; None unless both labels occur.

    The longest sequences come first and lines are held by their place, all first lines before
    all second ones. Each place is then one span, and nothing is padded to the longest sequence.
    """
    if len(set(labels)) < 2:
        return None
    width = sequences[0].shape[1]
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    lengths, gold = lengths[order], np.array(labels, dtype=bool)[order]
    going = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # sequences that have a line at each place
    begins = np.concatenate([[0], np.cumsum(going)])
    total, spans = begins[-1], list(zip(begins[:-1].tolist(), begins[1:].tolist()))
    owner = np.concatenate([np.arange(n) for n in going])
    features = np.empty((total, width))
    for i, which in enumerate(order):
        features[begins[: lengths[i]] + i] = sequences[which]
    lasts = begins[lengths - 1] + np.arange(len(lengths))
    later = slice(going[0], total)  # lines with one before them
    before = np.arange(total)[later] - np.repeat(going[:-1], going[1:])
    theta = np.zeros(width + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        moves = theta[width:].reshape(2, 2)
        scores = features @ theta[:width]
        emit = np.stack([np.zeros_like(scores), scores], axis=1)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for (low, _), (at, end) in zip(spans, spans[1:]):
            past = ahead[low : low + end - at]
            ahead[at:end] += np.logaddexp(past[:, :1] + moves[0], past[:, 1:] + moves[1])
        for (low, _), (at, end) in zip(spans[-2::-1], spans[:0:-1]):
            after = behind[at:end] + emit[at:end]
            behind[low : low + end - at] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        norm = np.logaddexp(ahead[lasts, 0], ahead[lasts, 1])[owner]
        slope = np.zeros_like(theta)
        slope[:width] = (gold[owner] - np.exp(ahead[:, 1] + behind[:, 1] - norm)) @ features
        for a in (0, 1):
            for b in (0, 1):
                chance = np.exp(ahead[before, a] + moves[a, b] + emit[later, b] + behind[later, b] - norm[later])
                slope[width + 2 * a + b] = ((gold[owner[later]] == a) & (a == b)).sum() - chance.sum()
        slope = slope / total - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:width], theta[width:].reshape(2, 2))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField | None:
    """Train the field on a bounded sample of labelled documents (``sample`` for each class)."""
    chosen = labelled_sample(labels.where("quality in (0, 1)"), "quality", sample).select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_label"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "_label")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch.column(0), size=SLICE):
                values, firsts, _, _ = line_features(texts)
                out = [values[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
                yield pa.record_batch([pa.array(out, pa.binary()), batch.column(1).slice(low, high - low)], names=["features", "label"])

    found = sorted((bytes(r.features), r.label) for r in rows.mapInArrow(features, "features binary, label int").collect())
    width = 8
    return train_field([np.frombuffer(f).reshape(-1, width) for f, _ in found], [label for _, label in found])


def document_stats(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Counts of every document, and how many of its words stand in content lines."""

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch.column(1), size=SLICE):
                starts, ends = texts.spans(WHITE_SPACE)
                firsts = texts.per_text(starts)
                begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                chars = np.concatenate([[0], np.cumsum(begins[ends] - begins[starts])])
                symbols = _counts(texts, SYMBOLS)
                at, hashes = grams(texts.hashes(starts, ends), firsts, REPEAT_WINDOW)
                twice, _ = _repeats(hashes, np.searchsorted(firsts, at, side="right"))
                repeated = np.concatenate([[0], np.cumsum(covered(at[twice], REPEAT_WINDOW, len(starts)))])
                features, lines, words, later = line_features(texts)
                content = words if field is None else words * field.content(features, lines)
                later, content = np.concatenate([[0], np.cumsum(later)]), np.concatenate([[0], np.cumsum(content)])
                columns = [np.diff(firsts), np.diff(chars[firsts]), np.diff(symbols[texts.offsets]), np.diff(later[lines]), np.diff(repeated[firsts]), np.diff(content[lines])]
                yield pa.record_batch(
                    [batch.column(0).slice(low, high - low), *(pa.array(c.astype(np.int64)) for c in columns)],
                    names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(stats, STATS)


def judge(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Counts and verdict of every document."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        document_stats(docs, field)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_words") >= MIN_CONTENT_SHARE * F.col("n_words")))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document, with the field trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, fit(docs, read_table(spark, data_dir, "labels")))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass, each row judged by its own text; columns as they came."""
    field = fit(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select(row_key(docs).alias("doc_id"), "text")
    kept = judge(rows, field).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, row_key(docs) == kept["_kept"], "left_semi")
