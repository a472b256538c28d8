"""Find benchmark passages in training documents by winnowed fingerprints.

Words are runs of letters and digits, A-Z lower-cased. A benchmark window is ``WINDOW``
consecutive words of an item. Every run of ``GRAM`` words is hashed, and of each
``WINDOW - GRAM + 1`` neighbouring hashes the smallest is kept as a fingerprint. Two texts
that share a whole window therefore share a fingerprint, so joining the fingerprints misses
no shared window. In the documents that share one, the hits are extended: their full windows
are joined with the items' windows and every covered word is marked.

An item with fewer words than a window, but not none, is one window of its own length; since
it is too short for the fingerprint guarantee, runs of its length are looked up directly.

Null texts have no words. Rows that repeat a doc_id are judged each by their own text. Extra
columns are ignored. All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.stored import stored
from listenlake.sources.tables import read_table

WINDOW = 10
GRAM = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """A hash of each word of a text; only A-Z change case, so texts with other letters take the slower way."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    small = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.filter(F.split(small, _BETWEEN_WORDS, -1), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """An expression over `value` that computes it a single time for each row.

    The optimizer merges projections and would otherwise repeat it for every array element.
    """
    return F.get(F.transform(F.array(value), then), F.lit(0))


def windowed(values: Column, length: int, combine: Callable[..., Column]) -> Column:
    """`combine` over each `length` neighbouring values, in order; empty if there are fewer."""
    combined = F.transform(F.sequence(F.lit(0), F.size(values) - length), lambda i: combine(*(F.get(values, i + k) for k in range(length))))
    return F.when(F.size(values) >= length, combined).otherwise(F.array().cast("array<bigint>"))


def runs(words: Column, length: int) -> Column:
    """Hashes of all runs of `length` words."""
    return windowed(words, length, F.xxhash64)


def fingerprints(words: Column) -> Column:
    """Of each WINDOW - GRAM + 1 neighbouring runs of GRAM words the smallest hash, without repeats."""
    return once(runs(words, GRAM), lambda grams: F.array_distinct(windowed(grams, WINDOW - GRAM + 1, F.least)))


def placed(words: Column, length: int) -> Column:
    return F.transform(runs(words, length), lambda run, at: F.struct(F.lit(length).alias("length"), run.alias("run"), at.alias("at")))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each document its number of words, of words inside benchmark windows, and the items found."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    item_words = stored(items.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0), "items")
    own = [F.when(F.least(F.size("words"), F.lit(WINDOW)) == n, placed(F.col("words"), n)) for n in range(1, WINDOW + 1)]
    windows = stored(item_words.select("item_id", F.inline(F.coalesce(*own))).groupBy("length", "run").agg(F.collect_set("item_id").alias("item_ids")), "windows")
    marks = item_words.select(F.explode(fingerprints(F.col("words"))).alias("mark")).distinct()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most WINDOW numbers

    def summary(words: Column) -> Column:
        short = [runs(words, n) for n in lengths if n < WINDOW]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            fingerprints(words).alias("marks"),
            F.array_distinct(F.concat(F.array().cast("array<bigint>"), *short)).alias("short_runs"),
        )

    # The fingerprints of all documents, written once: the texts are split into words a single time.
    marked = stored(texts.select("doc_id", "text_key", once(text_words(F.col("text")), summary).alias("summary")).select("doc_id", "text_key", "summary.*"), "marks")

    found = marked.select("doc_id", "text_key", F.explode("marks").alias("mark")).join(marks, "mark", "left_semi").select("doc_id", "text_key")
    if lengths and lengths[0] < WINDOW:
        short = windows.where(F.col("length") < WINDOW).select(F.col("run").alias("mark"))
        found = found.unionByName(marked.select("doc_id", "text_key", F.explode("short_runs").alias("mark")).join(short, "mark", "left_semi").select("doc_id", "text_key"))
    found = stored(found.distinct(), "found").withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})

    near = texts.join(found, texts["doc_id"].eqNullSafe(found["_id"]) & (texts["text_key"] == found["_key"]), "left_semi").distinct()

    def windows_of(words: Column) -> Column:
        return F.concat(*(placed(words, n) for n in lengths or [WINDOW]))

    hits = near.select("doc_id", "text_key", F.inline(once(text_words(F.col("text")), windows_of))).join(windows, ["length", "run"])
    rows = F.struct("doc_id", "text_key").alias("row")  # a row's key is never null, its doc_id may be
    covered = hits.select(rows, F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("word")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    seen = hits.select(rows, F.explode("item_ids").alias("item_id")).distinct().groupBy("row").agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("item_ids"))
    hit = covered.join(seen, "row").select(F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key"), "n_hit", "item_ids")
    return marked.join(hit, marked["doc_id"].eqNullSafe(hit["_id"]) & (marked["text_key"] == hit["_key"]), "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside benchmark windows, with a checksum of the items found."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any benchmark window; columns as they came."""
    hit = find_items(docs, read_table(spark, data_dir, "benchmark")).where("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_key"]), "left_anti")
