"""Allow or block web pages by their url: fixed rules first, a learned classifier for the rest.

A rule names a host and a path prefix. It fits the host, its subdomains and every path that
begins with the prefix; the longest fitting rule decides. Urls that no rule fits are judged
by logistic regression on hashed character n-grams of host and path, trained by gradient
ascent on a small table of labelled urls: the caller's own or the one in ``url_seeds``.

Null urls and urls without ``://`` have an empty host and path; no rule fits them, and they
are allowed unless the classifier's bias says otherwise. Extra columns are ignored, repeated
rows are judged each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.url_seeds import labelled_urls
from listenlake.sources.tables import read_table

#: (rule, verdict); a rule is a host followed by a path prefix.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
BUCKETS = 4096
GRAM_SIZES = (3, 4)
STEPS = 30
RATE = 0.3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, with its verdict; null if none does. The first of equally long ones wins."""
    cases = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases)


def gram_buckets(host: Column, path: Column) -> Column:
    """Distinct hashed character n-grams; all digits look alike."""
    text = F.concat(F.lit("^"), host, F.lit("$"), F.regexp_replace(path, "[0-9]+", "0"), F.lit("$"))

    def grams(n: int) -> Column:
        hashed = F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(n))), F.lit(BUCKETS)).cast("int"))
        return F.when(F.length(text) >= n, hashed).otherwise(F.array().cast("array<int>"))

    return F.array_distinct(F.concat(*(grams(n) for n in GRAM_SIZES)))


def block_chance(grams: Column, weights: list[float]) -> Column:
    """The classifier's probability that a url is to be blocked; the last weight is the bias."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(grams, F.lit(0.0), lambda sum_, gram: sum_ + F.get(table, gram))
    margin = total / F.sqrt(F.greatest(F.size(grams), F.lit(1))) + weights[-1]
    return 1 / (1 + F.exp(-margin))


def train(labelled: DataFrame, steps: int = STEPS) -> list[float]:
    """Weights for each n-gram bucket and a bias, from rows of (url, blocked).

    Each step sums the slopes by bucket in one aggregation; at most BUCKETS + 1 numbers
    come back.
    """
    rows = labelled.select(gram_buckets(host(F.col("url")), path(F.col("url"))).alias("grams"), F.col("blocked").cast("double").alias("blocked")).coalesce(1).cache()
    count = rows.count()
    weights, spread = [0.0] * (BUCKETS + 1), [0.0] * (BUCKETS + 1)
    for _ in range(steps if count else 0):
        error = (F.col("blocked") - block_chance(F.col("grams"), weights)) / count
        slopes = (
            rows.select(error.alias("error"), F.sqrt(F.size("grams")).alias("norm"), F.explode(F.concat("grams", F.array(F.lit(BUCKETS)))).alias("bucket"))
            .groupBy("bucket")
            .agg(F.sum(F.when(F.col("bucket") == BUCKETS, F.col("error")).otherwise(F.col("error") / F.col("norm"))).alias("slope"))
        )
        for bucket, slope in slopes.collect():
            if slope:  # n-grams that all urls have would swing if they were not slowed down by their own slopes
                spread[bucket] += slope * slope
                weights[bucket] += RATE * slope / spread[bucket] ** 0.5
    rows.unpersist()
    return weights


def judge(pages: DataFrame, weights: list[float], rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, rule, verdict and block probability of every page."""
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = parts.withColumns({"fit": fitting_rule(rules, F.col("host"), F.col("path")), "block_chance": block_chance(gram_buckets(F.col("host"), F.col("path")), weights)})
    learned = F.when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"), "block_chance")


def filter_urls(spark: SparkSession, data_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Judge the url of every page; ``labelled`` holds (url, blocked) to learn from."""
    return judge(read_table(spark, data_dir, "pages"), train(labelled_urls(spark) if labelled is None else labelled))
