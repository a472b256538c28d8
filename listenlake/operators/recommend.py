"""Recommendation inputs and outputs: labels, count windows, prompts, model calls.

A listener's plays are the decodable records of the enriched play topic with a
user id, in offset order (one listener stays in one log partition).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from listenlake.functions.text import PROMPT_HEADER, PROMPT_REQUEST, numbered_prompt, strip_space, track_label
from listenlake.functions.times import naive_utc_iso
from listenlake.operators.sequence import number_rows, trailing_values
from listenlake.operators.topic import decode_plays

WINDOW = 10
MAX_TOKENS = 150
OFFSET_BUCKET = 1 << 16


def listener_plays(records: DataFrame) -> DataFrame:
    """Decodable play records with a user id, with label and display text."""
    d = decode_plays(records).where(F.col("user_id").isNotNull())
    return d.withColumn("label", track_label(F.col("title"), F.col("artist_name"), " by ")).withColumn(
        "display", track_label(F.col("title"), F.col("artist_name"), " — ")
    )


def track_labels(records: DataFrame) -> DataFrame:
    return listener_plays(records).select("partition", "offset", "user_id", "label", "display")


def numbered_plays(plays: DataFrame) -> DataFrame:
    """Add ``position``: 1-based place of each play among its listener's plays by offset."""
    return number_rows(
        plays,
        ["user_id"],
        [F.col("offset"), F.col("partition")],
        F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)),
        "position",
    )


def trailing_history(records: DataFrame, n: int = WINDOW) -> DataFrame:
    """For every play, the listener's last n labels up to it, oldest first."""
    plays = numbered_plays(listener_plays(records))
    return trailing_values(plays, ["user_id"], "position", F.col("label"), n, "history").select(
        "partition", "offset", "user_id", "position", "history"
    )


def full_windows(records: DataFrame, n: int = WINDOW) -> DataFrame:
    """Trailing windows that hold n plays (position >= n)."""
    return trailing_history(records, n).where(F.col("position") >= n)


def recommendation_prompts(
    records: DataFrame, n: int = WINDOW, header: str = PROMPT_HEADER, request: str = PROMPT_REQUEST
) -> DataFrame:
    return full_windows(records, n).select(
        "partition", "offset", "user_id", "position", numbered_prompt(F.col("history"), header, request).alias("prompt")
    )


class RateLimited(Exception):
    """Raised by a model function when the service refuses a call for rate reasons."""


GENERATED = StructType(
    [
        StructField("partition", LongType()),
        StructField("offset", LongType()),
        StructField("user_id", StringType()),
        StructField("position", LongType()),
        StructField("prompt", StringType()),
        StructField("text", StringType()),
        StructField("status", StringType()),
    ]
)


def generate(
    prompts: DataFrame,
    model_factory: Callable[[], Callable[[str, int], str]],
    pause_seconds: float = 1.0,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """One completion per prompt from a caller-supplied model.

    ``model_factory`` is called once per task and returns ``model(prompt, max_tokens)
    -> text``, a completion of at most that many tokens.
    A prompt whose call raises ``RateLimited`` is marked 'rate_limited' after a
    pause and gets no text; other errors fail the task. Calls run in Arrow batches
    inside executors; the planner parallelises them over the prompt partitions.
    """

    def call(batches):
        model = model_factory()
        for pdf in batches:
            texts, statuses = [], []
            for prompt in pdf["prompt"]:
                try:
                    texts.append(model(prompt, max_tokens))
                    statuses.append("ok")
                except RateLimited:
                    time.sleep(pause_seconds)
                    texts.append(None)
                    statuses.append("rate_limited")
            yield pd.DataFrame(
                {
                    "partition": pdf["partition"].astype("int64"),
                    "offset": pdf["offset"].astype("int64"),
                    "user_id": pdf["user_id"],
                    "position": pdf["position"].astype("int64"),
                    "prompt": pdf["prompt"],
                    "text": texts,
                    "status": statuses,
                }
            )

    cols = prompts.select("partition", "offset", "user_id", "position", "prompt")
    return cols.mapInPandas(call, GENERATED)


def clean_responses(recommendations: DataFrame) -> DataFrame:
    """Recommendation text with surrounding Unicode white space removed."""
    return recommendations.select(
        "partition", "offset", F.col("recommendations").alias("raw"), strip_space(F.col("recommendations")).alias("cleaned")
    )


def recommendation_records(replies: DataFrame, now: datetime) -> DataFrame:
    """Published records of ok replies: account, play position (its offset), cleaned
    text and a naive UTC time stamp. Rate-limited replies are not published."""
    return replies.where(F.col("status") == "ok").select(
        "user_id",
        F.col("offset").alias("seq"),
        strip_space(F.col("text")).alias("recommendations"),
        naive_utc_iso(F.lit(now).cast("timestamp")).alias("timestamp"),
    )


def colisten_counts(plays: DataFrame, n: int = WINDOW) -> DataFrame:
    """(a, b, c): plays of b with a play of a among the listener's n - 1 plays before, over all listeners."""
    windows = trailing_values(numbered_plays(plays), ["user_id"], "position", F.col("track_id"), n, "recent")
    pairs = windows.select(
        F.col("track_id").alias("b"),
        F.explode(F.slice("recent", 1, F.greatest(F.size("recent") - 1, F.lit(0)))).alias("a"),
    )
    return pairs.where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("c"))


def _level(count: Column) -> Column:
    """Whole part of the binary logarithm."""
    return F.length(F.bin(count)) - 1


def promising_tracks(recent: DataFrame, pairs: DataFrame, n: int, k: int) -> DataFrame:
    """(user_id, b): every track that can be among a listener's k best, and few others.

    The strongest n + k followers of each recent track give every listener k candidates whose
    score is at least some bound. A track that reaches this bound follows one of the m recent
    tracks at least bound / m times, so of a popular track's many followers only the strong
    ones are joined. They are looked up by powers of two, as an equi-join.
    """
    strongest = Window.partitionBy("a").orderBy(F.col("c").desc(), "b")
    heads = pairs.withColumn("_r", F.row_number().over(strongest)).where(F.col("_r") <= n + k)
    outside = ~F.array_contains(F.col("_recent"), F.col("b"))
    tracks = recent.select("user_id", "_recent", F.explode("_recent").alias("a"))
    sums = tracks.join(heads, "a").where(outside).groupBy("user_id", "b").agg(F.sum("c").alias("_sum"))
    best = Window.partitionBy("user_id").orderBy(F.col("_sum").desc())
    kth = sums.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
    bounds = kth.groupBy("user_id").agg(F.when(F.count("*") == k, F.min("_sum")).otherwise(F.lit(1)).alias("_bound"))
    tops = heads.where(F.col("_r") == 1).select("a", _level(F.col("c")).alias("_top"))
    least = _level(F.ceil(F.col("_bound") / F.size("_recent")))
    wanted = tracks.join(bounds, "user_id").join(tops, "a").where(least <= F.col("_top"))
    wanted = wanted.withColumns({"_size": F.size("_recent"), "_least": least, "_level": F.explode(F.sequence(least, F.col("_top")))})
    found = wanted.join(pairs.withColumn("_level", _level(F.col("c"))), ["a", "_level"]).where(outside)
    # Recent tracks without a strong link to b add less than 2 ** _least each.
    weak = (F.max("_size") - F.count("*")) * (F.pow(F.lit(2), F.max("_least")).cast("long") - 1)
    return found.groupBy("user_id", "b").agg((F.sum("c") + weak).alias("_most"), F.max("_bound").alias("_bound")).where("_most >= _bound").select("user_id", "b")


def recent_tracks(plays: DataFrame, n: int = WINDOW) -> DataFrame:
    """(user_id, _recent): the distinct tracks of each listener's last n plays, sorted.

    They come from a per-listener top-n by offset, which each map task already cuts to n rows
    per listener. As an array they can be excluded by a filter rather than a join.
    """
    newest = Window.partitionBy("user_id").orderBy(F.col("offset").desc(), F.col("partition").desc())
    last = plays.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= n)
    return last.groupBy("user_id").agg(F.array_sort(F.collect_set("track_id")).alias("_recent"))


def popular_recommendations(plays: DataFrame, n: int = WINDOW, k: int = 3) -> DataFrame:
    """(user_id, track_id): for each listener the k most played tracks that are not among the last n plays."""
    counts = plays.groupBy("track_id").agg(F.count("*").alias("plays")).orderBy(F.desc("plays"), "track_id")
    top = F.array(*(F.lit(r.track_id) for r in counts.limit(n + k).collect())).cast("array<string>")
    return recent_tracks(plays, n).select("user_id", F.explode(F.slice(F.array_except(top, "_recent"), 1, k)).alias("track_id"))


def recommender_backtest(records: DataFrame, split: datetime, n: int = WINDOW, k: int = 3) -> DataFrame:
    """How many recommended tracks listeners went on to play, for co-listen ranking and for popular tracks.

    Recommendations are made from records appended before ``split`` alone. Listeners count who have
    plays before and after it.
    """
    before = records.where(F.col("timestamp") < F.lit(split))
    past, later = (listener_plays(r).where("track_id is not null") for r in (before, records.where(F.col("timestamp") >= F.lit(split))))
    later = later.select("user_id", "track_id").distinct()
    listeners = past.select("user_id").distinct().join(later, "user_id", "left_semi")
    made = colisten_recommendations(before, n, k).select("user_id", "track_id", F.lit("colisten").alias("method"))
    made = made.unionByName(popular_recommendations(past, n, k).withColumn("method", F.lit("popular"))).join(listeners, "user_id", "left_semi")
    counts = made.join(later.withColumn("hit", F.lit(1)), ["user_id", "track_id"], "left").groupBy("method").agg(F.count("*").alias("recommended"), F.count("hit").alias("hits"))
    methods = listeners.agg(F.count("*").alias("listeners")).withColumn("method", F.explode(F.array(F.lit("colisten"), F.lit("popular"))))
    found = methods.join(counts, "method", "left").fillna(0, ["recommended", "hits"])
    rate = F.when(F.col("recommended") > 0, F.col("hits") / F.col("recommended"))
    return found.select("method", "listeners", "recommended", "hits", rate.alias("hit_rate"))


def colisten_recommendations(records: DataFrame, n: int = WINDOW, k: int = 3) -> DataFrame:
    """k tracks per listener ranked by co-listen counts with the listener's recent tracks.

    c(a, b) counts plays of b preceded within the previous n - 1 plays of the same
    listener by a play of a (a != b), over all listeners. A listener's recent set R is the
    distinct tracks of the last n plays; each track b outside R scores sum(c(a, b)) over a
    in R, and the reason is the a with the largest count. Only tracks that can be among the
    k best are scored (see `promising_tracks`).
    """
    plays = listener_plays(records).where(F.col("track_id").isNotNull())
    pairs = colisten_counts(plays, n)
    recent = recent_tracks(plays, n)
    likely = promising_tracks(recent, pairs, n, k).join(recent, "user_id").select("user_id", "b", F.posexplode("_recent").alias("_place", "a"))
    # The reason is the a with the largest count, the smallest a on ties. a's place
    # in the sorted R (below n) breaks ties, so count and place pack into one long
    # and the aggregation keeps fixed-width buffers: hash-based and combined
    # map-side, where a string argmax would sort every candidate row.
    packed = F.col("c") * F.lit(n) + (F.lit(n - 1) - F.col("_place"))
    scored = likely.join(pairs, ["a", "b"]).groupBy("user_id", "b").agg(F.sum("c").alias("score"), F.max(packed).alias("_best"))
    ranked = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("b"))
    top = scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    place = F.lit(n - 1) - F.pmod(F.col("_best"), F.lit(n))
    return top.join(recent, "user_id").select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("b").alias("track_id"),
        F.col("score").cast("long").alias("score"),
        F.element_at("_recent", (place + 1).cast("int")).alias("reason_track_id"),
    )
