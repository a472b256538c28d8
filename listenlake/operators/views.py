"""Recent-history and recommendation views kept by the listening dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.messages import bytes_text
from listenlake.operators.sequence import number_rows
from listenlake.operators.topic import decode_plays, decode_recommendations

PLACEHOLDER = "No recommendations yet."
OFFSET_BUCKET = 1 << 16


def nonempty_recommendations(records: DataFrame) -> DataFrame:
    """Recommendation records whose text is present and non-empty (white space kept)."""
    d = decode_recommendations(records)
    return d.where(F.col("recommendations").isNotNull() & (F.length("recommendations") > 0)).select(
        "partition", "offset", "user_id", "recommendations", "timestamp"
    )


def newest_first(df: DataFrame, n: int) -> DataFrame:
    """Add ``rank`` (1 = newest by offset) per user_id and keep rank <= n.

    ``row_number() <= n`` is planned as a window group limit, so each task keeps
    only n rows per user before the shuffle and a heavy listener costs no more
    than any other.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("offset").desc(), F.col("partition").desc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def raw_plays(records: DataFrame) -> DataFrame:
    return decode_plays(records).where(F.col("user_id").isNotNull())


def retain_last_plays(records: DataFrame, n: int = 100) -> DataFrame:
    return newest_first(raw_plays(records), n).select(
        "user_id", "rank", "partition", "offset", "track_id", "timestamp"
    )


def retain_last_recommendations(records: DataFrame, n: int = 10) -> DataFrame:
    return newest_first(nonempty_recommendations(records), n).select("user_id", "rank", "offset", "recommendations")


def recent_plays(records: DataFrame, k: int = 20) -> DataFrame:
    """Last k raw play messages per listener, newest first, whole."""
    return newest_first(raw_plays(records), k).select(
        "user_id", "rank", "offset", "track_id", "title", bytes_text(F.col("value")).alias("message")
    )


def latest_recommendation(plays: DataFrame, recommendations: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Newest non-empty recommendation per listener, or ``placeholder``.

    ``plays`` are raw play records and ``recommendations`` recommendation records;
    listeners are the user ids found in either.
    """
    recs = nonempty_recommendations(recommendations)
    listeners = (
        decode_plays(plays)
        .select("user_id")
        .unionByName(decode_recommendations(recommendations).select("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    newest = recs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max_by("recommendations", F.struct("offset", "partition")).alias("latest")
    )
    return listeners.join(newest, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("latest"), F.lit(placeholder)).alias("text"),
        F.col("latest").isNotNull().alias("has_recommendation"),
    )


def number_recommendations(recs: DataFrame) -> DataFrame:
    """``position``: 1-based number of each recommendation per user_id by offset."""
    return number_rows(
        recs,
        ["user_id"],
        [F.col("offset"), F.col("partition")],
        F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)),
        "position",
    )


def recommendation_feed(records: DataFrame, after: int = 0) -> DataFrame:
    """Numbered non-empty recommendations past a reader's position, oldest first."""
    numbered = number_recommendations(nonempty_recommendations(records))
    return numbered.where(F.col("position") > after).select(
        "user_id", "position", "offset", "recommendations", "timestamp"
    )
