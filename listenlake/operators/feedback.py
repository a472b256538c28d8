"""What listeners did with their recommendations: likes, skips, and tracks they went on to play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.text import numbered_prompt
from listenlake.functions.times import parse_iso_instant
from listenlake.operators.recommend import WINDOW, listener_plays
from listenlake.operators.topic import decode_recommendations
from listenlake.operators.views import newest_first

LIKED = " (liked)"
HIT_DAYS = 7


def current_reactions(feedback: DataFrame) -> DataFrame:
    """(user_id, track_id, reaction): each listener's last word on a track, if it is a like or a skip."""
    last = F.max_by("reaction", F.struct("given_at", "feedback_id"))
    return feedback.where("track_id is not null").groupBy("user_id", "track_id").agg(last.alias("reaction")).where(F.col("reaction").isin("like", "skip"))


def feedback_prompts(records: DataFrame, feedback: DataFrame, n: int = WINDOW) -> DataFrame:
    """Each listener's next prompt: the last n plays without skipped tracks, liked ones marked.

    Listeners with fewer than n such plays get none.
    """
    plays = listener_plays(records).select("partition", "offset", "user_id", "track_id", "label")
    rated = plays.join(current_reactions(feedback), ["user_id", "track_id"], "left").where(~F.col("reaction").eqNullSafe("skip"))
    label = F.when(F.col("reaction") == "like", F.concat("label", F.lit(LIKED))).otherwise(F.col("label"))
    last = newest_first(rated, n).groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("rank")).alias("place"), label.alias("label")))).alias("plays"))
    return last.where(F.size("plays") == n).select("user_id", numbered_prompt(F.col("plays.label")).alias("prompt"))


def named_tracks(line: Column) -> Column:
    """Every way to read '<title> by <artist>...' or '<title> (<artist>)...' after a space of a line.

    An array of (title, rest, bracket): ``rest`` begins with the artist's name if this is the right way.
    """
    words = F.split(line, " ", -1)
    last = F.size(words) - 1
    marks = F.filter(F.sequence(F.lit(0), last), lambda i: (i >= 2) & (((F.get(words, i) == "by") & (i < last)) | F.get(words, i).startswith("(")))

    def titles(mark: Column) -> Column:
        bracket = F.get(words, mark) != "by"
        rest = F.array_join(F.slice(words, mark + 1, last + 1), " ")
        rest = F.when(bracket, F.substring(rest, F.lit(2), F.length(rest))).otherwise(F.substring(rest, F.lit(4), F.length(rest)))
        return F.transform(F.sequence(F.lit(1), mark - 1), lambda i: F.struct(F.array_join(F.slice(words, i + 1, mark - i), " ").alias("title"), rest.alias("rest"), bracket.alias("bracket")))

    return F.flatten(F.transform(marks, titles))


def recommended_lines(records: DataFrame) -> DataFrame:
    """(user_id, ts, line_id, line) of every numbered line of the distinct recommendations to a known listener."""
    recs = decode_recommendations(records).select("user_id", "recommendations", "timestamp").distinct()
    recs = recs.withColumn("ts", parse_iso_instant(F.col("timestamp"))).where("user_id is not null and ts is not null")
    lines = recs.select("user_id", "ts", F.sha2(F.to_json(F.struct("recommendations", "timestamp")), 256).alias("text_id"), F.posexplode(F.split("recommendations", "\n", -1)).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"^[0-9]+\.")).select("user_id", "ts", F.struct("text_id", "place").alias("line_id"), "line")


def recommendation_hit_rate(records: DataFrame, plays: DataFrame, days: int = HIT_DAYS) -> DataFrame:
    """How many recommended tracks each listener played within some days of the recommendation.

    ``plays`` are distinct messages with user_id, ts, title and artist_name. A line is free text, so
    every title that it may name is looked up among the listener's own tracks, and of the tracks
    found those are kept whose artist follows. Plays are reduced to the first and last one of each
    track and day, so a track on repeat costs no more than one played once.
    """
    lines = recommended_lines(records)
    named = lines.select("user_id", "ts", "line_id", F.inline(F.array_distinct(named_tracks(F.col("line"))))).where("title != ''")
    heard = plays.where("user_id is not null and ts is not null and title != '' and artist_name != ''")
    heard = heard.groupBy("user_id", "title", "artist_name", F.to_date("ts").alias("day")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    tracks = heard.select("user_id", "title", "artist_name").distinct()
    artist = F.when(F.col("bracket"), F.concat("artist_name", F.lit(")"))).otherwise(F.col("artist_name"))
    found = named.join(tracks, ["user_id", "title"]).where(F.col("rest").startswith(artist)).select("user_id", "title", "artist_name", "ts", "line_id").distinct()
    until = F.col("ts") + F.make_dt_interval(F.lit(days))
    found = found.withColumn("until", until).withColumn("day", F.explode(F.sequence(F.to_date("ts"), F.to_date("until"))))
    played = found.join(heard, ["user_id", "title", "artist_name", "day"]).where("last > ts and first <= until")
    hits = played.select("user_id", "line_id").distinct().groupBy("user_id").agg(F.count("*").alias("hits"))
    counts = lines.groupBy("user_id").agg(F.count("*").alias("recommended")).join(hits, "user_id", "left").fillna(0, ["hits"])
    return counts.withColumn("hit_rate", F.col("hits") / F.col("recommended"))
