"""Jobs that call a language model: answer prompts despite its rate limit, and the whole music flow."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.text import numbered_prompt, strip_space, track_label
from listenlake.operators.publish import play_messages, recommendation_messages
from listenlake.operators.recommend import WINDOW, generate, recommendation_records
from listenlake.operators.sequence import trailing_values
from listenlake.plans.jobs import ingest_job
from listenlake.session import use_utc
from listenlake.sources import sinks
from listenlake.sources.log import ENDS, publish, read_kafka, send
from listenlake.sources.tables import ENRICHED_PLAYS, RECOMMENDATIONS, newest_part, read_if_there

Model = Callable[[str, int], str]
PROMPT_KEY = ["partition", "offset"]


def answer_job(
    spark: SparkSession,
    prompts: DataFrame,
    model_factory: Callable[[int], Model],
    out_dir: str,
    now: datetime,
    attempts: int = 3,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """Ask the model for every prompt, and ask refused prompts again, ``attempts`` times in all.

    ``model_factory(attempt)`` builds the model for one task; attempts count from 1. All open prompts
    are asked once before any is asked again, so a refusal holds up no other prompt. Returns one row
    for each prompt with the calls made for it so far.

    ``<out_dir>/calls/batch=<n>`` keeps every call, and its answers are batch n of the recommendations
    topic in ``<out_dir>/topic``. A finished task's calls stay even if the run stops: the next run
    publishes them, if need be, and asks only what is still open. Prompts that gave up are written to
    ``<out_dir>/gave_up/v=<n>`` and can be the prompts of a later run.
    """
    use_utc(spark)
    kept = f"{out_dir}/prompts/{uuid.uuid4().hex}"
    prompts.select(*PROMPT_KEY, "user_id", "position", "prompt").write.parquet(kept)
    prompts = spark.read.parquet(kept)
    _publish_answers(spark, out_dir, now)
    for attempt in range(1, attempts + 1):
        waiting = _unanswered(spark, prompts, out_dir)
        if waiting.isEmpty():
            break
        if attempt > 1:
            time.sleep(pause_seconds)
        last, calls = newest_part(spark, f"{out_dir}/calls", "batch")
        batch = 0 if calls is None else last + 1
        # This version of the commit makes a task's file final as soon as the task ends.
        writer = generate(waiting, partial(model_factory, attempt), 0.0).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        writer.mode("append").parquet(f"{out_dir}/calls/batch={batch}")
        _publish_answers(spark, out_dir, now)
    version, _ = newest_part(spark, f"{out_dir}/gave_up", "v")
    _unanswered(spark, prompts, out_dir).write.parquet(f"{out_dir}/gave_up/v={version + 1}")
    return _outcomes(spark, prompts, out_dir)


def _unanswered(spark: SparkSession, prompts: DataFrame, out_dir: str) -> DataFrame:
    calls = read_if_there(spark, f"{out_dir}/calls")
    return prompts if calls is None else prompts.join(calls.where("status = 'ok'").select(*PROMPT_KEY), PROMPT_KEY, "left_anti")


def _publish_answers(spark: SparkSession, out_dir: str, now: datetime) -> None:
    """Publish the answers of all batches of calls that the topic lacks; a batch cut short is written again."""
    last, calls = newest_part(spark, f"{out_dir}/calls", "batch")
    if calls is None:
        return
    done, ends = newest_part(spark, f"{out_dir}/topic/{ENDS}", "batch")
    for batch in range(0 if ends is None else done + 1, last + 1):
        records = recommendation_records(spark.read.parquet(f"{out_dir}/calls/batch={batch}"), now)
        publish(recommendation_messages(records), f"{out_dir}/topic", RECOMMENDATIONS, batch)


def _outcomes(spark: SparkSession, prompts: DataFrame, out_dir: str) -> DataFrame:
    calls = read_if_there(spark, f"{out_dir}/calls")
    if calls is None:  # there was no prompt
        calls = spark.createDataFrame([], "partition long, offset long, text string, status string")
    made = calls.groupBy(*PROMPT_KEY).agg(
        F.count("*").cast("int").alias("calls"),
        F.count_if(F.col("status") == "ok").alias("_answers"),
        F.max(F.when(F.col("status") == "ok", F.col("text"))).alias("_text"),
    )
    return prompts.join(made, PROMPT_KEY, "left").select(
        *PROMPT_KEY,
        "user_id",
        "position",
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.when(F.col("_answers") > 0, F.lit("ok")).otherwise(F.lit("gave_up")).alias("status"),
        strip_space(F.col("_text")).alias("recommendations"),
    )


def music_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    model_factory: Callable[[], Model],
    now: datetime,
    n: int = WINDOW,
    servers: str | None = None,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """From landed history to published recommendations; returns one row for each reply.

    Ingests the new plays (see `ingest_job`), publishes them to the enriched topic too, appends them to
    the archive in ``<out_dir>/archive``, and asks the model about an account's last ``n`` plays from
    its n-th play of this run on. Topics are on the Kafka brokers in ``servers`` or, without any, below
    ``<out_dir>/topic``. Cursors are saved last, so a run that stops is done again as a whole; a rerun
    on the same snapshots publishes nothing. Calls that the model refused stay in ``<out_dir>/replies``.
    """
    use_utc(spark)
    run = uuid.uuid4().hex
    replies_dir = f"{out_dir}/replies/{run}"

    def archive_and_recommend(plays: DataFrame) -> None:
        send(play_messages(plays), f"{out_dir}/topic", ENRICHED_PLAYS, servers)
        enriched = read_kafka(spark, servers, ENRICHED_PLAYS) if servers else spark.read.parquet(f"{out_dir}/topic/{ENRICHED_PLAYS}")
        sinks.archive_append(spark, enriched, f"{out_dir}/archive")
        label = track_label(F.col("title"), F.col("artist_name"))
        windows = trailing_values(plays, ["user_id"], "seq", label, n, "history").where(F.col("seq") >= n)
        place = F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.col("seq").alias("position")
        prompts = windows.select("user_id", *place, numbered_prompt(F.col("history")).alias("prompt"))
        generate(prompts, model_factory, pause_seconds).write.parquet(replies_dir)
        records = recommendation_records(spark.read.parquet(replies_dir), now)
        send(recommendation_messages(records), f"{out_dir}/topic", RECOMMENDATIONS, servers)

    plays = ingest_job(spark, data_dir, out_dir, servers=servers, before_saving=archive_and_recommend)
    records = recommendation_records(spark.read.parquet(replies_dir), now)
    return records.join(plays.select("user_id", "seq", "track_id"), ["user_id", "seq"]).select("user_id", "seq", "track_id", "recommendations")
