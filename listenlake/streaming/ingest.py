"""Streaming ingest: snapshot rows in, plays past each account's cursor out.

A micro-batch is replayed like any landed history (see ``operators.ingest``), starting from
what the earlier ones left: for each account its cursor, the number of plays so far, the last
finished poll and the rows of the poll in progress, at most ``limit``. A poll is finished when
a later one of its account arrives; only then are its plays final, since more of its rows may
come, and they are written to the play table once. ``read_ingested`` adds the plays of polls
still in progress from the state. To the message log each play goes as soon as it is seen, once.

The saved cursor table gives the cursor of accounts without a state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import NEW_YORK
from listenlake.operators.ingest import CONTENT, HEAD_LIMIT, INGEST_COLUMNS, enriched_plays, number_published, published_entries, resolve_times
from listenlake.operators.publish import play_messages
from listenlake.sources.log import publish
from listenlake.sources.tables import RAW_PLAYS
from listenlake.streaming.keyed import KeyedState

ENTRY = (
    "user_id string, poll_id long, polled_at timestamp, pos int, time string, videoAddedTime string, timestamp string, "
    "videoId string, title string, album struct<name:string,id:string>, artists array<struct<artistId:string,name:string>>"
)
ENTRY_COLUMNS = ["user_id", "poll_id", "polled_at", "pos", "time", "videoAddedTime", "timestamp", *CONTENT]
STATE = f"user_id string, cursor timestamp, numbered long, done struct<polled_at:timestamp, poll_id:long>, open array<struct<{ENTRY}>>"

def poll() -> Column:
    """Polls in the order in which they are applied."""
    return F.struct("polled_at", "poll_id")


def account_states(spark: SparkSession, checkpoint_dir: str) -> KeyedState:
    return KeyedState(spark, f"{checkpoint_dir}/accounts", "user_id", STATE)


def replay_batch(rows: DataFrame, state: DataFrame, cursors: DataFrame, limit: int = HEAD_LIMIT) -> DataFrame:
    """Published plays of new rows and polls in progress, numbered on; ``open`` marks each account's last poll.

    ``cursors`` are the saved ones, for accounts without a state.
    """
    known = state.select("user_id", F.col("cursor").alias("last_ts"))
    start = known.unionByName(cursors.select("user_id", "last_ts").join(known, "user_id", "left_anti"))
    published = number_published(published_entries(rows, start, limit, *CONTENT))
    last = rows.groupBy("user_id").agg(F.max(poll()).alias("_last"))
    counted = state.select("user_id", F.col("numbered").alias("_before"))
    marked = published.join(last, "user_id").join(counted, "user_id", "left")
    return marked.withColumns({"open": poll() == F.col("_last"), "seq": F.col("seq") + F.coalesce("_before", F.lit(0))}).drop("_last", "_before")


def unfinished_rows(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Snapshot rows that still count: new ones and those of polls in progress, without rows of finished polls.

    Rows that landed twice are still there twice.
    """
    kept = state.select(F.inline("open"))
    done = state.select("user_id", "done")
    return batch.select(*ENTRY_COLUMNS).unionByName(kept).join(done, "user_id", "left").where(F.col("done").isNull() | (poll() > F.col("done"))).drop("done")


def next_accounts(rows: DataFrame, published: DataFrame, state: DataFrame, cursors: DataFrame) -> DataFrame:
    """The state of every account after a batch."""
    ranked = rows.join(rows.groupBy("user_id").agg(F.max(poll()).alias("_last")), "user_id")
    in_progress = poll() == F.col("_last")
    polls = ranked.groupBy("user_id").agg(
        F.max(F.when(~in_progress, poll())).alias("_done"), F.collect_set(F.when(in_progress, F.struct(*ENTRY_COLUMNS))).alias("_open")
    )
    final = published.where(~F.col("open")).groupBy("user_id").agg(F.max("ts").alias("_ts"), F.max("seq").alias("_seq"))
    saved = cursors.select("user_id", F.col("last_ts").alias("_saved"))
    joined = state.withColumn("_known", F.lit(True)).join(polls, "user_id", "full").join(final, "user_id", "left").join(saved, "user_id", "left")
    before = F.when(F.col("_known"), F.col("cursor")).otherwise(F.col("_saved"))
    return joined.select(
        "user_id",
        F.greatest(before, "_ts").alias("cursor"),
        F.coalesce("_seq", "numbered", F.lit(0)).alias("numbered"),
        F.coalesce("_done", "done").alias("done"),
        F.coalesce("_open", "open").alias("open"),
    )


def start_ingest(
    snapshots: DataFrame,
    cursors: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    partitions: int = 12,
    limit: int = HEAD_LIMIT,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the streaming ingest.

    Each micro-batch writes the plays of finished polls to ``<out_dir>/plays/batch=<id>`` and the
    plays it sees for the first time to the raw plays topic ``<out_dir>/topic``. Both, and the
    state in ``<checkpoint_dir>/accounts``, are overwritten when a batch is replayed after a
    failure, so a restart repeats nothing.
    """
    spark = snapshots.sparkSession
    states = account_states(spark, checkpoint_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state = states.before(batch_id, batch).persist()
        rows = unfinished_rows(batch, state)
        plays = enriched_plays(replay_batch(rows, state, cursors, limit), catalog, NEW_YORK, "open").persist()
        plays.where(~F.col("open")).select(*INGEST_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/plays/batch={batch_id}")
        sent = state.select(F.inline("open")).select("user_id", "poll_id", "pos")
        fresh = plays.join(sent, ["user_id", "poll_id", "pos"], "left_anti")
        publish(play_messages(fresh), f"{out_dir}/topic", RAW_PLAYS, batch_id, partitions)
        states.save(batch_id, next_accounts(rows, plays, state, cursors))
        for held in (plays, state, batch):
            held.unpersist()

    head = snapshots.where(F.col("pos") < limit).select(*ENTRY_COLUMNS)
    writer = head.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def start_quarantine(snapshots: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append history rows whose chosen time text does not parse to a quarantine folder."""
    rejects = resolve_times(snapshots).where(F.col("rejected")).select("poll_id", "pos", "user_id", "field", "raw_time")
    writer = (
        rejects.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str, checkpoint_dir: str, catalog: DataFrame) -> DataFrame:
    """All plays so far: those of finished polls as written, and those of polls in progress as they stand."""
    written = spark.read.parquet(f"{out_dir}/plays").select(*INGEST_COLUMNS)
    state = account_states(spark, checkpoint_dir).latest()
    nobody = spark.createDataFrame([], "user_id string, last_ts timestamp")
    current = enriched_plays(replay_batch(state.select(F.inline("open")), state, nobody), catalog)
    return written.unionByName(current.select(*INGEST_COLUMNS))
