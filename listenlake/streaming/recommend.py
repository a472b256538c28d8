"""Whole recommender as one stream: enriched plays -> windows -> prompts -> model -> records.

Model calls are side effects, so each micro-batch's replies are written to a folder
named by the batch id before anything is published from them; a replayed batch
overwrites its own folder instead of adding a second copy.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.text import numbered_prompt
from listenlake.operators.publish import recommendation_messages
from listenlake.operators.recommend import WINDOW, generate, recommendation_records
from listenlake.sources.log import publish
from listenlake.sources.tables import RECOMMENDATIONS
from listenlake.streaming.windows import play_labels, started, window_writer


def start_recommender(
    records: DataFrame,
    model_factory: Callable[[], Callable[[str, int], str]],
    out_dir: str,
    checkpoint_dir: str,
    now: datetime,
    n: int = WINDOW,
    available_now: bool = True,
    pause_seconds: float = 1.0,
) -> StreamingQuery:
    """Publish a recommendation record for every full window whose model call succeeds.

    Writes replies (ok and rate-limited) to ``<out_dir>/replies/batch=<id>``, the
    records to ``<out_dir>/records/batch=<id>`` and the same records as keyless
    recommendation messages to ``<out_dir>/topic/batch=<id>``.
    """

    def use(windows: DataFrame, batch_id: int) -> None:
        prompts = windows.select(
            "partition", "offset", "user_id", "position", numbered_prompt(F.col("history")).alias("prompt")
        )
        replies_dir = f"{out_dir}/replies/batch={batch_id}"
        generate(prompts, model_factory, pause_seconds).write.mode("overwrite").parquet(replies_dir)
        replies = windows.sparkSession.read.parquet(replies_dir)
        records_dir = f"{out_dir}/records/batch={batch_id}"
        recommendation_records(replies, now).write.mode("overwrite").parquet(records_dir)
        published = recommendation_messages(windows.sparkSession.read.parquet(records_dir))
        publish(published, f"{out_dir}/topic", RECOMMENDATIONS, batch_id)

    write = window_writer(records.sparkSession, f"{checkpoint_dir}/listeners", n, use)
    return started(play_labels(records), write, checkpoint_dir, available_now)
