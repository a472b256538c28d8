"""Session settings shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored timestamps are UTC instants without a zone marker; reading them, and
    reading ISO text without an offset, must not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "streaming jobs keep their checkpoints and sinks there"
        )
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def finish(query: StreamingQuery) -> None:
    """Wait until a stream has worked off its input; an error in it is raised here."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
