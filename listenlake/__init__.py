"""Listening-analytics jobs on Spark.

The package turns the raw inputs of a music-listening service (landed play-history
snapshots, a track catalog, message-log records) and of a support bot's reporting
(issues, workflow runs, artifacts, telemetry, rubric grades) into tables and streams:
enriched play messages, a Parquet play archive, recent-play views, recommendation
prompts and records, a weekly bot report and rubric scores.

Everything is expressed with DataFrame operations so that Catalyst plans it and the
work partitions by account, repository or message.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
