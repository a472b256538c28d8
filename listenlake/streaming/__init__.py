"""Structured Streaming jobs: archive, enricher, ingest, count windows, feed, views, recommender."""
