"""Structured Streaming jobs: incremental rollups and scoring."""
