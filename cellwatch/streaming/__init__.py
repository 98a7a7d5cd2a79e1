"""Structured Streaming jobs: ingest, live alerts, trailing monitor, live snapshot, prediction log."""
