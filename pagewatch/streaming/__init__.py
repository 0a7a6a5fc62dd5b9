"""Structured Streaming jobs: ingest into the keyed tables, feed relay and
continuous windowed reports."""
