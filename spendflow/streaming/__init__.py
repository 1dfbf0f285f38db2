"""Structured Streaming jobs: incremental alert ingest and daily scoring over landed mail."""
