"""Structured Streaming jobs: landing-file ingest and incremental silver upkeep."""
