"""Structured Streaming jobs: live feed responses to parquet, and incremental ingest of export files."""
