"""Incremental maintenance of the layered tables: Structured Streaming jobs and delivery upserts."""
