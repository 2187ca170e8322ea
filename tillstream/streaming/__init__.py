"""Structured Streaming jobs: file ingestion, the load, rollup maintenance and the hourly funnel."""
