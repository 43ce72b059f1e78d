"""Structured Streaming jobs: the incremental forms of the batch jobs."""
