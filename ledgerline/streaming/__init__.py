"""Incremental (run-by-run) and Structured Streaming versions of the loading and summary jobs."""
