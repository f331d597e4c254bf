"""Structured Streaming forms of the jobs: keyed state, keyed-table sinks and restart from checkpoint."""
