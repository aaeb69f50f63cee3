"""Streaming and incremental forms of the counting jobs."""
