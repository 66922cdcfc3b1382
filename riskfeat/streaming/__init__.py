"""Incremental versions of the roll-ups on Structured Streaming."""
