"""Structured Streaming jobs and their replay-safe foreachBatch sinks."""
