"""Structured Streaming jobs that upsert micro-batches into keyed tables."""
