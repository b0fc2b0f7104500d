"""Structured Streaming jobs that keep stored tables up to date.

Each job takes a streaming DataFrame and returns a writer with its checkpoint set; the caller chooses the
trigger and starts the query. Spark replays interrupted micro-batches, so all batch writes are idempotent.
Combined with checkpointing, this provides exactly-once semantics.
"""
