"""Structured Streaming jobs over landing folders.

Sinks are written from ``foreachBatch`` with writes that are idempotent per
micro-batch (dynamic partition overwrite keyed by the batch id, or keyed
merges), so the replay of an uncommitted batch after a restart never adds
rows twice. Progress lives in checkpoint folders below the storage root.
"""
