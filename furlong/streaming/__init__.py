"""Structured Streaming jobs that incrementally update warehouse tables.

A correction may arrive years after its race, so no watermark can determine when a key is final.
These jobs therefore keep their state in day-partitioned tables instead of the state store, and each
micro-batch reads and rewrites only the affected days. Micro-batches are idempotent, so restarting a
job from its checkpoint neither loses nor duplicates data.
"""
