"""Structured Streaming jobs that update the data lake as files arrive.

Corrections and duplicates must be handled however late they arrive, so no watermark could ever
evict state. The queries are therefore stateless and persist what they need in partitioned tables.
Every micro-batch is idempotent, which gives exactly-once semantics across restarts.
"""
