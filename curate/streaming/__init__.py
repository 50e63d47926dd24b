"""Structured Streaming jobs: each runs a file-source stream into an idempotent sink.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into a sink that a replayed micro-batch leaves unchanged, so a
stop and restart neither loses nor repeats rows.
"""
