"""Structured Streaming jobs that read files from landing folders.

Jobs do not use watermarks because late data must never be dropped. Each job persists its result
after every micro-batch and can restart from its checkpoint; reprocessing a batch is idempotent.

Each job is a class backed by one folder. ``start(stream)`` returns the running query, and
``read()`` returns the result as of the last completed batch.
"""
