"""Structured Streaming jobs. Each starts a query that checkpoints under ``progress`` and resumes from there.

Without an ``interval``, a job processes the available data and stops; with one, it runs until stopped.
Every write uses its micro-batch's label as an idempotency key, so a replayed batch is not written twice.
"""
