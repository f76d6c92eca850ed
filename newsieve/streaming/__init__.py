"""Incremental jobs built on Structured Streaming.

Given an `inbox`, a job processes the data that has arrived since its last run in `out_dir`, so it
can be scheduled as often as needed. Without one it runs a backfill: the table in `data_dir` is
replayed in several batches, and the stream is restarted from its checkpoint for each.

Late data is never dropped, so there are no watermarks; seen IDs are kept in the state store.
Each micro-batch is committed under its batch number, which makes retries idempotent.
"""
