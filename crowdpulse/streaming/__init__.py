"""Structured Streaming jobs: the live count, intake, delivery and signing.

Every job reads a stream (Kafka or a landing folder), keeps its progress and
state in a checkpoint at a path the caller names, and publishes each
micro-batch through ``foreachBatch`` with a per-batch overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""
