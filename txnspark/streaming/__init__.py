"""Continuous jobs built on Structured Streaming.

Each job reads its input table folder as a file stream, handles every
micro-batch in ``foreachBatch`` with the same incremental steps as the batch
upserts, and keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point.  Replaying a micro-batch rewrites only the
partitions tagged with that batch, which makes the outputs exactly-once.
"""
