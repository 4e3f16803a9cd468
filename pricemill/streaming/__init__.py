"""Incremental versions of the jobs with Structured Streaming.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch into its own ``batch_id=N`` partition with dynamic partition
overwrite.  A batch replayed after a failure rewrites the same partition, so
a restart neither loses nor doubles a batch.  Keyed results are published as
an upsert log: readers take the newest batch of every key.
"""
