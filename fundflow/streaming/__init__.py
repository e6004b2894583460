"""Structured Streaming versions of the ledger jobs.

Every stream keeps its progress in a checkpoint folder on shared storage, so
a restart resumes after the last committed micro-batch.  Sinks are written
per micro-batch id with partition overwrite: a batch replayed after a
failure rewrites its own partition and changes nothing else, which makes
every sink exactly-once.  Lateness is an explicit rule on ``loaded_at``
versus the report day, so results do not depend on how rows are batched.
"""
