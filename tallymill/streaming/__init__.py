"""Incremental jobs built on Structured Streaming.

Each ``update_*`` function processes the files added to a landing directory since its last run,
updates its tables and stops. Progress is tracked in a checkpoint directory. Writes are
idempotent, so retrying a batch after a failure does not create duplicates.
"""
