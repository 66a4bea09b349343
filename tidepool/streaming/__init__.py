"""Structured Streaming jobs: incremental counts, filters and de-duplication.

Each job reads a table folder as a file stream, keeps its running state in
Spark's checkpointed state store, and writes to a sink that is idempotent
per micro-batch, so a stopped job restarts from its checkpoint without losing
or repeating rows.
"""
