"""Structured Streaming jobs: incremental loads and running aggregates.

Every job reads a file source with a declared schema, keeps its progress
in a checkpoint folder, and writes either through an exactly-once file
sink or through ``foreachBatch`` into a per-batch attempt folder recorded
in a commit log, so a batch that is replayed after a failure replaces its
own output for readers instead of adding to it.
"""
