"""Structured Streaming jobs: continuous ingest, running totals, tokenization and topic consumers.

Every job takes a checkpoint folder, so a stopped job resumes where it left
off.  Sinks are either exactly-once (file sinks) or written per micro-batch
into a ``batch_id`` partition with a dynamic overwrite, so a replayed batch
replaces its own output instead of adding to it.
"""
