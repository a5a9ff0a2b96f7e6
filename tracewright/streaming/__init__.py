"""Structured Streaming jobs: relay, event store, windowed and daily discovery,
day runs, idle flush, trace upsert and incremental net tables.

All read a Kafka-shaped stream (the Kafka source, or Parquet files with
the same schema), keep their state in checkpoints below the shared folder
and write each micro-batch's output idempotently, so a stop and restart
from the checkpoint never loses or repeats a row.
"""
