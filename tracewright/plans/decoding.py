"""Decoding jobs: events and rejects of both topics, re-encoding between the
wire formats, replay lines and variant files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.functions.parsing import utc_day
from tracewright.operators import replay
from tracewright.operators.traces import xes_events as to_xes
from tracewright.plans import inputs
from tracewright.session import run_dir, stored
from tracewright.sources import lines as line_source
from tracewright.sources import records
from tracewright.sources.topics import dedupe_records, read_table

DEFAULT_SEED = 42


def _decoded(spark: SparkSession, folder: str, table: str, wire_format: str, out_path: str | None) -> DataFrame:
    """Events and rejects of a topic, written in one pass to ``table=events`` and ``table=rejects``; returns the events."""
    out = out_path or run_dir(spark, f"decode_{table}")
    parsed = records.split_records(dedupe_records(read_table(spark, folder, table)), wire_format)
    bad = F.col("reason").isNotNull()
    parsed.select(
        F.when(bad, "rejects").otherwise("events").alias("table"), "topic", "partition", F.col("offset").alias("seq"), "reason",
        F.col("_key").alias("log_id" if wire_format == records.LOG_KEYED else "case_id"),
        *([F.col("_case").alias("case_id")] if wire_format == records.LOG_KEYED else []),
        F.when(~bad, F.col("activity")).alias("activity"), F.when(~bad, F.col("ts")).alias("ts"),
        F.when(bad, F.col("_value")).alias("value")).write.partitionBy("table").parquet(out)
    return spark.read.parquet(out).where("table = 'events'")


def decode_log_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One event per valid log-keyed record, keyed by (partition, seq).

    Events and rejects are written below ``out_path``, by default a fresh folder
    below the shared one, as in every job with this argument.
    """
    return _decoded(spark, folder, inputs.LOG_RECORDS, records.LOG_KEYED, out_path).select(*records.EVENT_COLUMNS)


def decode_case_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One event per valid case-keyed record; payload time replaces broker time.  Writes as ``decode_log_records`` does."""
    return _decoded(spark, folder, inputs.CASE_RECORDS, records.CASE_KEYED, out_path).select(*records.CASE_EVENT_COLUMNS)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of both event topics that decoding refuses, with its reason."""
    logs = records.rejected(read_table(spark, folder, inputs.LOG_RECORDS), records.LOG_KEYED)
    cases = records.rejected(read_table(spark, folder, inputs.CASE_RECORDS), records.CASE_KEYED)
    return logs.unionByName(cases).select(*records.REJECT_COLUMNS)


def xes_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded log-keyed events under the standard XES attribute names."""
    return to_xes(inputs.log_events(spark, folder))


def _sent(encoded: DataFrame, out_path: str | None) -> DataFrame:
    """Re-encoded records, written as a topic and read back."""
    return stored(encoded, f"{out_path or run_dir(encoded.sparkSession, 'records')}/records")


def log_to_case_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Log-keyed events re-encoded and written as case-keyed records."""
    return _sent(records.encode_case_keyed(inputs.log_events(spark, folder)), out_path)


def case_to_log_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Case-keyed events re-encoded and written as log-keyed records, one log per UTC day."""
    ev = inputs.case_events(spark, folder).withColumn("log_id", utc_day(F.col("ts")))
    return _sent(records.encode_log_keyed(ev), out_path)


def keyed_line_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Replay lines as keyed records, in send order (file_name, line_no); lines without a key go to ``rejects``."""
    rejected_lines(spark, folder).write.parquet(f"{out_path or run_dir(spark, 'keyed_line_records')}/rejects")
    return inputs.keyed_line_records(spark, folder)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Replay lines refused for want of a key separator."""
    return line_source.rejected_lines(read_table(spark, folder, inputs.KEYED_LINES))


def variant_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per variant line: label, case count and activities."""
    return inputs.variants(spark, folder)


def _expanded(spark: SparkSession, folder: str) -> DataFrame:
    index = replay.file_index(read_table(spark, folder, inputs.VARIANT_LINES))
    return replay.expand(inputs.variants(spark, folder), index)


def variant_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Variant lines expanded into cases, one row per activity."""
    return _expanded(spark, folder).select("log_key", "line_no", "case_id", "pos", "activity")


def variant_timeline(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expanded events with reproducible whole-second times on their log's day."""
    return replay.timeline(_expanded(spark, folder), seed).select(
        "log_key", "line_no", "case_id", "pos", "activity", "ts")


def variant_interleave(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                       out_path: str | None = None) -> DataFrame:
    """Interleaved replay order per log and the keyed replay lines, also written as one text file per log."""
    lines = replay.interleave(replay.timeline(_expanded(spark, folder), seed))
    replay.write_replay_files(lines, out_path or run_dir(spark, "variant_interleave"))
    return lines.select("log_key", "seq", "line_no", "case_id", "pos", "activity", "line")
