"""Log assembly jobs: traces, headers, variants, daily and windowed logs,
day runs, idle runs and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.functions.parsing import utc_day
from tracewright.operators import export, sequence, traces as trace_ops, windows
from tracewright.plans import inputs
from tracewright.session import run_dir, stored
from tracewright.sinks.files import write_joined_files
from tracewright.sources.topics import as_text, dedupe_records, read_table

IDLE_GAP_MICROS = 10_000_000
LOCAL_ZONE = "Europe/Warsaw"


def traces(spark: SparkSession, folder: str) -> DataFrame:
    """One trace per (log, case) in arrival order, with its payload time range."""
    return trace_ops.assemble_traces(inputs.log_events(spark, folder), ["log_id", "case_id"], ["seq"],
                                     with_times=True).select(
        "log_id", "case_id", "n_events", "activities", "first_ts", "last_ts")


def traces_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """One trace per (log, case) ordered by payload time, ties by arrival."""
    return trace_ops.assemble_traces(inputs.log_events(spark, folder), ["log_id", "case_id"], ["ts", "seq"]).select(
        "log_id", "case_id", "n_events", "activities")


def log_headers(spark: SparkSession, folder: str) -> DataFrame:
    """XES log header per log with trace and event counts."""
    return trace_ops.log_headers(inputs.log_events(spark, folder))


def xes_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Each case as an XES trace, and each log as a complete XES file below ``out_path``."""
    out = out_path or run_dir(spark, "xes_export")
    events = inputs.log_events(spark, folder)
    traces = stored(export.xes_traces(trace_ops.xes_events(events)), f"{out}/traces")
    heads = export.xes_heads(trace_ops.log_headers(events))
    write_joined_files(traces.select(F.col("log_id").alias("key"), F.col("trace_xml").alias("line")),
                       heads.select(F.col("log_id").alias("key"), "head", F.lit(export.XES_TAIL).alias("tail")), out, "xes")
    return traces


def trace_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct activity sequences per log with counts and frequency rank."""
    t = trace_ops.assemble_traces(inputs.log_events(spark, folder), ["log_id", "case_id"], ["seq"])
    return trace_ops.trace_variants(t)


def window_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values per log key and hopping window of broker time, in offset order."""
    recs = dedupe_records(read_table(spark, folder, inputs.LOG_RECORDS)).where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    recs = recs.select(as_text("key").alias("log_key"), as_text("value").alias("value"), "offset", "timestamp")
    w = windows.in_windows(recs, "timestamp", windows.HOP_SIZE, windows.HOP_SLIDE)
    g = w.groupBy("log_key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.transform(F.array_sort(F.collect_list(F.struct("offset", "value"))), lambda x: x["value"]).alias("entries"))
    return g.select(windows.window_key(F.col("log_key"), F.col("window_start"), F.col("window_end")).alias("window_key"),
                    "log_key", "window_start", "window_end", "n_entries", "entries")


def daily_events(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Case-keyed events tagged with the calendar day of their payload time."""
    return windows.by_day(inputs.case_events(spark, folder), tz)


def daily_logs(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """One trace per (day, case): the case-keyed events cut by UTC day."""
    return trace_ops.assemble_traces(daily_events(spark, folder, tz), ["log_id", "case_id"], ["seq"]).select(
        "log_id", "case_id", "n_events", "activities")


def daily_logs_local_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Daily logs cut at local midnight of a named zone."""
    return daily_logs(spark, folder, LOCAL_ZONE)


def tagged_runs(events: DataFrame, idle: bool) -> DataFrame:
    """Case-keyed events tagged with ``log_day`` and ``run_no`` per partition.

    A run starts at a partition's first row and wherever the payload day
    differs from the previous row's; with ``idle`` also wherever the broker
    time jumps more than ten seconds ahead.
    """
    ev = events.withColumn("log_day", utc_day(F.col("ts")))
    cols = ["log_day", "record_ts"] if idle else ["log_day"]
    prev = sequence.with_previous(ev, ["partition"], "seq", cols)
    start = F.col("prev_log_day").isNull() | (F.col("log_day") != F.col("prev_log_day"))
    if idle:
        gap = F.unix_micros("record_ts") - F.unix_micros("prev_record_ts")
        start = start | (gap > F.lit(IDLE_GAP_MICROS))
    return sequence.running_count(prev, ["partition"], "seq", start, "run_no").drop("_b")


def _run_rows(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("partition", "run_no").agg(
        F.first("log_day").alias("log_day"), F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("case_id").alias("n_cases"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def day_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of the same payload day in each partition's arrival order."""
    return _run_rows(tagged_runs(inputs.case_events(spark, folder), idle=False))


def idle_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Day runs split further at broker-time silences over ten seconds."""
    return _run_rows(tagged_runs(inputs.case_events(spark, folder, keep_record_time=True), idle=True))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Case-keyed records arriving after a later payload day was seen in their partition."""
    ev = inputs.case_events(spark, folder).withColumn("log_day", utc_day(F.col("ts")))
    seen = sequence.running_max_before(ev, ["partition"], "seq", "log_day", "seen_day")
    late = seen.where(F.col("seen_day").isNotNull() & (F.col("log_day") < F.col("seen_day")))
    return late.select("partition", "seq", "case_id", "activity", "log_day", "seen_day",
                       F.datediff(F.to_date("seen_day"), F.to_date("log_day")).alias("days_behind"))


def split_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose events fall on two or more UTC days."""
    ev = daily_events(spark, folder)
    g = ev.groupBy("case_id").agg(F.countDistinct("log_id").alias("n_days"), F.min("log_id").alias("first_day"),
                                  F.max("log_id").alias("last_day"), F.count(F.lit(1)).alias("n_events"))
    return g.where(F.col("n_days") >= 2)


#: What the events of windows are dealt out by: each trace of a window lies in one task.
WINDOW_TRACE = ("log_key", "case_id", "block")


def windowed_events(spark: SparkSession, folder: str, hopping: bool) -> DataFrame:
    """Valid log-keyed events in broker-time windows (hopping 10 s / 3 s or tumbling 10 s), dealt out by ``WINDOW_TRACE``."""
    ev = inputs.log_events(spark, folder, keep_record_time=True).withColumnRenamed("log_id", "log_key")
    lengths = (windows.HOP_SECONDS, windows.HOP_SLIDE_SECONDS) if hopping else (windows.TUMBLE_SECONDS,)
    return windows.traces_in_windows(ev, "record_ts", ["log_key", "case_id"], *lengths)


def _window_traces(spark: SparkSession, folder: str, hopping: bool) -> DataFrame:
    """Traces per log key, window and case."""
    traces = trace_ops.assemble_traces(windowed_events(spark, folder, hopping), [*WINDOW_TRACE, "window_start", "window_end"], ["seq"])
    return traces.select(windows.window_key(*(F.col(c) for c in ("log_key", "window_start", "window_end"))).alias("window_key"),
                         "log_key", "window_start", "window_end", "case_id", "n_events", "activities")


def hopping_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Traces per log key, hopping window and case."""
    return _window_traces(spark, folder, hopping=True)


def tumbling_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Traces per log key, tumbling window and case."""
    return _window_traces(spark, folder, hopping=False).drop("window_key")


def approx_window_cases(spark: SparkSession, folder: str, precision: int = 12) -> DataFrame:
    """Events and an estimate of distinct cases per log key and hopping window.

    HyperLogLog sketches merge map-side.  They start with a few bytes and hold
    at most 2^precision of them, however many cases a window has; at 12 the
    standard error is 1.6 %.
    """
    ev = inputs.log_events(spark, folder, keep_record_time=True).withColumnRenamed("log_id", "log_key")
    w = windows.in_windows(ev, "record_ts", windows.HOP_SIZE, windows.HOP_SLIDE)
    return w.groupBy("log_key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("case_id", precision)), F.lit(1)).cast("bigint").alias("approx_cases"))
