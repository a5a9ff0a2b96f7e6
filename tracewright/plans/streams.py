"""Finite runs of the streaming jobs over a folder's topic tables.

Each function streams the table (as a file source), runs the job with
``trigger(availableNow=True)`` until the input is drained, publishes what is
still open where the job publishes on close, and returns the final rows.  State and outputs live in a fresh folder below
the shared checkpoint folder; pass ``base`` to resume an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.plans import inputs
from tracewright.plans.discovery import NET_COLUMNS
from tracewright.session import run_dir
from tracewright.sources.topics import stream_table
from tracewright.streaming import day_runs, jobs
from tracewright.streaming.common import latest_per_key, run_available, run_until_idle
from tracewright.streaming.windows import WindowChanges, WindowNets, arrival_windows, payload_days

ONCE = {"availableNow": True}
# The idle release needs processing time to pass, so that stream runs on a timer.
EVERY_SECOND = {"processingTime": "1 second"}


def _source(spark, folder, table, max_files=None):
    return stream_table(spark, folder, table, max_files_per_trigger=max_files)


def _feeds(spark: SparkSession, folder: str, max_files: int | None) -> list[DataFrame]:
    """The deliveries of a topic that arrives in several tables, in their order.

    A query takes them one after the other from one checkpoint.
    """
    return [_source(spark, folder, name, max_files) for name in inputs.LOG_FEEDS]


def record_relay(spark: SparkSession, folder: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Relay every log-keyed record once, key and value unchanged."""
    base = base or run_dir(spark, "record_relay")
    run_available(jobs.relay_query(_source(spark, folder, inputs.LOG_RECORDS, max_files), f"{base}/out",
                                   f"{base}/checkpoint", ONCE))
    return spark.read.parquet(f"{base}/out").select("src_partition", "src_offset", "key", "value")


def event_store_upsert(spark: SparkSession, folder: str, base: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Ingest the log-keyed stream into a stored events table, each record once."""
    base = base or run_dir(spark, "event_store_upsert")
    run_available(jobs.event_store_query(_source(spark, folder, inputs.LOG_RECORDS, max_files), base,
                                         f"{base}/checkpoint", ONCE))
    return spark.read.parquet(f"{base}/events").select("log_id", "case_id", "activity", "ts", "seq", "partition")


def window_entry_counts_stream(spark: SparkSession, folder: str, base: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Final entry count per log key and hopping window, as last reported by the stream."""
    base = base or run_dir(spark, "window_entry_counts_stream")
    run_available(jobs.window_counts_query(_source(spark, folder, inputs.LOG_RECORDS, max_files), f"{base}/out",
                                           f"{base}/checkpoint", ONCE))
    rows = spark.read.parquet(f"{base}/out")
    return latest_per_key(rows, ["log_key", "window_start"]).select("log_key", "window_start", "window_end", "n_entries")


def _published_windows(spark: SparkSession, base: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(f"{base}/nets"), ["log_key", "window_start"])


def hopping_discovery_stream(spark: SparkSession, folder: str, base: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Final (last published) net per log key and hopping window."""
    base = base or run_dir(spark, "hopping_discovery_stream")
    job = WindowNets(arrival_windows(base, hopping=True), F.col("window_key"), refine=True)
    run_available(job.query(_source(spark, folder, inputs.LOG_RECORDS, max_files), f"{base}/checkpoint", ONCE))
    return _published_windows(spark, base).select("window_key", "log_key", "window_start", "window_end", *NET_COLUMNS, "pnml")


def tumbling_discovery_stream(spark: SparkSession, folder: str, base: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Final net per log key and tumbling window, each published once."""
    base = base or run_dir(spark, "tumbling_discovery_stream")
    job = WindowNets(arrival_windows(base), F.col("log_key"))
    run_available(job.query(_source(spark, folder, inputs.LOG_RECORDS, max_files), f"{base}/checkpoint", ONCE))
    job.end(spark)
    return _published_windows(spark, base).select("log_key", "window_start", "window_end", *NET_COLUMNS, "pnml")


def daily_discovery_stream(spark: SparkSession, folder: str, base: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Final net per UTC day of the case-keyed stream, each day published once, with a drawing."""
    base = base or run_dir(spark, "daily_discovery_stream")
    job = WindowNets(payload_days(base), F.date_format("window_start", "yyyy-MM-dd"), drawings=True)
    run_available(job.query(_source(spark, folder, inputs.CASE_RECORDS, max_files), f"{base}/checkpoint", ONCE))
    job.end(spark)
    return _published_windows(spark, base).select("key", *NET_COLUMNS, "pnml")


def window_net_changes_stream(spark: SparkSession, folder: str, base: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """How each tumbling window's net differs from its log key's window before, one row as each window closes."""
    base = base or run_dir(spark, "window_net_changes_stream")
    job = WindowChanges(arrival_windows(base))
    for feed in _feeds(spark, folder, max_files):
        run_available(job.query(feed, f"{base}/checkpoint", ONCE))
    job.end(spark)
    return latest_per_key(spark.read.parquet(f"{base}/changes"), ["log_key", "window_start"]).select(
        "log_key", "window_start", "window_end", "prev_window_start", "drifted", "added_places", "removed_places",
        "added_activities", "removed_activities")


def scheduled_discovery_runs(spark: SparkSession, folder: str, base: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """The nets published by successive runs of windowed discovery, one run per delivery of the topic."""
    base = base or run_dir(spark, "scheduled_discovery_runs")
    job = WindowNets(arrival_windows(base, delay=None), F.col("log_key"))
    for feed in _feeds(spark, folder, max_files):
        job.run(feed, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/nets").select(
        F.col("batch_id").alias("run_no"), "log_key", "window_start", "window_end", *NET_COLUMNS, "pnml")


def _run_rows(events: DataFrame) -> DataFrame:
    return events.groupBy("partition", "run_no").agg(
        F.first("log_day").alias("log_day"), F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("case_id").alias("n_cases"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def _mined_day_runs(spark: SparkSession, folder: str, base: str, max_files: int | None) -> None:
    run_available(day_runs.day_run_query(_source(spark, folder, inputs.CASE_RECORDS, max_files), base, f"{base}/checkpoint", ONCE))
    day_runs.end_day_runs(spark, base)


def day_runs_stream(spark: SparkSession, folder: str, base: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Day runs tagged as the case-keyed stream arrives; final rows per (partition, run_no)."""
    base = base or run_dir(spark, "day_runs_stream")
    _mined_day_runs(spark, folder, base, max_files)
    return _run_rows(spark.read.parquet(f"{base}/events"))


def day_run_discovery_stream(spark: SparkSession, folder: str, base: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """One net per day run of the case-keyed stream, published when the run closes or the input ends."""
    base = base or run_dir(spark, "day_run_discovery_stream")
    _mined_day_runs(spark, folder, base, max_files)
    return day_runs.run_nets(spark, base)


def idle_flush_stream(spark: SparkSession, folder: str, base: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Daily logs of the case-keyed stream, released at a day change or after ten idle seconds.

    Rows: one per released log (partition, run_no, log_day, n_events,
    n_cases, first_seq, last_seq); a log released by idleness and its
    continuation carry the same day under consecutive run numbers.
    """
    base = base or run_dir(spark, "idle_flush_stream")
    run_until_idle(day_runs.idle_release_query(_source(spark, folder, inputs.CASE_RECORDS, max_files), base,
                                               f"{base}/checkpoint", EVERY_SECOND), day_runs.IDLE_SECONDS + 2)
    return _run_rows(spark.read.parquet(f"{base}/events").where(F.col("kind") == "event"))


def trace_upsert(spark: SparkSession, folder: str, base: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """The traces table kept current by the log-keyed stream (one row per log and case)."""
    base = base or run_dir(spark, "trace_upsert")
    run_available(jobs.trace_upsert_query(_source(spark, folder, inputs.LOG_RECORDS, max_files), base,
                                          f"{base}/checkpoint", ONCE))
    return jobs.current_traces(spark, f"{base}/traces").select(
        "log_id", "case_id", "n_events", "activities", "first_ts", "last_ts")


def net_table_merge(spark: SparkSession, folder: str, base: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Net summaries kept current by re-mining only the logs each micro-batch changed."""
    base = base or run_dir(spark, "net_table_merge")
    run_available(jobs.trace_upsert_query(_source(spark, folder, inputs.LOG_RECORDS, max_files), base,
                                          f"{base}/checkpoint", ONCE, remine=f"{base}/nets"))
    return jobs.current_net_table(spark, f"{base}/nets", "summary").select("log_id", *jobs.SUMMARY_COLUMNS)


def net_table_merge_tables(spark: SparkSession, folder: str, base: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """The places, transitions and arcs that the incremental merge stores, as rows of one table."""
    base = base or run_dir(spark, "net_table_merge_tables")
    for feed in _feeds(spark, folder, max_files):
        run_available(jobs.trace_upsert_query(feed, base, f"{base}/checkpoint", ONCE, remine=f"{base}/nets"))
    return jobs.stored_net_rows(spark, f"{base}/nets")


def trace_variants_stream(spark: SparkSession, folder: str, base: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Variant counts per log, kept current as cases grow."""
    base = base or run_dir(spark, "trace_variants_stream")
    for feed in _feeds(spark, folder, max_files):
        run_available(jobs.trace_upsert_query(feed, base, f"{base}/checkpoint", ONCE, variants=True))
    return jobs.current_variants(spark, f"{base}/variants")


def late_drop_report(spark: SparkSession, folder: str, base: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """The events of a topic that a tumbling-window job leaves out because they arrive after their window has closed.

    Rows: the record id, its decoded fields, its time of arrival, the end of
    the window it missed, the watermark it fell behind and the micro-batch.
    """
    base = base or run_dir(spark, "late_drop_report")
    store = arrival_windows(base)
    for feed in _feeds(spark, folder, max_files):
        run_available(store.query(feed, f"{base}/checkpoint", ONCE))
    return spark.read.parquet(f"{base}/late").select(
        "topic", "partition", F.col("seq").alias("offset"), "log_key", "case_id", "activity", F.col("at").alias("timestamp"),
        F.col("last_end").alias("window_end"), "watermark", "batch_id")
