"""Loading the input tables and turning them into event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.operators.eventlog import BUCKET_SPAN, EventLog
from tracewright.sources import lines as line_source
from tracewright.sources import records
from tracewright.sources.topics import read_table
from tracewright.sources.variants import scan_variants

LOG_RECORDS, CASE_RECORDS = "log_records", "case_records"
LOG_FEEDS = ("log_feed_1", "log_feed_2", "log_feed_3", "log_feed_4")
KEYED_LINES, VARIANT_LINES = "keyed_lines", "variant_lines"
ARTEFACT_RECORDS, SHARED_EVENTS = "artefact_records", "events"


def log_events(spark: SparkSession, folder: str, keep_record_time: bool = False) -> DataFrame:
    """Valid events of the log-keyed topic."""
    return records.decode_records(read_table(spark, folder, LOG_RECORDS), records.LOG_KEYED,
                                  keep_record_time=keep_record_time)


def case_events(spark: SparkSession, folder: str, keep_record_time: bool = False) -> DataFrame:
    """Valid events of the case-keyed topic."""
    return records.decode_records(read_table(spark, folder, CASE_RECORDS), records.CASE_KEYED,
                                  keep_record_time=keep_record_time)


def seq_log(events: DataFrame) -> EventLog:
    """An event log ordered by arrival (``seq``)."""
    return EventLog(events.select("log_id", "case_id", "activity", "seq"), ("seq",))


def keyed_line_records(spark: SparkSession, folder: str) -> DataFrame:
    return line_source.keyed_records(read_table(spark, folder, KEYED_LINES))


def replay_log(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) of the keyed records of replay lines: events carry file_name and line_no."""
    parts = F.split(F.col("value"), ",", 3)
    ms = records.strict_long(F.get(parts, 1))
    ts = records.epoch_ms_to_ts(ms)
    reason = (F.when(F.size(parts) < 3, F.lit("missing_field")).when(ts.isNull(), F.lit("bad_time")))
    tagged = recs.select("file_name", "line_no", F.col("key").alias("log_id"), "value",
                         F.get(parts, 0).alias("case_id"), ts.alias("ts"), F.get(parts, 2).alias("activity"),
                         reason.alias("reason"))
    events = tagged.where(F.col("reason").isNull()).drop("reason", "value")
    rejects = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "log_id", "value", "reason")
    return events, rejects


def replay_event_log(events: DataFrame) -> EventLog:
    """Replay events ordered by (file_name, line_no), bucketed within each file."""
    return EventLog(events.select("log_id", "case_id", "activity", "file_name", "line_no"),
                    ("file_name", "line_no"),
                    F.struct(F.col("file_name"), F.floor(F.col("line_no") / F.lit(BUCKET_SPAN))))


def variants(spark: SparkSession, folder: str) -> DataFrame:
    return scan_variants(read_table(spark, folder, VARIANT_LINES))


def cohort_log(spark: SparkSession, folder: str) -> EventLog:
    """The shared ``events`` table as day-and-cohort logs.

    log_id = stored date of ``ts`` (no zone shift) + '/' + floor(user_id / 10);
    case = user_id; activity = event_type; trace order = (event_id, ts,
    event_type).  Identical rows are collapsed with a multiplicity.
    """
    ev = read_table(spark, folder, SHARED_EVENTS).where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    cohort = (F.col("user_id") - F.pmod(F.col("user_id"), F.lit(10))) / F.lit(10)
    ev = ev.select(
        F.concat(F.date_format("ts", "yyyy-MM-dd"), F.lit("/"), cohort.cast("bigint").cast("string")).alias("log_id"),
        F.col("user_id").cast("string").alias("case_id"), F.col("event_type").alias("activity"),
        F.col("event_id").alias("seq"), F.col("ts").alias("order_ts"))
    return EventLog(ev, ("seq", "order_ts", "activity")).collapse_copies()
