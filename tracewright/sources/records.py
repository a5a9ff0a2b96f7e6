"""Decoding the two wire formats of event records.

* log-keyed: key = log name, value = ``<case id>,<epoch ms>,<activity>``
* case-keyed: key = case id, value = ``<epoch ms>,<activity>``

Values are split at the first commas only, so activities keep commas.  A
record is refused with the first reason that applies: ``null_key``,
``null_value``, ``missing_field`` (too few commas) or ``bad_time`` (the time
is not exactly a signed 64-bit decimal).  Every record ends in exactly one
of the events table and the rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.functions.parsing import epoch_ms_to_ts, strict_long
from tracewright.sources.topics import as_text, dedupe_records

LOG_KEYED = "log"
CASE_KEYED = "case"

EVENT_COLUMNS = ["log_id", "case_id", "activity", "ts", "seq", "partition"]
CASE_EVENT_COLUMNS = ["case_id", "activity", "ts", "seq", "partition"]
REJECT_COLUMNS = ["topic", "partition", "offset", "reason", "key", "value"]


def split_records(records: DataFrame, wire_format: str) -> DataFrame:
    """Split every record and tag it with the first failing rule (``reason``, null for valid ones)."""
    fields = 3 if wire_format == LOG_KEYED else 2
    # One step after the other, so that none is computed again wherever its result is used.
    r = records.select("*", F.split(as_text("value"), ",", fields).alias("_parts"))
    r = r.select("*", strict_long(F.get("_parts", F.lit(fields - 2))).alias("_ms"))
    r = r.select("*", epoch_ms_to_ts(F.col("_ms")).alias("_ts"))
    reason = (F.when(F.col("key").isNull(), F.lit("null_key"))
              .when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.size("_parts") < fields, F.lit("missing_field"))
              .when(F.col("_ts").isNull(), F.lit("bad_time")))
    return r.select(
        "topic", "partition", "offset", "timestamp",
        as_text("key").alias("_key"), as_text("value").alias("_value"),
        (F.get("_parts", F.lit(0)) if wire_format == LOG_KEYED else F.lit(None).cast("string")).alias("_case"),
        F.col("_ts").alias("ts"), F.get("_parts", F.lit(fields - 1)).alias("activity"),
        reason.alias("reason"),
    )


def decode_records(records: DataFrame, wire_format: str = LOG_KEYED, dedupe: bool = True,
                   keep_record_time: bool = False) -> DataFrame:
    """Valid events of a record table in the given wire format.

    Log-keyed rows give ``log_id, case_id, activity, ts, seq, partition``;
    case-keyed rows give the same without ``log_id``.  ``seq`` is the
    offset, the arrival position within the partition.  With
    ``keep_record_time`` the broker timestamp is kept as ``record_ts``.
    """
    if dedupe:
        records = dedupe_records(records)
    p = split_records(records, wire_format).where(F.col("reason").isNull())
    cols = []
    if wire_format == LOG_KEYED:
        cols += [F.col("_key").alias("log_id"), F.col("_case").alias("case_id")]
    else:
        cols += [F.col("_key").alias("case_id")]
    cols += [F.col("activity"), F.col("ts"), F.col("offset").alias("seq"), F.col("partition")]
    if keep_record_time:
        cols.append(F.col("timestamp").alias("record_ts"))
    return p.select(*cols)


def rejected(records: DataFrame, wire_format: str = LOG_KEYED, dedupe: bool = True) -> DataFrame:
    """Records that decoding refuses, with the first reason that applies."""
    bad = reject_rows(split_records(records, wire_format))
    return bad.distinct() if dedupe else bad  # copies are equal in every column, so only rejects are shuffled


def reject_rows(parsed: DataFrame) -> DataFrame:
    """The rejects among split records: record id, reason, key and value."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", F.col("_key").alias("key"), F.col("_value").alias("value"))


def encode_case_keyed(events: DataFrame) -> DataFrame:
    """Events as case-keyed records: key = case id, value = ``<ms>,<activity>``."""
    return events.select(
        F.col("case_id").alias("key"),
        F.concat(F.unix_millis("ts").cast("string"), F.lit(","), F.col("activity")).alias("value"),
        "partition", "seq",
    )


def encode_log_keyed(events: DataFrame, log_col: str = "log_id") -> DataFrame:
    """Events as log-keyed records: key = log, value = ``<case>,<ms>,<activity>``."""
    return events.select(
        F.col(log_col).alias("key"),
        F.concat_ws(",", F.col("case_id"), F.unix_millis("ts").cast("string"), F.col("activity")).alias("value"),
        "partition", "seq",
    )
