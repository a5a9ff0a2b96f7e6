"""Records that arrive late, table folders, and the edges of number parsing; all rows are made up here."""

import datetime as dt

from pyspark.sql import functions as F

from tracewright.functions.parsing import epoch_ms_to_ts, strict_long
from tracewright.operators.replay import file_index
from tracewright.sources.topics import RECORD_SCHEMA

ONCE = {"availableNow": True}
NOON = dt.datetime(2026, 3, 5, 12)


def _record(offset, hours):
    value = f"case{offset},{1772700000000 + offset},step".encode()
    return bytearray(b"log"), bytearray(value), "logs-input", 0, offset, NOON + dt.timedelta(hours=hours), 0


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log_records.parquet")


def test_numbers_are_signs_and_digits_within_range(spark):
    texts = ["12", "-9223372036854775808", "12\n", " 12", "1.0", "9223372036854775808", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(strict_long(F.col("t")).alias("n")).select("n", epoch_ms_to_ts(F.col("n")).alias("ts")).collect()
    assert [r.n for r in got] == [12, -(2 ** 63), None, None, None, None, None]
    assert got[1].ts is None


def test_a_file_without_valid_lines_keeps_its_number(spark):
    lines = spark.createDataFrame([("a.txt", 1, "2x v A B"), ("b.txt", 1, "# nothing"), ("c.txt", 1, "1x v A B")],
                                  "file_name string, line_no long, line string")
    assert {r.log_id: r.k for r in file_index(lines).collect()} == {"a.txt": 0, "b.txt": 1, "c.txt": 2}
