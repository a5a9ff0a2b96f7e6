"""Jobs without reference SQL, checked against plain counts and the files they write."""

import os

from pyspark.sql import functions as F
from tracewright.plans import discovery, logs
from tracewright.sinks.files import write_keyed_files


def test_files_below_a_uri_hold_exactly_their_bytes(spark, scratch):
    # Keys and values are made up for the test.
    rows = {"a/b": b"one\r\n", "..": b"", "\u00e9 x": bytes(range(256))}
    docs = spark.createDataFrame([(k, bytearray(v)) for k, v in rows.items()], "key string, value binary")
    for folder in (f"file:{scratch}/uri", f"file://{scratch}/long_uri", f"{scratch}/plain path"):
        written = write_keyed_files(docs, folder, "bin").collect()
        path = folder.removeprefix("file://").removeprefix("file:")
        assert {r.file_name for r in written} == set(os.listdir(path))
        for r in written:
            with open(os.path.join(path, r.file_name), "rb") as file:
                assert file.read() == rows[r.key]


def test_estimated_cases_are_close(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = (logs.windowed_events(spark, folder, hopping=True).groupBy("log_key", "window_start")
             .agg(F.countDistinct("case_id").alias("cases")))
    both = logs.approx_window_cases(spark, folder).join(exact, ["log_key", "window_start"])
    off = both.select(F.avg((F.abs(F.col("approx_cases") - F.col("cases")) > 0.05 * F.col("cases")).cast("int")),
                      F.min("approx_cases"), F.count(F.lit(1))).first()
    assert off[0] <= 0.05 and off[1] >= 1 and off[2] == exact.count()


def test_net_changes_name_what_changed(spark, data_dir):
    changes = discovery.window_net_changes(spark, f"{data_dir}/sf0.001")
    parts = ["added_places", "removed_places", "added_activities", "removed_activities"]
    sizes = changes.select(sum(F.size(c) for c in parts).alias("n")).agg(F.count("n"), F.min("n")).first()
    assert sizes[0] > 0 and sizes[1] > 0
