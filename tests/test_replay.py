"""Replaying variant files as text, and reading text files back by many tasks."""

import os

from pyspark.sql import functions as F

from tracewright.operators import replay
from tracewright.plans import discovery, mining
from tracewright.sources.lines import read_text_files
from tracewright.sources.variants import scan_variants

# Made-up variant files, some of which the line format cannot carry.
FILES = {
    "a.txt": ["3x one a b c d", "2x two a c b d", "1x three a e d"],
    "b:c.txt": ["1x one a b"],
    "d.txt": ["2x same a b", "1x same a c"],
    "e.txt": ["0x same a b", "2x same a:b c,d é", "# nothing"],
    "f.txt": ["1x with,comma a b"],
    "g h.txt": ["40x long " + "x y " * 40],
    "h.txt": ["0x none a"],
}


def test_replayed_files_give_the_nets_of_their_variants(spark, scratch):
    rows = [(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{scratch}/variant_lines.parquet")
    got = discovery.demo_replay(spark, scratch, f"{scratch}/out").collect()
    assert {(r.key, r.log_key, r.n_traces, r.n_events) for r in got} == {
        ("2018-01-01", "0_a.txt", 6, 23), ("2018-01-04", "3_e.txt", 2, 6), ("2018-01-06", "5_g h.txt", 40, 3200)}
    left = {r.file_name: r.reason for r in spark.read.parquet(f"{scratch}/out/left_out").collect()}
    assert left == {"b:c.txt": "colon_in_name", "d.txt": "repeated_label", "f.txt": "comma_in_label"}
    want = {r.log_id: tuple(r)[1:] for r in mining.variant_file_nets(spark, scratch).collect()}
    assert all(tuple(r)[4:] == want[r.log_key.split("_", 1)[1]] for r in got)


def test_lines_are_numbered_across_blocks(spark, scratch):
    text = {"one.txt": [f"line {i}\r" if i % 3 else "" for i in range(5000)], "two.txt": ["only"], "none.txt": []}
    os.makedirs(f"{scratch}/files")
    for name, lines in text.items():
        with open(f"{scratch}/files/{name}", "w", newline="") as file:
            file.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        got = read_text_files(spark, f"{scratch}/files").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.file_name, r.line_no, r.line) for r in got} == {
        (name, i, line) for name, lines in text.items() for i, line in enumerate(lines, 1)}


def test_cases_are_replayed_by_many_tasks(spark):
    lines = spark.createDataFrame([("a.txt", 1, "300x one a b c"), ("b.txt", 1, "2x two a b")], "file_name string, line_no long, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many files
    try:
        timed = replay.timeline(replay.expand(scan_variants(lines), replay.file_index(lines)), 1)
        tasks = timed.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r["count"] for r in tasks) == 904 and max(r["count"] for r in tasks) < 450
