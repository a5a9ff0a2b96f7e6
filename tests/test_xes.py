"""Exported event logs read back by a standard XML parser."""

import datetime as dt
import os
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from tracewright.plans import logs
from tracewright.sinks.files import qualified, write_joined_files
from tracewright.sources.topics import RECORD_SCHEMA

AT = dt.datetime(2026, 3, 2)
# Made-up texts that need care in XML, and file names that need care in folders.
TEXTS = ["plain", " blank, and comma ", "a\tb\r\nc\n", '<&>"\'', "Zürich 出荷 😀", "bell\x07 ￾", ""]
NAMES = ["log", "../up", "", "long" * 80, "a/b?c=d", "出荷"]


def _records():
    rows = [(name, f"case {i % 3}{name[:9]}", text) for name in NAMES for i, text in enumerate(TEXTS * 2)]
    return [(log.encode(), f"{case},{1772409600123 + 1000 * i},{text}".encode(), "t", 0, i, AT, 0) for i, (log, case, text) in enumerate(rows)]


def _value(node, key):
    return next(x.get("value") for x in node if x.get("key") == key)


def test_files_hold_every_event_exactly(spark, scratch):
    spark.createDataFrame(_records() * 2, RECORD_SCHEMA).repartition(4).write.parquet(f"{scratch}/log_records.parquet")
    rows = logs.xes_export(spark, scratch, f"{scratch}/out").collect()
    want = {}
    for key, value, _, _, offset, *_ in _records():
        case, ms, text = value.decode().split(",", 2)
        text = text.replace("\x07", "�").replace("￾", "�")
        want.setdefault((key.decode(), case), []).append((text, "complete", dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc)))

    def events(trace):
        return [(_value(e, "concept:name"), _value(e, "lifecycle:transition"), dt.datetime.fromisoformat(_value(e, "time:timestamp")))
                for e in trace.iter() if e.tag.endswith("event")]

    assert {(r.log_id, r.case_id): events(ET.fromstring(r.trace_xml)) for r in rows} == want
    assert all(r.n_events == len(want[r.log_id, r.case_id]) for r in rows)

    found = {}
    assert len(os.listdir(f"{scratch}/out/files")) == len(NAMES)
    for name in os.listdir(f"{scratch}/out/files"):
        log = ET.parse(f"{scratch}/out/files/{name}").getroot()
        assert _value(log, "lifecycle:model") == "standard" and len([x for x in log if x.tag.endswith("extension")]) == 3
        for trace in log:
            if trace.tag.endswith("trace"):
                found[_value(log, "concept:name"), _value(trace, "concept:name")] = events(trace)
    assert found == want


def test_lines_that_pack_well_are_shared_by_all_tasks(spark, scratch):
    lines = spark.range(4000).select(F.lit("log").alias("key"), F.concat(F.repeat(F.lit("x"), 500), F.col("id")).alias("line"))
    ends = spark.createDataFrame([("log", "head\n", "tail\n")], "key string, head string, tail string")
    write_joined_files(lines, ends, scratch, "txt")
    sizes = [r["count"] for r in spark.read.text(f"{scratch}/parts").groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(sizes) < 1000
    with open(f"{scratch}/files/log.txt") as f:
        head, *body, tail = f.read().splitlines()
    assert (head, tail) == ("head", "tail") and sorted(body) == sorted("x" * 500 + str(i) for i in range(4000))


def test_folders_without_a_store_are_in_the_default_one(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://cluster:8020")
        assert qualified(spark, "/data/nets") == "hdfs://cluster:8020/data/nets"
        assert qualified(spark, "s3://bucket/nets") == "s3://bucket/nets"
    finally:
        conf.set("fs.defaultFS", before)
    assert qualified(spark, "/data/nets") == "file:/data/nets"
