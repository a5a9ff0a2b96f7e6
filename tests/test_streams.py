"""Streams checked against the batch jobs they must agree with.

The records are split into several files of random membership, delivered
one file per micro-batch, so cases and windows span batches; where noted,
the stream is stopped and restarted from its checkpoint halfway.
"""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tracewright.plans import discovery
from tracewright.sinks.topics import NETS_TOPIC
from tracewright.sources.topics import RECORD_ID, RECORD_SCHEMA, read_table, stream_folder, stream_table
from tracewright.streaming.common import latest_per_key, run_available
from tracewright.streaming.windows import WindowNets, arrival_windows

START = dt.datetime(2026, 3, 2)
ONCE = {"availableNow": True}


def _split(spark, folder, scratch, n, seed):
    recs = read_table(spark, folder, "log_records")
    tagged = recs.withColumn("_f", (F.rand(seed) * n).cast("int"))
    paths = []
    for i in range(n):
        tagged.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{scratch}/parts/f{i}")
        paths.append(glob.glob(f"{scratch}/parts/f{i}/part-*.parquet")[0])
    os.makedirs(f"{scratch}/src")
    return recs, paths


def _deliver(paths, scratch, which):
    for i in which:
        shutil.copy(paths[i], f"{scratch}/src/f{i}.parquet")


def _assert_same(got, want, what):
    got = got.select(*want.columns)
    assert got.count() == want.count(), what
    assert got.exceptAll(want).count() == 0, what
    assert want.exceptAll(got).count() == 0, what


@pytest.mark.data
def test_ended_stream_goes_on_and_loses_only_what_it_reports(spark, data_dir, scratch):
    folder, out = f"{data_dir}/sf0.001", f"{scratch}/out"
    recs, paths = _split(spark, folder, scratch, 4, seed=11)
    delay = dt.timedelta(seconds=5)  # short, so that the shuffled delivery leaves events behind the watermark
    job = WindowNets(arrival_windows(out, delay), F.col("log_key"))

    def published():
        topic = spark.read.parquet(f"{out}/topics/{NETS_TOPIC}")
        return topic.count(), spark.read.parquet(f"{out}/nets").count()

    for which in ([0, 1], [2, 3]):
        _deliver(paths, scratch, which)
        run_available(job.query(stream_folder(spark, f"{scratch}/src", max_files_per_trigger=1), f"{out}/checkpoint", ONCE))
        job.end(spark)
        counts = published()
        job.end(spark)
        assert counts == published() and counts[0] == counts[1]  # ending twice publishes nothing twice

    late = spark.read.parquet(f"{out}/late").withColumnRenamed("seq", "offset")
    assert late.count() == late.select(*RECORD_ID).distinct().count() > 0
    recs.join(late.select(*RECORD_ID), RECORD_ID, "left_anti").write.parquet(f"{scratch}/kept/log_records.parquet")
    nets = latest_per_key(spark.read.parquet(f"{out}/nets"), ["log_key", "window_start"])
    _assert_same(nets, discovery.tumbling_discovery(spark, f"{scratch}/kept"), "tumbling nets")


def test_late_events_are_counted_one_by_one(spark, scratch):
    # Fifty events of one made-up case come an hour and more after their window.
    def deliver(name, rows):
        spark.createDataFrame([(b"log", f"c,{n},a".encode(), "t", 0, n, START + dt.timedelta(minutes=at), 0) for n, at in rows],
                              RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
        run_available(arrival_windows(scratch).query(stream_table(spark, scratch, name), f"{scratch}/checkpoint", ONCE))

    deliver("first", [(0, 0), (1, 90)])
    deliver("second", [(n, 1) for n in range(2, 52)] + [(52, 89), (0, 0)])
    assert spark.read.parquet(f"{scratch}/late").count() == 50
    assert {r.seq for r in spark.read.parquet(f"{scratch}/events").collect()} == {0, 1, 52}
