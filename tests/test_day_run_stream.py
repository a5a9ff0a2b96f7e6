"""Day runs of a stream over several micro-batches, ends and restarts, against the batch job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracewright.plans import discovery, logs
from tracewright.sinks.topics import NETS_TOPIC
from tracewright.sources.topics import RECORD_SCHEMA, stream_folder
from tracewright.streaming import day_runs
from tracewright.streaming.common import run_available, run_until_idle

ONCE = {"availableNow": True}
DAY = 86_400_000


def _records(rows):
    """Case-keyed records from (partition, offset, case, day, activity)."""
    at = dt.datetime(2026, 3, 1)
    return [(case.encode(), value if isinstance(value, bytes) else f"{day * DAY},{value}".encode(), "t", p, o, at, 0)
            for p, o, case, day, value in rows]


@pytest.fixture()
def job(spark, scratch):
    source, out = f"{scratch}/case_records.parquet", f"{scratch}/out"

    def deliver(rows):
        spark.createDataFrame(_records(rows), RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_available(day_runs.day_run_query(stream_folder(spark, source, max_files_per_trigger=1), out, f"{out}/checkpoint", ONCE))

    def published():
        rows = spark.read.parquet(f"{out}/topics/{NETS_TOPIC}").select(F.col("key").cast("string")).collect()
        return sorted(r.key for r in rows)

    return scratch, out, deliver, published


def test_days_one_two_one_give_three_nets(spark, job):
    folder, out, deliver, published = job
    deliver([(0, 1, "a", 1, "x"), (0, 2, "a", 1, "y"), (1, 1, "b", 1, "x"), (0, 3, "c", 1, b"no time")])
    deliver([(0, 2, "a", 1, "y"), (0, 4, "a", 2, "x"), (0, 6, "a", 2, "z")])  # an old record again, then the next day
    assert published() == ["1970-01-02"]
    deliver([(0, 7, "a", 1, "late"), (0, 8, "d", 1, "later")])  # a restart, and a record of the day before
    assert published() == ["1970-01-02", "1970-01-03"]
    day_runs.end_day_runs(spark, out)
    day_runs.end_day_runs(spark, out)
    assert published() == ["1970-01-02"] * 3 + ["1970-01-03"]  # with the open run of the other partition
    deliver([(0, 9, "d", 1, "more"), (1, 2, "b", 2, "x")])  # one run goes on after the end, the other closes as it was
    day_runs.end_day_runs(spark, out)
    assert published() == ["1970-01-02"] * 4 + ["1970-01-03"] * 2

    got, want = day_runs.run_nets(spark, out), discovery.day_run_discovery(spark, folder)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {(r.partition, r.offset) for r in spark.read.parquet(f"{out}/rejects").collect()} == {(0, 3)}
    assert spark.read.parquet(f"{out}/events").count() == logs.day_runs(spark, folder).agg(F.sum("n_events")).first()[0]


def test_repeated_step_publishes_nothing_twice(spark, job):
    _, out, deliver, published = job
    deliver([(0, 1, "a", 1, "x"), (0, 2, "a", 2, "x")])
    from tracewright.streaming.common import publish_nets
    from tracewright.sinks.topics import TopicSink
    publish_nets(spark.read.parquet(f"{out}/nets").drop("batch_id"), out, 0, "key", TopicSink(f"{out}/topics"))
    assert published() == ["1970-01-02"]


def test_silence_releases_the_open_run(spark, scratch):
    source, out = f"{scratch}/case_records.parquet", f"{scratch}/out"

    def deliver(rows):
        spark.createDataFrame(_records(rows), RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        queries = []

        def start():
            queries.append(day_runs.idle_release_query(stream_folder(spark, source), out, f"{out}/checkpoint", {"processingTime": "1 second"})())
            return queries[0]

        run_until_idle(start, day_runs.IDLE_SECONDS + 2)
        assert not queries[0].lastProgress.stateOperators  # no partition's events are gathered in one group

    deliver([(0, 1, "a", 1, "x"), (0, 2, "a", 1, "y"), (0, 3, "b", 2, "x"), (0, 4, "c", 1, b"no time"), (1, 1, "b", 1, "x")] * 2)
    deliver([(0, 3, "b", 2, "x"), (0, 5, "b", 2, "y"), (0, 6, "a", 1, "late")])  # an old record again, then the same day after a silence
    rows = [(r.kind, r.partition, r.run_no, r.log_day[-2:], r.seq) for r in spark.read.parquet(f"{out}/events").collect()]
    assert sorted(r for r in rows if r[0] == "event") == [
        ("event", 0, 1, "02", 1), ("event", 0, 1, "02", 2), ("event", 0, 2, "03", 3), ("event", 0, 3, "03", 5), ("event", 0, 4, "02", 6),
        ("event", 1, 1, "02", 1)]
    assert sorted(r[:4] for r in rows if r[0] != "event") == [
        ("closed", 0, 1, "02"), ("closed", 0, 3, "03"), ("released", 0, 2, "03"), ("released", 0, 4, "02"), ("released", 1, 1, "02")]
