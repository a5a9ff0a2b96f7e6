"""Windowed traces: events are shuffled before they are repeated for every window."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tracewright.operators import windows
from tracewright.operators.eventlog import EventLog
from tracewright.operators.steps import trace_relations
from tracewright.plans.logs import WINDOW_TRACE
from tracewright.sources.topics import RECORD_SCHEMA
from tracewright.streaming.windows import arrival_windows

START = dt.datetime(2026, 3, 2, 0, 4, 30)
BOUNDS = ["window_start", "window_end"]


@pytest.fixture()
def events(spark):
    rng = random.Random(5)  # arrival order and time disagree, and events lie around the edges of blocks
    rows = [(f"log{i % 2}", f"c{i % 7}", rng.choice("abc"), i, START + dt.timedelta(milliseconds=rng.randrange(60_000))) for i in range(400)]
    rows += [("log0", "edge", "a", 1000 + i, dt.datetime(1969, 12, 31, 23, 59, 50) + dt.timedelta(seconds=i)) for i in range(21)]
    return spark.createDataFrame(rows, "log_key string, case_id string, activity string, seq long, at timestamp")


@pytest.mark.parametrize("size,slide", [(10, 3), (10, None), (86_400, None)])
def test_dealt_windows_hold_the_same_events(events, size, slide):
    got = windows.traces_in_windows(events, "at", ["log_key", "case_id"], size, slide).drop("block")
    want = windows.in_windows(events, "at", f"{size} seconds", slide and f"{slide} seconds")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_relations_of_whole_traces_equal_those_of_split_ones(events):
    dealt = windows.traces_in_windows(events, "at", ["log_key", "case_id"], 10, 3).withColumn(
        "log_id", windows.window_key(*(F.col(c) for c in ("log_key", *BOUNDS))))
    whole = trace_relations(EventLog(dealt, dealt_by=WINDOW_TRACE))
    split = trace_relations(EventLog(dealt, bucket=F.floor(F.col("seq") / 20)))
    assert sorted(map(str, whole.select(*split.columns).collect())) == sorted(map(str, split.collect()))
    # The events and the counts, not the steps between them.
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


def test_first_changes_of_a_stream_are_shuffled_once(spark, scratch):
    records = [(b"log", f"c,{i},a".encode(), "t", 0, i, START + dt.timedelta(seconds=i), 0) for i in range(5)]
    store = arrival_windows(scratch, hopping=True)
    store.add(spark.createDataFrame(records, RECORD_SCHEMA), 0)
    changed = store.changed(spark, 0)
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert {r.seq for r in changed.collect()} == set(range(5))
