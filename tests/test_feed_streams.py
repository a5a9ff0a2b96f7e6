"""Streams whose topic arrives in several tables, against batch jobs over all tables together."""

import pytest
from pyspark.sql import functions as F

from tracewright.plans import discovery, inputs, logs, mining, streams
from tracewright.sinks.topics import NETS_TOPIC
from tracewright.sources.topics import RECORD_ID, read_table

pytestmark = pytest.mark.data


@pytest.fixture(scope="module", params=["odd"])
def feeds(request, spark, data_dir, tmp_path_factory):
    """The folder of the tables, and one that holds them as a single log-keyed topic."""
    folder, whole = f"{data_dir}/{request.param}", str(tmp_path_factory.mktemp("whole"))
    tables = [read_table(spark, folder, name) for name in inputs.LOG_FEEDS]
    union = tables[0]
    for table in tables[1:]:
        union = union.unionByName(table)
    union.write.parquet(f"{whole}/log_records.parquet")
    return folder, whole


def _same(got, want):
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_variants_follow_growing_cases(spark, feeds, scratch):
    folder, whole = feeds
    got = streams.trace_variants_stream(spark, folder, base=scratch)
    _same(got, logs.trace_variants(spark, whole))
    # The stored counts were right after every micro-batch, not only in the end.
    for batch in range(4):
        moves = spark.read.parquet(f"{scratch}/variants").where(F.col("batch_id") <= batch)
        counts = moves.groupBy("log_id", "activities").agg(F.sum("n").alias("n")).agg(F.min("n"), F.sum("n")).first()
        cases = spark.read.parquet(f"{scratch}/traces").where(F.col("batch_id") <= batch).select("log_id", "case_id").distinct().count()
        assert counts[0] >= 0 and counts[1] == cases


def test_merged_net_tables_equal_the_mined_nets(spark, feeds, scratch):
    folder, whole = feeds
    rows = streams.net_table_merge_tables(spark, folder, base=scratch)
    rows = rows.persist()
    _same(rows.where("table_name = 'places'").select("log_id", "kind", "label", "inputs", "outputs", "tokens"), mining.petri_places(spark, whole))
    _same(rows.where("table_name = 'transitions'").select("log_id", F.col("label").alias("activity")), mining.petri_transitions(spark, whole))
    arcs = rows.where("table_name = 'arcs'")
    _same(arcs.select("log_id", F.col("kind").alias("source_kind"), F.col("label").alias("source"), "target_kind", "target", "weight"),
          mining.petri_arcs(spark, whole))
    assert rows.count() == rows.select("table_name", "log_id", "kind", "label", "target_kind", "target", "inputs", "outputs").distinct().count()


def test_window_changes_leave_out_exactly_the_late_records(spark, feeds, scratch):
    folder, whole = feeds
    late = streams.late_drop_report(spark, folder, base=f"{scratch}/late").persist()
    assert late.count() > 0 and late.where("window_end > watermark").count() == 0
    records = read_table(spark, whole, "log_records")
    records.join(late.select(*RECORD_ID), RECORD_ID, "left_anti").write.parquet(f"{scratch}/kept/log_records.parquet")
    got = streams.window_net_changes_stream(spark, folder, base=f"{scratch}/changes").persist()
    want = discovery.window_net_changes(spark, f"{scratch}/kept")
    _same(got.where("drifted").select(*want.columns), want)
    windows = logs.tumbling_logs(spark, f"{scratch}/kept").select("log_key", "window_start").distinct()
    assert got.count() == windows.count() - windows.select("log_key").distinct().count()


def test_scheduled_runs_publish_what_they_changed(spark, feeds, scratch):
    folder, whole = feeds
    got = streams.scheduled_discovery_runs(spark, folder, base=scratch).persist()
    assert {r.run_no for r in got.select("run_no").distinct().collect()} == {1, 2, 3, 4}
    last = got.groupBy("log_key", "window_start").agg(F.max("run_no").alias("run_no"))
    want = discovery.tumbling_discovery(spark, whole)
    _same(got.join(last, ["log_key", "window_start", "run_no"]).select(*want.columns), want)
    published = spark.read.parquet(f"{scratch}/topics/{NETS_TOPIC}")
    assert published.count() == got.count()
    again = streams.scheduled_discovery_runs(spark, folder, base=scratch)  # nothing new has arrived
    assert again.count() == got.count() and spark.read.parquet(f"{scratch}/topics/{NETS_TOPIC}").count() == got.count()
