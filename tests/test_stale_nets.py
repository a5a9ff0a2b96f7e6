"""Published nets against newly mined ones; the damaged and changed documents are made up for the test."""

import pytest

from tests.examples import event_rows
from tracewright.operators.eventlog import EventLog
from tracewright.operators.export import pnml_documents
from tracewright.operators.net import AlphaNet
from tracewright.plans import artefacts


def _documents(spark, logs):
    rows = spark.createDataFrame(event_rows(logs), "log_id string, case_id string, activity string, seq long")
    return {r.key: r.value for r in pnml_documents(AlphaNet(EventLog(rows))).collect()}


def test_each_kind_of_stale_net_is_told_apart(spark, scratch):
    odd = ["Start", "bell\x07", "é & <b>"]
    days = ["same", "renumbered", "broken", "absent", "grown", "turned", "marked"]
    mined = _documents(spark, {day: [("c", odd)] for day in days})
    other = _documents(spark, {"grown": [("c", [*odd, "new"])], "turned": [("c", [odd[1], odd[0], odd[2]])], "unknown": [("c", odd)]})
    published = {"same": mined["same"], "broken": "<pnml>", **other,
                 "renumbered": mined["renumbered"].replace('"t1"', '"x1"').replace('"p1"', '"t1"'),
                 "marked": mined["marked"].replace("<text>1</text>", "<text>2</text>")}
    assert published["renumbered"] != mined["renumbered"] and published["marked"] != mined["marked"]
    current = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(published.items())], "key string, value string, src_offset long")
    rows = {r.key: r for r in artefacts.stale_nets(spark.createDataFrame(list(mined.items()), "key string, pnml string"), current, scratch).collect()}
    assert {key: r.status for key, r in rows.items()} == {
        "same": "current", "renumbered": "current", "broken": "invalid", "absent": "missing", "grown": "outdated",
        "turned": "outdated", "marked": "outdated"}
    assert rows["grown"].extra_activities == ["new"] and rows["grown"].missing_activities == []
    assert rows["absent"].missing_activities == rows["broken"].missing_activities == ["Start", "bell�", "é & <b>"]
    assert {"Start", "End"} <= set(rows["absent"].missing_places) and rows["absent"].src_offset is None
    assert rows["marked"].missing_places == rows["marked"].extra_places == []


@pytest.mark.data
def test_only_stale_nets_are_published(spark, data_dir, scratch):
    report = artefacts.republish_stale_nets(spark, f"{data_dir}/odd", scratch)
    stale = {r.key for r in report.collect() if r.status != "current"}
    sent = [bytes(r.key).decode() for r in spark.read.parquet(f"{scratch}/topics/logs-petri").collect()]
    assert sorted(sent) == sorted(stale)
