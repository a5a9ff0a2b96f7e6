"""Published documents read back, on exported nets and on made-up broken ones."""

import pytest

from tests.examples import EXAMPLE_LOGS, event_rows, example_traces
from tracewright.operators.eventlog import EventLog
from tracewright.operators.export import pnml_documents
from tracewright.operators.net import AlphaNet
from tracewright.plans import artefacts, mining
from tracewright.sources.pnml import net_elements, parse_nets


def _net(body, root="pnml"):
    return f'<?xml version="1.0" encoding="ISO-8859-1"?><{root} xmlns="http://example.com/a"><net id="n">{body}</net></{root}>'.encode()


def test_exported_nets_read_back_as_the_same_nets(spark):
    odd = ["Start", 'say "hi" & <go>', " tab\tand\r\nbreak ", "Zürich 出荷", "bell\x07", "End"]
    logs = {name: example_traces(name) for name in EXAMPLE_LOGS} | {"odd/../log": [("c", odd)]}
    net = AlphaNet(EventLog(spark.createDataFrame(event_rows(logs), "log_id string, case_id string, activity string, seq long")))
    rows = parse_nets(pnml_documents(net).selectExpr("key", "value", "1L as src_offset")).where("element is not null").collect()

    def text(label):
        return label.replace("\x07", "�")  # the only character here that XML cannot hold

    assert {(r.key, r.element_id, r.label, r.tokens) for r in rows if r.element == "place"} == {
        (r.log_id, r.place_id, text(r.label), r.tokens) for r in net.places.collect()}
    assert {(r.key, r.element_id, r.label) for r in rows if r.element == "transition"} == {
        (r.log_id, r.transition_id, text(r.activity)) for r in net.transitions.collect()}
    assert sorted((r.key, r.source, r.target) for r in rows if r.element == "arc") == sorted(
        (r.log_id, r.source_id, r.target_id) for r in net.arcs.collect())


@pytest.mark.parametrize("document, reason", [
    (b"", "not_well_formed"), (b"<pnml>", "not_well_formed"), (_net("\xff").replace("\xff".encode(), b"\xff"), "not_well_formed"),
    (_net("", "net"), "not_a_net"), (_net("<place/>"), "bad_id"), (_net('<place id="a"/><page><transition id="a"/></page>'), "bad_id"),
    (_net('<place id="a"/><place id="b"/><arc id="c" source="a" target="b"/>'), "bad_arc"),
    (_net('<place id="a"/><arc id="c" source="a"/>'), "bad_arc"),
    (_net('<place id="a"><initialMarking><text>1.5</text></initialMarking></place>'), "bad_marking")])
def test_broken_documents_name_their_fault(document, reason):
    with pytest.raises(ValueError, match=reason):
        net_elements(document)


def test_depth_order_and_tool_data_do_not_matter():
    found = net_elements(_net(
        '<page><arc id="x" target="p" source="t"/><place id="p"><toolspecific><name><text>no</text></name></toolspecific>'
        '<initialMarking><text> 2 </text></initialMarking></place></page><toolspecific><place id="p"/></toolspecific>'
        '<transition id="t"><name><text>café &amp; </text></name></transition>'))
    assert found == [("arc", "x", None, None, "t", "p"), ("place", "p", None, 2, None, None), ("transition", "t", "café & ", None, None, None)]


@pytest.mark.data
def test_current_documents_fill_the_tables(spark, data_dir, scratch):
    rows = artefacts.published_net_tables(spark, f"{data_dir}/odd", scratch)
    current = artefacts.latest_artefacts(spark, f"{data_dir}/odd").where("topic = 'logs-petri'")
    keys = rows.select("key").distinct().count() + spark.read.parquet(f"{scratch}/quarantine").count()
    assert keys == current.count() and rows.count() == rows.select("key", "element_id").distinct().count()
    assert rows.count() == sum(spark.read.parquet(f"{scratch}/{name}s").count() for name in ("place", "transition", "arc"))


@pytest.mark.data
def test_miner_writes_its_tables_and_files(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    summary = mining.alpha_miner(spark, folder, f"{scratch}/miner")
    arcs = summary.agg({"n_arcs": "sum"}).first()[0]
    assert spark.read.parquet(f"{scratch}/miner/arcs").count() == arcs
    docs = mining.pnml_export(spark, folder, f"{scratch}/export")
    files = spark.read.format("binaryFile").load(f"{scratch}/export/files")
    assert sorted(bytes(r.content).decode() for r in files.collect()) == sorted(r.value for r in docs.collect())
