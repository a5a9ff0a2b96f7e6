"""The Alpha miner against the classic example logs and a brute-force search."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.bruteforce import alpha_places as brute_places
from tests.bruteforce import follows as brute_follows
from tests.bruteforce import short_loops as brute_loops
from tests.examples import EXAMPLE_LOGS, EXPECTED_NETS, event_rows, example_traces
from tracewright.operators.alpha import neighbours
from tracewright.operators.eventlog import EventLog
from tracewright.operators.export import pnml_documents
from tracewright.operators.net import AlphaNet

SCHEMA = "log_id string, case_id string, activity string, seq long"


def _net(spark, logs, **kw):
    return AlphaNet(EventLog(spark.createDataFrame(event_rows(logs), SCHEMA)), **kw)


def test_example_logs_give_expected_nets(spark):
    net = _net(spark, {name: example_traces(name) for name in EXAMPLE_LOGS})
    got = {r.log_id: r for r in net.summary.collect()}
    assert set(got) == set(EXAMPLE_LOGS)
    for name, (starts, ends, places, n_t, n_p, n_a) in EXPECTED_NETS.items():
        r = got[name]
        assert r.start_activities == list(starts), name
        assert r.end_activities == list(ends), name
        assert r.inner_places == sorted(places), name
        assert (r.n_transitions, r.n_places, r.n_arcs) == (n_t, n_p, n_a), name


def test_directly_follows_of_first_example(spark):
    net = _net(spark, {"L1": example_traces("L1")})
    got = {(r.src, r.dst): r.n for r in net.follows.collect()}
    assert got == {("a", "b"): 3, ("a", "c"): 2, ("a", "e"): 1, ("b", "c"): 3, ("b", "d"): 2,
                   ("c", "b"): 2, ("c", "d"): 3, ("e", "d"): 1}


def test_forty_way_choice_has_two_places(spark):
    traces = [(f"c{i}", ["s", f"x{i:02d}", "z"]) for i in range(40)]
    labels = [r.label for r in _net(spark, {"W": traces}).inner_places.collect()]
    xs = ", ".join(f"x{i:02d}" for i in range(40))
    assert sorted(labels) == sorted([f"([s],[{xs}])", f"([{xs}],[z])"])


def test_neighbour_lists_follow_steps_not_pairs_of_activities(spark):
    steps = spark.createDataFrame([("chain", i, i + 1) for i in range(1, 120)], "log_id string, src int, dst int")
    lists = neighbours(steps, steps)
    assert dict(lists.dtypes)["nbrs"] == "array<int>"  # numbers, since names can be long
    assert lists.agg(F.sum(F.size("nbrs"))).first()[0] == 2 * 119


def test_place_limit_fails_naming_the_log(spark):
    traces = [(f"c{i}", ["s", f"x{i:02d}", "z"]) for i in range(5)]
    net = _net(spark, {"wide-log": traces}, max_places=0)
    try:
        net.inner_places.collect()
    except Exception as e:
        assert "wide-log" in str(e)
    else:
        raise AssertionError("expected the place limit to fail")


def test_interleaving_and_repeated_traces_do_not_change_the_net(spark):
    traces = example_traces("L5")
    shuffled = traces * 2
    random.Random(7).shuffle(shuffled)
    rows = event_rows({"A": traces})
    # interleave cases of the second copy by giving events random arrival positions per case
    rng = random.Random(3)
    rows_b, seq = [], 0
    pending = [list(a) for _, a in shuffled]
    cursors = [0] * len(pending)
    while any(c < len(p) for c, p in zip(cursors, pending)):
        i = rng.choice([k for k, (c, p) in enumerate(zip(cursors, pending)) if c < len(p)])
        seq += 1
        rows_b.append(("B", f"case{i}", pending[i][cursors[i]], seq))
        cursors[i] += 1
    df = spark.createDataFrame(rows + rows_b, SCHEMA).repartition(5)
    s = {r.log_id: r for r in AlphaNet(EventLog(df)).summary.collect()}
    assert s["A"][1:] == s["B"][1:]


alphabet = st.sampled_from(list("abcdef"))
trace = st.lists(alphabet, min_size=1, max_size=7)
logs = st.lists(trace, min_size=1, max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(logs, min_size=1, max_size=4))
def test_places_follows_and_loops_match_brute_force(spark, many):
    data = {f"log{i}": [(f"c{j}", t) for j, t in enumerate(traces)] for i, traces in enumerate(many)}
    net = _net(spark, data)
    places, follows, loops = {}, {}, {}
    for r in net.inner_places.collect():
        places.setdefault(r.log_id, []).append(r.label)
    for r in net.follows.collect():
        follows.setdefault(r.log_id, {})[(r.src, r.dst)] = r.n
    for r in net.short_loops.collect():
        loops.setdefault(r.log_id, {})[(r.loop_length, r.first, r.second)] = r.n
    for log_id, cases in data.items():
        traces = [t for _, t in cases]
        assert sorted(places.get(log_id, [])) == brute_places(traces), log_id
        assert follows.get(log_id, {}) == brute_follows(traces), log_id
        assert loops.get(log_id, {}) == brute_loops(traces), log_id


def test_long_trace_split_over_buckets_keeps_its_steps(spark):
    """A trace spread over many buckets gives the same steps as an unsplit one."""
    rng = random.Random(11)
    acts = [rng.choice("abcab") for _ in range(300)]
    rows = [("L", "one-case", a, i * 7) for i, a in enumerate(acts)]
    df = spark.createDataFrame(rows, SCHEMA)
    whole = AlphaNet(EventLog(df))
    split = AlphaNet(EventLog(df, bucket=F.floor(F.col("seq") / 10)))
    assert sorted(map(tuple, whole.follows.collect())) == sorted(map(tuple, split.follows.collect()))
    assert sorted(map(tuple, whole.short_loops.collect())) == sorted(map(tuple, split.short_loops.collect()))
    assert sorted(map(tuple, whole.boundaries.collect())) == sorted(map(tuple, split.boundaries.collect()))
    assert dict(brute_loops([acts])) == {(r.loop_length, r.first, r.second): r.n for r in split.short_loops.collect()}


def test_collapsed_copies_count_as_repeated_events(spark):
    rows = [("L", "c", "a", 1), ("L", "c", "b", 2), ("L", "c", "b", 2), ("L", "c", "b", 2), ("L", "c", "a", 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    log = EventLog(df).collapse_copies()
    net = AlphaNet(log)
    assert {(r.src, r.dst): r.n for r in net.follows.collect()} == {("a", "b"): 1, ("b", "b"): 2, ("b", "a"): 1}
    assert net.short_loops.where("loop_length = 2").count() == 0


def test_pnml_parses_back_to_the_labelled_net(spark):
    import xml.etree.ElementTree as ET
    # made-up activity names with characters that need escaping
    odd = ["Start", 'say "hi" & <go>', "pipe|x", "Zürich 出荷", "End"]
    traces = [("c1", odd), ("c2", odd[:1] + odd[2:])]
    net = _net(spark, {"odd": traces})
    doc = pnml_documents(net).collect()[0].value
    root = ET.fromstring(doc.encode("utf-8"))
    page = root.find("net/page")
    ids = [e.get("id") for e in page]
    assert len(ids) == len(set(ids))
    names = {e.get("id"): e.findtext("name/text") for e in page if e.tag in ("place", "transition")}
    trans = sorted(names[e.get("id")] for e in page.findall("transition"))
    assert trans == sorted(odd)
    places = sorted(names[e.get("id")] for e in page.findall("place"))
    expected = sorted(["Start", "End"] + [r.label for r in net.inner_places.collect()])
    assert places == expected
    marked = [names[e.get("id")] for e in page.findall("place") if e.find("initialMarking") is not None]
    assert marked == ["Start"]
    arcs = {(names[a.get("source")], names[a.get("target")]) for a in page.findall("arc")}
    want = {(r.source, r.target) for r in net.arcs.collect()}
    assert arcs == want and len(page.findall("arc")) == net.arcs.count()
