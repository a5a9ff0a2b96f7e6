"""Token replay against a plain replay of each trace, on example and random logs."""

import datetime as dt
import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.bruteforce import alpha_places
from tests.examples import EXAMPLE_LOGS, example_traces
from tracewright.operators.eventlog import EventLog
from tracewright.operators.net import AlphaNet
from tracewright.operators.tokens import fitness, waiting_times

START = dt.datetime(2026, 3, 2)


def _replay(traces, times):
    """Fitness counts, and per inner place the waits, missing and remaining tokens."""
    places = {"Start": (set(), {t[0] for t in traces}), "End": ({t[-1] for t in traces}, set())}
    for label in alpha_places(traces):
        a, b = re.fullmatch(r"\(\[(.*)\],\[(.*)\]\)", label).groups()
        places[label] = (set(a.split(", ")), set(b.split(", ")))
    totals, fitting = defaultdict(int), 0
    waits = {label: [[], 0, 0] for label in places if label not in ("Start", "End")}
    for trace, at in zip(traces, times):
        tokens, case = {p: [] for p in places}, defaultdict(int)
        tokens["Start"].append(None)
        case["produced"] = 1

        def take(place, now):
            case["consumed"] += 1
            if tokens[place]:
                put = tokens[place].pop(0)
                if place in waits:
                    waits[place][0].append(now - put)
            else:
                case["missing"] += 1
                if place in waits:
                    waits[place][1] += 1

        for activity, now in zip(trace, at):
            for place, (_, after) in places.items():
                if activity in after:
                    take(place, now)
            for place, (before, _) in places.items():
                if activity in before:
                    tokens[place].append(now)
                    case["produced"] += 1
        take("End", None)
        case["remaining"] = sum(map(len, tokens.values()))
        for place in waits:
            waits[place][2] += len(tokens[place])
        fitting += not case["missing"] and not case["remaining"]
        for name, n in case.items():
            totals[name] += n
    return (len(traces), fitting, *(totals[c] for c in ("produced", "consumed", "missing", "remaining"))), waits


def _logs():
    draw = random.Random(4)
    logs = {name: [t for _, t in example_traces(name)][:20] for name in EXAMPLE_LOGS}
    logs |= {f"random {i}": [[draw.choice("abcdef"[:3 + i % 4]) for _ in range(draw.randint(1, 12))] for _ in range(5)] for i in range(12)}
    logs["example"] = [list("abd"), list("abcbd")]
    return {name: (traces, [[draw.randrange(5000) for _ in t] for t in traces]) for name, traces in logs.items()}


def test_replay_equals_a_plain_one(spark):
    logs = _logs()
    rows = [(name, f"case {c}", a, 3 * i, START + dt.timedelta(milliseconds=ms))
            for name, (traces, times) in logs.items() for c, (t, at) in enumerate(zip(traces, times)) for i, (a, ms) in enumerate(zip(t, at))]
    events = spark.createDataFrame(rows, "log_id string, case_id string, activity string, seq long, ts timestamp").repartition(4)
    log = EventLog(events, bucket=F.floor(F.col("seq") / 7))  # so that traces span several buckets
    net = AlphaNet(EventLog(events.drop("ts")))
    got = {r.log_id: tuple(r)[1:] for r in fitness(log, net).collect()}
    lying = {(r.log_id, r.label): tuple(r)[4:] for r in waiting_times(log, net).collect()}
    assert got["example"] == (2, 1, 9, 9, 1, 1, 8 / 9)
    want_lying = {}
    for name, (traces, times) in logs.items():
        counts, waits = _replay(traces, times)
        _, _, produced, consumed, missing, remaining = counts
        assert got[name][:6] == counts and produced + missing == consumed + remaining, name
        assert math.isclose(got[name][6], (1 - missing / consumed) / 2 + (1 - remaining / produced) / 2)
        for label, (found, lacking, left) in waits.items():
            found.sort()
            at = [found[math.ceil(len(found) * share / 100) - 1] if found else None for share in (50, 90)]
            want_lying[name, label] = (len(found), lacking, left, *at)
    assert lying == want_lying
