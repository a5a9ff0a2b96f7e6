"""The twelve classic example logs and their Alpha nets.

Each variant is written as a count and a string of one-letter activities;
the nets list start activities, end activities and inner place labels.
"""

EXAMPLE_LOGS = {
    "L1": "3 abcd, 2 acbd, 1 aed",
    "L2": "3 abcd, 4 acbd, 2 abcefbcd, 1 abcefcbd, 2 acbefbcd, 1 acbefbcefcbd",
    "L3": "1 abcdefbdceg, 2 abdceg, 1 abcdefbcdefbdceg",
    "L4": "45 acd, 42 bcd, 38 ace, 22 bce",
    "L5": "2 abef, 3 abecdbf, 2 abcedbf, 4 abcdebf, 3 aebcdbf",
    "L6": "2 aceg, 3 aecg, 2 bdfg, 4 bfdg",
    "L7": "2 ac, 3 abc, 2 abbc, 1 abbbbc",
    "L8": "3 abd, 2 abcbd, 1 abcbcbd",
    "L9": "45 acd, 42 bce",
    "L10": "55 aa",
    "L11": "20 abc, 30 ac",
    "L12": "99 acd, 1 bcd, 2 ace, 98 bce",
}

# (start activities, end activities, inner places, transitions, places, arcs)
EXPECTED_NETS = {
    "L1": ("a", "d", ["([a],[b, e])", "([a],[c, e])", "([b, e],[d])", "([c, e],[d])"], 5, 6, 14),
    "L2": ("a", "d", ["([a, f],[b])", "([a, f],[c])", "([b],[d, e])", "([c],[d, e])", "([e],[f])"], 6, 7, 16),
    "L3": ("a", "g", ["([a, f],[b])", "([b],[c])", "([b],[d])", "([c],[e])", "([d],[e])", "([e],[f, g])"], 7, 8, 16),
    "L4": ("ab", "de", ["([a, b],[c])", "([c],[d, e])"], 5, 4, 10),
    "L5": ("a", "f", ["([a],[e])", "([a, d],[b])", "([b],[c, f])", "([c],[d])", "([e],[f])"], 6, 7, 14),
    "L6": ("ab", "g", ["([a],[c])", "([a],[e])", "([b],[d])", "([b],[f])", "([c, d],[g])", "([c, f],[g])",
                       "([d, e],[g])", "([e, f],[g])"], 7, 10, 23),
    "L7": ("a", "c", ["([a],[c])"], 3, 3, 4),
    "L8": ("a", "d", ["([a],[b])", "([b],[d])"], 4, 4, 6),
    "L9": ("ab", "de", ["([a, b],[c])", "([c],[d, e])"], 5, 4, 10),
    "L10": ("a", "a", [], 1, 2, 2),
    "L11": ("a", "c", ["([a],[b])", "([a],[c])", "([b],[c])"], 3, 5, 8),
    "L12": ("ab", "de", ["([a, b],[c])", "([c],[d, e])"], 5, 4, 10),
}


def example_traces(name):
    """[(case_id, [activities])] of one example log."""
    out = []
    for i, part in enumerate(EXAMPLE_LOGS[name].split(", ")):
        n, acts = part.split()
        out += [(f"{name}.{i}.{c}", list(acts)) for c in range(int(n))]
    return out


def event_rows(logs):
    """(log_id, case_id, activity, seq) rows for {log_id: [(case, [acts])]}, cases interleaved."""
    rows, seq = [], 0
    for log_id, traces in logs.items():
        for case, acts in traces:
            for a in acts:
                seq += 1
                rows.append((log_id, case, a, seq))
    return rows
