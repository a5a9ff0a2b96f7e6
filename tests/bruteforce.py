"""A direct, exhaustive reading of the Alpha definitions, for checking the Spark plans."""

from itertools import combinations


def follows(traces):
    pairs = {}
    for acts in traces:
        for x, y in zip(acts, acts[1:]):
            pairs[(x, y)] = pairs.get((x, y), 0) + 1
    return pairs


def alpha_places(traces):
    """Maximal (A, B) place labels of a list of activity lists."""
    acts = sorted({a for t in traces for a in t})
    gt = set(follows(traces))
    causal = {(a, b) for (a, b) in gt if (b, a) not in gt}
    def unrelated(x, y):
        return (x, y) not in gt and (y, x) not in gt
    def ok_set(s):
        return all(unrelated(x, y) for x in s for y in s)
    subsets = [set(c) for r in range(1, len(acts) + 1) for c in combinations(acts, r)]
    good = [s for s in subsets if ok_set(s)]
    cands = [(A, B) for A in good for B in good if all((a, b) in causal for a in A for b in B)]
    maximal = [(A, B) for A, B in cands
               if not any(A <= A2 and B <= B2 and (A, B) != (A2, B2) for A2, B2 in cands)]
    return sorted(f"([{', '.join(sorted(A))}],[{', '.join(sorted(B))}])" for A, B in maximal)


def short_loops(traces):
    out = {}
    for acts in traces:
        for x, y in zip(acts, acts[1:]):
            if x == y:
                out[(1, x, x)] = out.get((1, x, x), 0) + 1
        for x, y, z in zip(acts, acts[1:], acts[2:]):
            if x == z and x != y:
                k = (2, min(x, y), max(x, y))
                out[k] = out.get(k, 0) + 1
    return out
