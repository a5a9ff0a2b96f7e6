"""Vector searches against plain loops over all pairs, on made-up vectors with odd ones among them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracewright.llm import exact_search, hard_negatives, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, along string"
ODD = [None, [], [None, 1.0], [math.nan, 1.0], [math.inf], [-math.inf, 0.0], [0.5], [0.1] * 70, [3e30, -3e30], [-0.001, 0.0]]


@pytest.fixture(scope="module", params=[1, 25])
def rows(request):
    """Vectors around three centres, many of them equal; the parameter is the number of components of most."""
    draw = np.random.default_rng(request.param)
    centres = draw.normal(size=(3, request.param))
    made = [[float(np.float32(x)) for x in centres[i % 3] + draw.integers(0, 3) * draw.normal(size=request.param)] for i in range(160)]
    return [(i, vector, None if i % 41 == 7 else i % 3, i, "x") for i, vector in enumerate([*ODD, *made, *made[:20], *[made[0]] * 30])]


@pytest.fixture(autouse=True)
def many_groups(monkeypatch):
    monkeypatch.setattr(vectors, "LEAST_ROWS", 20)
    monkeypatch.setattr(vectors, "GROUP_QUERIES", 15)
    monkeypatch.setattr(vectors, "FAN", 3)


def _whole(rows):
    """{id: (vector, label)} of the rows that can be scored."""
    return {i: ([math.floor(16 * x) for x in v], label) for i, v, label, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}


def _score(a, b):
    return max(-vectors.GREATEST, min(vectors.GREATEST, sum(x * y for x, y in zip(a, b))))


def test_nearest_equals_all_pairs(spark, rows):
    table = spark.createDataFrame([*rows, *rows[:40]], SCHEMA).repartition(4)
    got = exact_search.nearest(table, F.col("vec_id") % 4 == 0, k=5, scale=16).collect()
    whole, want = _whole(rows), set()
    for i in whole:
        if i % 4 == 0:
            best = sorted((-_score(whole[i][0], whole[j][0]), j) for j in whole if j != i)[:5]
            want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_equal_all_pairs(spark, rows):
    table = spark.createDataFrame([*rows, *rows[:40]], SCHEMA).repartition(4)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 4 == 0, positives=3, negatives=6, scale=16).collect()
    whole, want = {i: x for i, x in _whole(rows).items() if x[1] is not None}, set()
    for i in whole:
        if i % 4 == 0:
            ranked = sorted((-_score(whole[i][0], whole[j][0]), j) for j in whole if j != i)
            for positive, p in [(-s, j) for s, j in ranked if whole[j][1] == whole[i][1]][:3]:
                band = [(-s, j) for s, j in ranked if whole[j][1] != whole[i][1] and 30 * positive <= -100 * s <= 90 * positive][:6]
                want |= {(i, p, rank, j, positive, score) for rank, (score, j) in enumerate(band, 1)}
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_bounds_hold_and_rule_rows_out():
    draw = np.random.default_rng(3)
    a, b = (draw.integers(-99, 99, size=(n, 128)) + 200.0 * draw.integers(-1, 2, size=(n, 1)) for n in (20, 300))
    import pyarrow as pa

    def table(x):
        parts = x.reshape(len(x), -1, hard_negatives.SEGMENT)
        return pa.table({"means": vectors.lists(parts.mean(axis=2)), "deviations": vectors.lists(parts.std(axis=2))})

    scores, spreads = a @ b.T, []
    for (m, d), (n, e) in zip(hard_negatives.summaries(table(a), 128), hard_negatives.summaries(table(b), 128)):
        assert (abs(scores - m @ n.T) <= d @ e.T + 1e-6).all()
        spreads.append((d @ e.T).mean())
    assert spreads == sorted(spreads, reverse=True) and len(spreads) == hard_negatives.SIZES


def test_tables_without_vectors(spark, rows):
    for table in (spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, None, 1, 1, ""), (4, [1.0], 1, 1, "")], SCHEMA)):
        assert exact_search.nearest(table, F.col("vec_id") % 2 == 0, k=5).count() == 0
        assert hard_negatives.hard_negatives(table, F.col("vec_id") % 2 == 0).count() == 0
