"""Mining hard negatives: rows of other labels that score close to a positive, but not as high.

An anchor's positives are its best rows of its own label.  Its negatives for one
positive are the best rows of other labels whose score lies in a band below
the positive's.

Most rows are ruled out by a summary.  Each vector is cut into segments, and
their means and deviations are stored with it.  For two vectors, a segment of n
components adds n * (product of the means) to the score, give or take
n * (product of the deviations).  Segments of 64 components are compared first,
then those of 16 and of 4 for the rows still left, and only what then can be in
an anchor's list is scored exactly.  How many rows the summaries rule out depends on
the vectors; the result does not.

:mod:`tracewright.llm.vectors` says which rows take no part and how scores count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewright.llm.vectors import (EXACT, GREATEST, TILE_QUERIES, TILE_ROWS, best_rows, first_of_each, lists,
                                     matrix, products, usable_vectors, width)
from tracewright.session import materialize

SCALE = 256
#: Components of the smallest segment, segments that make one of the next size, and number of sizes.
SEGMENT, JOINED, SIZES = 4, 4, 3
WIDEST = SEGMENT * JOINED ** (SIZES - 1)


def summarised(rows: DataFrame, scale: int) -> DataFrame:
    """Vectors of whole numbers, filled up to whole segments, with each smallest segment's mean and deviation."""
    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            whole = np.floor(scale * matrix(table["vector"], -(-width(table["vector"]) // WIDEST) * WIDEST))
            parts = whole.reshape(len(whole), whole.shape[1] // SEGMENT, SEGMENT)
            columns = [table["vec_id"], table["label"], *map(lists, (whole, parts.mean(axis=2), parts.std(axis=2)))]
            yield from pa.table(columns, ["vec_id", "label", "vector", "means", "deviations"]).to_batches()

    return rows.select("vec_id", "label", "vector").mapInArrow(
        run, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, vector array<double>, "
             "means array<double>, deviations array<double>")


def summaries(table: pa.Table, components: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of a table's segments, the longest segments first; each scaled by the root of its length."""
    means, deviations = (matrix(table[name], components // SEGMENT) for name in ("means", "deviations"))
    sizes = [(means * SEGMENT ** 0.5, deviations * SEGMENT ** 0.5)]
    for length in (SEGMENT * JOINED ** i for i in range(1, SIZES)):
        joined = (len(means), means.shape[1] // JOINED, JOINED)
        squares = (means ** 2 + deviations ** 2).reshape(joined).mean(axis=2)
        means = means.reshape(joined).mean(axis=2)
        deviations = np.sqrt(np.maximum(squares - means ** 2, 0))
        sizes.append((means * length ** 0.5, deviations * length ** 0.5))
    return sizes[::-1]


def best_in_bands(queries: pa.Table, rows: pa.Table, k: int, same_label: bool) -> dict[str, np.ndarray]:
    """The ``k`` best rows of each query with a score from ``low`` to ``high``, of its label or of all others."""
    queries = queries.sort_by([("label", "ascending"), ("anchor_id", "ascending")])  # neighbours need the same rows
    anchor, positive, low, high = (queries[name].to_numpy() for name in ("anchor_id", "positive_id", "low", "high"))
    components = width(queries["vector"], rows["vector"])
    wanted, stored = matrix(queries["vector"], components), matrix(rows["vector"], components)
    wanted_sizes, stored_sizes = summaries(queries, components), summaries(rows, components)
    ids = rows["vec_id"].to_numpy()
    _, labels = np.unique(np.concatenate([np.asarray(x["label"].to_pylist()) for x in (queries, rows)]), return_inverse=True)
    label, row_label = labels[:len(anchor)], labels[len(anchor):]
    norms = [np.sqrt((x ** 2).sum(axis=1).max(initial=0)) for x in (wanted, stored)]
    slack = norms[0] * norms[1] * 1e-12  # more than rounding can move a bound
    found = []
    for first in range(0, len(anchor), TILE_QUERIES):
        tile = slice(first, first + TILE_QUERIES)
        _, one, of = np.unique(anchor[tile], return_index=True, return_inverse=True)  # an anchor's bands share its products
        one, least, most = one + first, low[tile].copy(), high[tile, None]
        best = [np.zeros(0, np.int64)] * 3
        for start in range(0, len(ids), TILE_ROWS):
            there = np.arange(start, min(start + TILE_ROWS, len(ids)))
            possible = ((label[tile, None] == row_label[there]) == same_label) & (anchor[tile, None] != ids[there])
            for (means, deviations), (row_means, row_deviations) in zip(wanted_sizes, stored_sizes):
                needed = possible.any(axis=0)
                there, possible = there[needed], possible[:, needed]
                if norms[0] * norms[1] < EXACT:
                    middle = means[one] @ row_means[there].T
                    spread = deviations[one] @ row_deviations[there].T + slack
                    possible &= ((middle + spread)[of] >= least[:, None]) & ((middle - spread)[of] <= most)
            needed = possible.any(axis=0)
            there, possible = there[needed], possible[:, needed]
            scores = products(wanted[one], stored[there])[of]
            query, row = np.nonzero(possible & (scores >= least[:, None]) & (scores <= most))
            best = [np.concatenate(x) for x in zip(best, (query, scores[query, row], ids[there][row]))]
            kept, rank = first_of_each(*best, k)
            best = [x[kept] for x in best]
            least[best[0][rank == k - 1]] = best[1][rank == k - 1]  # from now on a row must reach the last of a full list
        found.append((anchor[tile][best[0]], positive[tile][best[0]], *best[1:]))
    return dict(zip(("anchor_id", "positive_id", "score", "vec_id"), map(np.concatenate, zip(*found))))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all rows where ``anchors`` holds.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored, and rows with a null label take no part.  A negative's score is
    ``least`` to ``most`` percent of the positive's, so a positive with a score
    below zero has none.  Where there are fewer rows than asked for, all are
    returned; equal scores are ranked by id.
    """
    rows = materialize(summarised(usable_vectors(vectors, ["label"]), scale), "vectors")
    own = rows.where(anchors).withColumnRenamed("vec_id", "anchor_id")
    schema = "anchor_id long, positive_id long, vec_id long, score long"

    def search(queries, k, same_label):
        return best_rows(queries, rows, ["anchor_id", "positive_id"], k,
                         lambda some_queries, some_rows: best_in_bands(some_queries, some_rows, k, same_label), schema)

    whole = own.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(-GREATEST).alias("low"), F.lit(GREATEST).alias("high"))
    found = search(whole, positives, True).select("anchor_id", F.col("vec_id").alias("positive_id"),
                                                  F.col("score").alias("positive_score"))
    found = materialize(found, "positives")

    # Percentages of the hundreds and of the rest, so that no product leaves 64 bits.
    hundreds = F.expr("positive_score div 100")
    rest = F.col("positive_score") - hundreds * 100
    bands = found.select("*", (hundreds * least + F.ceil(rest * least / 100)).alias("low"),
                         (hundreds * most + F.floor(rest * most / 100)).alias("high"))
    result = search(bands.where("low <= high").join(own, "anchor_id"), negatives, False)
    return result.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
