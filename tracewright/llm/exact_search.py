"""Exact top-k search: the rows with the highest inner products, for many queries at once.

Queries and rows meet in tiles.  One matrix product scores a tile, a partial
selection keeps each query's best of it, and the lists of all tiles are merged as
a tree (see :mod:`tracewright.llm.vectors`, also for rows that take no part).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.tables import read_table
from tracewright.llm.vectors import (GREATEST, TILE_QUERIES, TILE_ROWS, best_rows, first_of_each, matrix, products,
                                     usable_vectors, width)
from tracewright.session import materialize

SCALE = 256


def best_of_tile(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, row) that hold each query's ``k`` best allowed scores, and all that tie with the last of them."""
    if scores.shape[1] > k:
        scores = np.where(allowed, scores, -GREATEST)
        allowed = allowed & (scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    return np.nonzero(allowed)


def nearest(vectors: DataFrame, queries: Column, k: int, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best other rows of every row where ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  A
    query with fewer than ``k`` other rows gets them all.
    """
    rows = materialize(usable_vectors(vectors), "vectors")

    def search(some_queries, some_rows):
        n = width(some_queries["vector"], some_rows["vector"])
        own, wanted = some_queries["query_id"].to_numpy(), np.floor(scale * matrix(some_queries["vector"], n))
        ids, stored = some_rows["vec_id"].to_numpy(), np.floor(scale * matrix(some_rows["vector"], n))
        lists = []
        for first in range(0, len(own), TILE_QUERIES):
            tile = slice(first, first + TILE_QUERIES)
            best = [np.zeros(0, np.int64)] * 3
            for start in range(0, len(ids), TILE_ROWS):
                there = slice(start, start + TILE_ROWS)
                scores = products(wanted[tile], stored[there])
                query, row = best_of_tile(scores, own[tile, None] != ids[there], k)
                best = [np.concatenate(x) for x in zip(best, (query, scores[query, row], ids[there][row]))]
                kept, _ = first_of_each(*best, k)
                best = [x[kept] for x in best]
            lists.append((own[tile][best[0]], *best[1:]))
        return dict(zip(("query_id", "score", "vec_id"), map(np.concatenate, zip(*lists))))

    found = best_rows(rows.where(queries).withColumnRenamed("vec_id", "query_id"), rows, ["query_id"], k, search,
                      "query_id long, vec_id long, score long")
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
