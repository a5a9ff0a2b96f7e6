"""Searching all vectors with many query vectors, in bounded groups.

Queries and rows are dealt into groups by a hash of their ids.  Every group of
queries meets every group of rows in one task, so no task's memory grows with
the table.  A task returns the best rows of its group for each query, and these
short lists are merged as a tree.

Scores are inner products of whole numbers and exact: a component x counts as
floor(scale * x).  A score that 64 bits cannot hold counts as the nearest number
that they can.  Shorter vectors are filled up with zeros.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.llm.tables import arrow_schema

#: Most queries and rows of a group, up to the unevenness of a hash.  Small tables get up to ``GROUPS`` smaller groups.
GROUP_QUERIES, GROUP_ROWS = 8192, 32768
GROUPS, LEAST_ROWS = 64, 1024
#: Queries and rows whose products are held at once.
TILE_QUERIES, TILE_ROWS = 256, 4096
#: Lists that one step of the tree merges.
FAN = 16
#: Whole numbers up to this size are exact as floating-point numbers.
EXACT = float(1 << 53)
GREATEST = (1 << 63) - 1


def usable_vectors(vectors: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """``vec_id, vector`` and ``columns`` of the rows that can be scored.

    Rows with a null id, a null vector, a null in ``columns`` or a null or
    non-finite component are left out.  Of rows that repeat an id, the one with
    the smallest vector counts; they are combined before any shuffle.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite).dropna(subset=["vec_id", *columns])
    one = F.min(F.struct(F.col("embedding").cast("array<double>").alias("vector"), *columns)).alias("one")
    return rows.groupBy("vec_id").agg(one).select("vec_id", "one.*")


def best_rows(queries: DataFrame, rows: DataFrame, keys: list[str], k: int,
              search: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """The ``k`` best rows of every query with their ``rank``: highest ``score`` first, ties by ``vec_id``.

    ``search`` finds them for one group of queries and one group of rows, and
    returns columns of ``schema``, which names ``keys``, ``vec_id`` and
    ``score``.  ``keys`` identify a query; the first one deals queries out.
    """
    queries = queries.select([F.col(c).alias(c) for c in queries.columns])  # columns of its own, if made from rows
    n_queries, n_rows = queries.count(), rows.count()
    across = max(1, math.ceil(n_queries / GROUP_QUERIES))
    along = parts = max(1, min(GROUPS, n_rows // LEAST_ROWS), math.ceil(n_rows / GROUP_ROWS))

    def dealt(df, by, own, groups, other, others):
        return (df.withColumn(own, F.pmod(F.xxhash64(by), F.lit(groups)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("across", "along"))

    none = arrow_schema(rows.sparkSession, f"{schema}, along int").empty_table()

    def run(key, some_queries, some_rows):
        if not some_queries.num_rows or not some_rows.num_rows:
            return none
        found = search(some_queries, some_rows)
        found["along"] = np.full(len(found["score"]), key[1].as_py())
        return pa.table([pa.array(found[f.name], f.type) for f in none.schema], schema=none.schema)

    lists = (dealt(queries, keys[0], "across", across, "along", along)
             .cogroup(dealt(rows, "vec_id", "along", along, "across", across))
             .applyInArrow(run, f"{schema}, along int"))
    while True:
        parts = math.ceil(parts / FAN)
        lists = lists.withColumn("along", F.floor(F.col("along") / FAN).cast("int"))
        order = Window.partitionBy(*keys, "along").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if parts == 1:
            return lists.drop("along")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists as the rows of a matrix, filled up with zeros."""
    lists = column.combine_chunks()
    filled = np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]
    out = np.zeros(filled.shape)
    out[filled] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def width(*columns: pa.ChunkedArray) -> int:
    """The length of the longest list."""
    return max(pc.max(pc.list_value_length(column)).as_py() or 0 for column in columns)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, which hold whole numbers, as 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -GREATEST, GREATEST).astype(np.int64)


def first_of_each(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` best entries of each query, by query and rank, and their ranks from 0."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return order[rank < k], rank[rank < k]
