"""Order-dependent scans over a topic partition, split into parallel buckets.

Day runs, idle runs and late records depend on each row's predecessor in
arrival order within a topic partition, and run numbers are a prefix count
over that order.  One topic partition can hold a large share of all rows,
so instead of one window per partition the rows are cut into buckets of
the order column: neighbours and running values are computed inside each
bucket, and a small per-bucket summary, scanned in bucket order, carries
values across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewright.operators.eventlog import BUCKET_SPAN


def _bucketed(df: DataFrame, order: str, span: int) -> DataFrame:
    return df.withColumn("_b", F.floor(F.col(order) / F.lit(span)))


def with_previous(df: DataFrame, group: list[str], order: str, cols: list[str],
                  span: int = BUCKET_SPAN) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: its value on the previous row of the group."""
    b = _bucketed(df, order, span)
    w = Window.partitionBy(*group, "_b").orderBy(order)
    r = b.select("*", F.row_number().over(w).alias("_rn"),
                 *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols])
    last = r.groupBy(*group, "_b").agg(*[F.max_by(c, order).alias(f"_last_{c}") for c in cols])
    ws = Window.partitionBy(*group).orderBy("_b")
    carry = last.select(*group, "_b", *[F.lag(f"_last_{c}").over(ws).alias(f"_carry_{c}") for c in cols])
    j = r.join(carry, [*group, "_b"], "left")
    prev = [F.when(F.col("_rn") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in cols]
    return j.select(*df.columns, "_b", *prev)


def running_count(df: DataFrame, group: list[str], order: str, flag: Column, name: str) -> DataFrame:
    """Add ``name`` = number of rows up to and including this one where ``flag`` holds.

    ``df`` must carry the bucket column ``_b`` (see :func:`with_previous`).
    """
    w = Window.partitionBy(*group, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    r = df.withColumn("_f", flag.cast("long")).withColumn("_cum", F.sum("_f").over(w))
    per_bucket = r.groupBy(*group, "_b").agg(F.sum("_f").alias("_nf"))
    ws = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*group, "_b", F.coalesce(F.sum("_nf").over(ws), F.lit(0)).alias("_before"))
    return (r.join(before, [*group, "_b"], "left")
            .withColumn(name, F.col("_before") + F.col("_cum")).drop("_f", "_cum", "_before"))


def bucket_runs(df: DataFrame, group: list[str], order: str, col: str, span: int = BUCKET_SPAN) -> DataFrame:
    """Each row once, with its bucket ``_b`` and ``_run``: how often ``col`` has changed in the bucket so far.

    Rows without ``col`` change nothing.  One shuffle serves to drop copies, to order the rows and to count.
    """
    dealt = _bucketed(df, order, span).repartition(*group, "_b").distinct()
    rows = Window.partitionBy(*group, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = F.last(col, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, -1))
    changed = dealt.withColumn("_changed", F.coalesce(F.col(col) != before, F.lit(False)).cast("long"))
    return changed.withColumn("_run", F.sum("_changed").over(rows)).drop("_changed")


def running(df: DataFrame, group: list[str], order: list[str], kind: str, **values: Column) -> DataFrame:
    """Add the running ``sum`` or ``min`` of each of ``values`` up to and including each row of its group.

    ``df`` must carry the bucket column ``_b``, which must not fall along ``order``.
    """
    combine = {"sum": F.sum, "min": F.min}[kind]
    so_far = Window.partitionBy(*group, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = df.groupBy(*group, "_b").agg(*[combine(v).alias(name) for name, v in values.items()])
    carried = whole.select(*[F.col(c).alias(f"_of_{c}") for c in (*group, "_b")],
                           *[combine(name).over(earlier).alias(f"_before_{name}") for name in values])
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*group, "_b")]
    inside = df.select("*", *[combine(v).over(so_far).alias(name) for name, v in values.items()])

    def joined(name: str) -> Column:
        before, here = F.col(f"_before_{name}"), F.col(name)
        return F.least(before, here) if kind == "min" else F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0))

    return inside.join(carried, same).select(*df.columns, *[joined(name).alias(name) for name in values])


def running_max_before(df: DataFrame, group: list[str], order: str, col: str, name: str,
                       span: int = BUCKET_SPAN) -> DataFrame:
    """Add ``name`` = greatest ``col`` over all earlier rows of the group (null for the first)."""
    b = _bucketed(df, order, span)
    w = Window.partitionBy(*group, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    r = b.withColumn("_inner", F.max(col).over(w))
    per_bucket = r.groupBy(*group, "_b").agg(F.max(col).alias("_bmax"))
    ws = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*group, "_b", F.max("_bmax").over(ws).alias("_carry"))
    j = r.join(before, [*group, "_b"], "left")
    seen = F.greatest(F.col("_inner"), F.col("_carry"))
    return j.select(*df.columns, seen.alias(name))


def sequence_numbers(df: DataFrame, group: list[str], order: list[str], bucket: Column, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group in ``order``, with no gaps.

    ``bucket`` must be monotone in ``order``; rows are numbered inside each
    (group, bucket) and shifted by the sizes of the earlier buckets, so a
    large group is numbered by many tasks.
    """
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*group, "_b").orderBy(*order)
    r = b.withColumn("_rn", F.row_number().over(w))
    sizes = r.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*group, "_b", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    return (r.join(before, [*group, "_b"], "left")
            .withColumn(name, (F.col("_before") + F.col("_rn")).cast("bigint"))
            .drop("_b", "_rn", "_before"))
