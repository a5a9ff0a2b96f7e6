"""Relations between the events of traces, counted without whole traces.

Directly-follows pairs, length-two loops and the first and last activity of
each trace only look at neighbouring events.  Each trace is cut into buckets
along its order.  One window finds the neighbours inside a bucket, and its rows
are counted at once, so nothing of the events' number is ever stored.  The first
and last event of each bucket pass through uncounted; a second window over
them, two rows per case and bucket, finds what crosses bucket edges.  No task
ever holds more than one bucket of one trace, so a single huge case spreads
over as many tasks as it has buckets.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewright.operators.eventlog import EventLog

#: Kinds of relation: an activity's events, a then b, a loop of length two, first and last activities of traces.
ACTIVITY, PAIR, LOOP2, START, END = "act", "df", "l2", "start", "end"
_EDGE = "edge"


def _item(kind: str, a: Column, b: Column | None = None, n: Column | None = None, side: int | None = None) -> Column:
    none = F.lit(None)
    return F.struct(F.lit(kind).alias("kind"), a.alias("a"), (none.cast("string") if b is None else b).alias("b"),
                    (F.lit(1) if n is None else n).cast("long").alias("n"), F.lit(side).cast("int").alias("side"))


def _loop(x: Column, y: Column, z: Column, known: Column | None = None) -> Column:
    """The loop of a stretch ``x y x`` with x != y, else an item without activities."""
    hit = (x == z) & (x != y) if known is None else (x == z) & (x != y) & known
    return _item(LOOP2, F.when(hit, F.least(x, y)), F.when(hit, F.greatest(x, y)))


def _whole_trace_relations(log: EventLog) -> DataFrame:
    """All relations of traces that lie whole in one task: only their counts are shuffled, and not even these for whole logs."""
    trace = Window.partitionBy(*log.dealt_by, "log_id").orderBy(*log.order)
    near = log.events.select("log_id", *log.logs_by, "activity", F.lag("activity").over(trace).alias("_before"),
                             F.lead("activity").over(trace).alias("_after"), F.lead("activity", 2).over(trace).alias("_then"))
    here, before, after, then = (F.col(c) for c in ("activity", "_before", "_after", "_then"))
    none, loop = F.lit(None).cast("string"), (here == then) & (here != after)

    def item(a: Column, b: Column, **counts: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"), *[
            F.coalesce(counts.get(kind, F.lit(0)).cast("long"), F.lit(0)).alias(kind) for kind in (ACTIVITY, PAIR, LOOP2, START, END)])

    # One row per activity has its events, first and last ones; one per pair, its steps and loops.
    found = near.select("log_id", *log.logs_by, F.explode(F.array(
        item(here, none, **{ACTIVITY: F.lit(1), START: before.isNull(), END: after.isNull()}),
        item(F.when(after.isNotNull(), here), after, **{PAIR: F.lit(1)}),
        item(F.when(loop, F.least(here, after)), F.greatest(here, after), **{LOOP2: F.lit(1)}))).alias("i")).where("i.a is not null")
    kinds = (ACTIVITY, PAIR, LOOP2, START, END)
    counted = found.groupBy(*log.logs_by, "log_id", "i.a", "i.b").agg(*[F.sum(f"i.{kind}").alias(kind) for kind in kinds])
    return counted.select("log_id", "a", "b", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("n")) for kind in kinds])).alias("i")).where("i.n > 0").select(
        "log_id", "i.kind", "a", "b", "i.n")


def trace_relations(log: EventLog, kinds: tuple[str, ...] = (ACTIVITY, PAIR, LOOP2, START, END)) -> DataFrame:
    """(log_id, kind, a, b, n): how often each relation of the given ``kinds`` occurs in the traces of a log.

    ``b`` is null for activities and for first and last ones.  A loop of length
    two has its activities in order of their names.
    """
    copies = "m" in log.events.columns  # rows may stand for several identical events
    if log.logs_by:
        whole = replace(log, events=log.events.where("not split").repartition(*log.logs_by))
        split = EventLog(log.events.where("split"), log.order, log.bucket)
        return _whole_trace_relations(whole).where(F.col("kind").isin(*kinds)).unionByName(trace_relations(split, kinds))
    if log.dealt_by and not copies:
        return _whole_trace_relations(log).where(F.col("kind").isin(*kinds))
    bucket = Window.partitionBy("log_id", "case_id", "_b").orderBy(*log.order)
    m = F.col("m") if copies else F.lit(1)
    here, before, after = F.col("activity"), F.col("_before"), F.col("_after")
    near = log.events.withColumn("_b", log.bucket_col()).select(
        "log_id", "case_id", "_b", "activity", m.alias("m"), F.lag("activity").over(bucket).alias("_before"),
        F.lead("activity").over(bucket).alias("_after"), F.lead("activity", 2).over(bucket).alias("_then"),
        *([F.lead("m").over(bucket).alias("_after_m")] if copies else []))

    repeated = F.col("m") > 1
    items = {
        ACTIVITY: [_item(ACTIVITY, here, n=F.col("m"))],
        PAIR: [_item(PAIR, F.when(after.isNotNull(), here), after),
               *([_item(PAIR, F.when(repeated, here), here, F.col("m") - 1)] if copies else [])],
        LOOP2: [_loop(here, after, F.col("_then"), F.col("_after_m") == 1 if copies else None)],
    }
    if set(kinds) - {ACTIVITY}:  # an edge event with its neighbour inside the bucket
        items[_EDGE] = [_item(_EDGE, F.when(before.isNull(), here), F.when(repeated, here).otherwise(after), side=0),
                        _item(_EDGE, F.when(after.isNull(), here), F.when(repeated, here).otherwise(before), side=1)]
    found = near.select("log_id", "case_id", "_b", F.explode(F.array(
        *[item for kind, some in items.items() if kind in (*kinds, _EDGE) for item in some])).alias("i")).where("i.a is not null")
    edge = F.col("i.kind") == _EDGE
    counted = found.groupBy("log_id", "i.kind", "i.a", "i.b", "i.side", F.when(edge, F.col("case_id")).alias("case_id"),
                            F.when(edge, F.col("_b")).alias("_b")).agg(F.sum("i.n").alias("n"))
    if _EDGE not in items:
        return counted.select("log_id", "kind", "a", "b", "n")

    # Each bucket has its first event (side 0), then its last one (side 1); other rows stand alone.
    edge, first = F.col("kind") == _EDGE, F.col("side") == 0
    case = Window.partitionBy("log_id", "kind", "case_id", F.when(~edge, F.col("a"))).orderBy("_b", "side")
    ordered = counted.select("*", F.lag("side").over(case).alias("_previous"), *[
        F.lead(c, k).over(case).alias(f"_{c}{k}") for c, k in (("a", 1), ("b", 1), ("a", 3))])
    a, b, next_a, next_b = (F.col(c) for c in ("a", "b", "_a1", "_b1"))
    last = F.when(edge & ~first, a)  # the last event of a bucket; next_a is the first of the next bucket
    crossing = {
        PAIR: [_item(PAIR, F.when(next_a.isNotNull(), last), next_a)],
        LOOP2: [_loop(b, last, next_a), _loop(last, next_a, next_b),
                _loop(last, next_a, F.col("_a3"), next_b.isNull())],  # the next bucket has a single event
        START: [_item(START, F.when(edge & first & F.col("_previous").isNull(), a))],
        END: [_item(END, F.when(next_a.isNull(), last))],
    }
    whole = F.struct(F.when(edge, F.lit(None)).otherwise(F.col("kind")).alias("kind"), F.when(~edge, a).alias("a"), "b", "n",
                     F.lit(None).cast("int").alias("side"))
    return (ordered.select("log_id", F.explode(F.array(whole, *[item for kind, some in crossing.items() if kind in kinds
                                                                for item in some])).alias("i")).where("i.a is not null")
            .groupBy("log_id", "i.kind", "i.a", "i.b").agg(F.sum("i.n").alias("n")))
