"""Ordering relations of logs: activities, boundaries, directly-follows,
footprint and short loops.  Their size depends on the number of distinct
activities, not on the number of events, so everything after them is small.

Except for :func:`activities`, they take the rows of
:func:`~tracewright.operators.steps.trace_relations`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.operators.eventlog import EventLog
from tracewright.operators.steps import END, LOOP2, PAIR, START

CAUSAL, REVERSE, PARALLEL, UNRELATED = "->", "<-", "||", "#"


def activities(log: EventLog) -> DataFrame:
    """(log_id, activity, n_events, n_cases): the event classes of each log."""
    return log.with_multiplicity().groupBy("log_id", "activity").agg(
        F.sum("m").alias("n_events"), F.countDistinct("case_id").alias("n_cases"))


def boundaries(relations: DataFrame) -> DataFrame:
    """(log_id, activity, n_start, n_end): first and last activities of traces."""
    def of(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).cast("long")

    return (relations.where(F.col("kind").isin(START, END)).groupBy("log_id", F.col("a").alias("activity"))
            .agg(of(START).alias("n_start"), of(END).alias("n_end")))


def directly_follows(relations: DataFrame) -> DataFrame:
    """(log_id, src, dst, n): how often dst comes right after src."""
    return relations.where(F.col("kind") == PAIR).select("log_id", F.col("a").alias("src"), F.col("b").alias("dst"), "n")


def footprint(acts: DataFrame, follows: DataFrame) -> DataFrame:
    """(log_id, a, b, relation) for every ordered pair of a log's activities."""
    names = acts.select("log_id", "activity").distinct()
    pairs = names.select("log_id", F.col("activity").alias("a")).join(
        names.select("log_id", F.col("activity").alias("b")), "log_id")
    fw = follows.select("log_id", F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(True).alias("ab"))
    bw = follows.select("log_id", F.col("dst").alias("a"), F.col("src").alias("b"), F.lit(True).alias("ba"))
    j = pairs.join(fw, ["log_id", "a", "b"], "left").join(bw, ["log_id", "a", "b"], "left")
    ab, ba = F.col("ab").isNotNull(), F.col("ba").isNotNull()
    rel = (F.when(ab & ba, F.lit(PARALLEL)).when(ab, F.lit(CAUSAL))
           .when(ba, F.lit(REVERSE)).otherwise(F.lit(UNRELATED)))
    return j.select("log_id", "a", "b", rel.alias("relation"))


def short_loops(relations: DataFrame) -> DataFrame:
    """(log_id, loop_length, first, second, n): loops of length one and two."""
    one = (F.col("kind") == PAIR) & (F.col("a") == F.col("b"))
    return relations.where(one | (F.col("kind") == LOOP2)).select(
        "log_id", F.when(one, 1).otherwise(2).alias("loop_length"), F.col("a").alias("first"), F.col("b").alias("second"), "n")
