"""Petri net assembly: transitions, places, arcs and a per-log summary.

The net of a log has one transition per activity, a ``Start`` place with
one token feeding every start activity, an ``End`` place fed by every end
activity, and the maximal Alpha places between them.  All tables carry
``log_id``; element ids are numbered within each log in sorted order, so
they are the same on every run over the same input and never derived from
labels alone (an activity may itself be called ``Start``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.operators import relations, steps
from tracewright.operators.alpha import MAX_PLACES, alpha_places
from tracewright.operators.eventlog import EventLog
from tracewright.operators.steps import trace_relations
from tracewright.session import materialize

START, END, INNER = "start", "end", "inner"


def _kind_rank():
    return F.when(F.col("kind") == START, 0).when(F.col("kind") == END, 1).otherwise(2)


def _empty():
    return F.array().cast("array<string>")


SUMMARY_COLUMNS = ["start_activities", "end_activities", "inner_places",
                   "n_transitions", "n_places", "n_arcs"]


@dataclass
class AlphaNet:
    """The Alpha miner over an :class:`EventLog`; each table is a lazy DataFrame."""

    log: EventLog
    max_places: int = MAX_PLACES

    @cached_property
    def relations(self) -> DataFrame:
        """The log's :func:`trace_relations`, computed by one job and stored.

        Its size depends on the number of distinct activities per log, not on
        the number of events; every later step reads only this table.
        """
        return materialize(trace_relations(self.log), "relations")

    @cached_property
    def log_sizes(self) -> DataFrame:
        """(log_id, n_traces, n_events): every trace has one first activity, every event one activity."""
        def of(kind: str):
            return F.sum(F.when(F.col("kind") == kind, F.col("n"))).cast("bigint")

        return self.relations.groupBy("log_id").agg(of(steps.START).alias("n_traces"), of(steps.ACTIVITY).alias("n_events"))

    @cached_property
    def activities(self) -> DataFrame:
        """(log_id, activity, n_events)."""
        return self.relations.where(F.col("kind") == steps.ACTIVITY).select(
            "log_id", F.col("a").alias("activity"), F.col("n").alias("n_events"))

    @cached_property
    def follows(self) -> DataFrame:
        """(log_id, src, dst, n)."""
        return relations.directly_follows(self.relations)

    @cached_property
    def boundaries(self) -> DataFrame:
        """(log_id, activity, n_start, n_end)."""
        return relations.boundaries(self.relations)

    @cached_property
    def footprint(self) -> DataFrame:
        return relations.footprint(self.activities, self.follows)

    @cached_property
    def short_loops(self) -> DataFrame:
        """(log_id, loop_length, first, second, n)."""
        return relations.short_loops(self.relations)

    @cached_property
    def inner_places(self) -> DataFrame:
        """(log_id, inputs, outputs, label), checkpointed: later tables reuse it."""
        return materialize(alpha_places(self.activities, self.follows, self.max_places))

    @cached_property
    def transitions(self) -> DataFrame:
        """(log_id, activity, transition_id)."""
        w = Window.partitionBy("log_id").orderBy("activity")
        return self.activities.select(
            "log_id", "activity", F.concat(F.lit("t"), F.row_number().over(w).cast("string")).alias("transition_id"))

    @cached_property
    def places(self) -> DataFrame:
        """(log_id, place_id, kind, label, inputs, outputs, tokens)."""
        logs = self.activities.select("log_id").distinct()
        start = logs.select("log_id", F.lit(START).alias("kind"), F.lit("Start").alias("label"),
                            _empty().alias("inputs"), _empty().alias("outputs"), F.lit(1).alias("tokens"))
        end = logs.select("log_id", F.lit(END).alias("kind"), F.lit("End").alias("label"),
                          _empty().alias("inputs"), _empty().alias("outputs"), F.lit(0).alias("tokens"))
        inner = self.inner_places.select("log_id", F.lit(INNER).alias("kind"), "label", "inputs", "outputs",
                                         F.lit(0).alias("tokens"))
        allp = start.unionByName(end).unionByName(inner)
        w = Window.partitionBy("log_id").orderBy(_kind_rank(), "label", "inputs", "outputs")
        return allp.select("log_id", F.concat(F.lit("p"), F.row_number().over(w).cast("string")).alias("place_id"),
                           "kind", "label", "inputs", "outputs", "tokens")

    @cached_property
    def arcs(self) -> DataFrame:
        """(log_id, source_kind, source, target_kind, target, weight, source_id, target_id)."""
        p, t = self.places, self.transitions
        b = self.boundaries
        start = p.where(F.col("kind") == START).select("log_id", F.col("place_id").alias("pid"), F.col("label").alias("plabel"))
        end = p.where(F.col("kind") == END).select("log_id", F.col("place_id").alias("pid"), F.col("label").alias("plabel"))
        tt = t.select("log_id", "activity", F.col("transition_id").alias("tid"))
        inner = p.where(F.col("kind") == INNER)
        into = inner.select("log_id", "place_id", "label", F.explode("inputs").alias("activity"))
        outof = inner.select("log_id", "place_id", "label", F.explode("outputs").alias("activity"))

        def place_to_trans(df, pid, plabel):
            return df.join(tt, ["log_id", "activity"]).select(
                "log_id", F.lit("place").alias("source_kind"), F.col(plabel).alias("source"),
                F.lit("transition").alias("target_kind"), F.col("activity").alias("target"),
                F.col(pid).alias("source_id"), F.col("tid").alias("target_id"))

        def trans_to_place(df, pid, plabel):
            return df.join(tt, ["log_id", "activity"]).select(
                "log_id", F.lit("transition").alias("source_kind"), F.col("activity").alias("source"),
                F.lit("place").alias("target_kind"), F.col(plabel).alias("target"),
                F.col("tid").alias("source_id"), F.col(pid).alias("target_id"))

        starts = b.where(F.col("n_start") > 0).select("log_id", "activity").join(start, "log_id")
        ends = b.where(F.col("n_end") > 0).select("log_id", "activity").join(end, "log_id")
        arcs = (place_to_trans(starts, "pid", "plabel")
                .unionByName(trans_to_place(ends, "pid", "plabel"))
                .unionByName(trans_to_place(into, "place_id", "label"))
                .unionByName(place_to_trans(outof, "place_id", "label")))
        return arcs.withColumn("weight", F.lit(1))

    @cached_property
    def summary(self) -> DataFrame:
        """One row per log: boundary activities, sorted place labels and sizes."""
        b = self.boundaries.groupBy("log_id").agg(
            F.array_sort(F.collect_list(F.when(F.col("n_start") > 0, F.col("activity")))).alias("start_activities"),
            F.array_sort(F.collect_list(F.when(F.col("n_end") > 0, F.col("activity")))).alias("end_activities"),
            F.sum(F.when(F.col("n_start") > 0, 1).otherwise(0) + F.when(F.col("n_end") > 0, 1).otherwise(0)).alias("_nb"))
        pl = self.inner_places.groupBy("log_id").agg(
            F.array_sort(F.collect_list("label")).alias("inner_places"),
            F.sum(F.size("inputs") + F.size("outputs")).alias("_np"))
        acts = self.activities.groupBy("log_id").agg(F.count(F.lit(1)).alias("n_transitions"))
        j = acts.join(b, "log_id", "left").join(pl, "log_id", "left")
        return j.select(
            "log_id",
            F.coalesce("start_activities", _empty()).alias("start_activities"),
            F.coalesce("end_activities", _empty()).alias("end_activities"),
            F.coalesce("inner_places", _empty()).alias("inner_places"),
            F.col("n_transitions").cast("bigint").alias("n_transitions"),
            (F.size(F.coalesce("inner_places", _empty())) + 2).cast("bigint").alias("n_places"),
            (F.coalesce("_nb", F.lit(0)) + F.coalesce("_np", F.lit(0))).cast("bigint").alias("n_arcs"),
        )

    def write_tables(self, path: str) -> None:
        """Write the places, transitions and arcs tables, each keyed by log_id, to new folders below ``path``."""
        for name in ("places", "transitions", "arcs"):
            getattr(self, name).write.parquet(f"{path}/{name}")
