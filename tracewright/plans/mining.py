"""Discovery jobs over the whole log-keyed logs: relations, places, nets,
documents and a per-log overview.  A log is all valid events of one key,
its traces in arrival (offset) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.operators import export, relations, tokens
from tracewright.operators.alpha import MAX_PLACES
from tracewright.operators.eventlog import EventLog
from tracewright.operators.net import SUMMARY_COLUMNS, AlphaNet
from tracewright.operators.steps import END, LOOP2, PAIR, START, trace_relations
from tracewright.operators.traces import assemble_traces
from tracewright.plans import inputs
from tracewright.session import run_dir, stored
from tracewright.sinks.files import write_keyed_files


def log_keyed_log(spark: SparkSession, folder: str) -> EventLog:
    return inputs.seq_log(inputs.log_events(spark, folder))


def log_keyed_net(spark: SparkSession, folder: str) -> AlphaNet:
    return AlphaNet(log_keyed_log(spark, folder))


def activities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct activities of each log with event and case counts."""
    return relations.activities(log_keyed_log(spark, folder))


def boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end activities of each log with trace counts."""
    return relations.boundaries(trace_relations(log_keyed_log(spark, folder), (START, END)))


def directly_follows(spark: SparkSession, folder: str) -> DataFrame:
    """How often each activity immediately follows another, per log."""
    return relations.directly_follows(trace_relations(log_keyed_log(spark, folder), (PAIR,)))


def footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Causal, reverse, parallel or unrelated, for every ordered activity pair."""
    return log_keyed_net(spark, folder).footprint


def alpha_places(spark: SparkSession, folder: str, max_places: int = MAX_PLACES) -> DataFrame:
    """Maximal Alpha places of each log; fails naming a log that has more than ``max_places``."""
    return AlphaNet(log_keyed_log(spark, folder), max_places).inner_places


def petri_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """One transition per activity of each mined net."""
    return log_keyed_net(spark, folder).transitions


def petri_places(spark: SparkSession, folder: str) -> DataFrame:
    """Start, End and inner places of each mined net."""
    return log_keyed_net(spark, folder).places.select("log_id", "kind", "label", "inputs", "outputs", "tokens")


def petri_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-weight arcs of each mined net, by place label and activity."""
    return log_keyed_net(spark, folder).arcs.select(
        "log_id", "source_kind", "source", "target_kind", "target", "weight")


def alpha_miner(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One summary row per mined net.

    The net's places, transitions and arcs are written as tables below
    ``out_path``, by default a fresh folder below the shared one.
    """
    net = log_keyed_net(spark, folder)
    net.write_tables(out_path or run_dir(spark, "alpha_miner"))
    return net.summary.select("log_id", *SUMMARY_COLUMNS)


def short_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Loops of length one and two, which the Alpha net cannot represent."""
    return relations.short_loops(trace_relations(log_keyed_log(spark, folder), (PAIR, LOOP2)))


def pnml_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One PNML document per log, also written as ``<log>.pnml`` below ``out_path``."""
    out = out_path or run_dir(spark, "pnml_export")
    docs = stored(export.pnml_documents(log_keyed_net(spark, folder)), f"{out}/documents")
    write_keyed_files(docs, f"{out}/files", "pnml")
    return docs


def dot_export(spark: SparkSession, folder: str) -> DataFrame:
    """One Graphviz DOT document per log."""
    return export.dot_documents(log_keyed_net(spark, folder))


def process_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard row per log: size, variety, time range and net shape."""
    events = inputs.log_events(spark, folder)
    net = AlphaNet(inputs.seq_log(events))
    sizes = events.groupBy("log_id").agg(
        F.countDistinct("case_id").alias("n_cases"), F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("activity").alias("n_activities"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    traces = assemble_traces(events, ["log_id", "case_id"], ["seq"])
    variants = traces.groupBy("log_id").agg(F.countDistinct("activities").alias("n_variants"))
    places = net.inner_places.groupBy("log_id").agg(F.count(F.lit(1)).alias("n_inner_places"))
    loops = net.short_loops.groupBy("log_id").agg(F.count(F.lit(1)).alias("n_short_loops"))
    j = sizes.join(variants, "log_id", "left").join(places, "log_id", "left").join(loops, "log_id", "left")
    return j.select("log_id", "n_cases", "n_events", F.coalesce("n_variants", F.lit(0)).alias("n_variants"),
                    "n_activities", F.coalesce("n_inner_places", F.lit(0)).cast("bigint").alias("n_inner_places"),
                    F.coalesce("n_short_loops", F.lit(0)).cast("bigint").alias("n_short_loops"),
                    "first_ts", "last_ts")


def _timed_log(spark: SparkSession, folder: str) -> EventLog:
    return EventLog(inputs.log_events(spark, folder).select("log_id", "case_id", "activity", "seq", "ts"))


def net_fitness(spark: SparkSession, folder: str) -> DataFrame:
    """How well each log's cases replay on the net mined from it."""
    log = log_keyed_log(spark, folder)
    return tokens.fitness(log, AlphaNet(log))


def net_waiting_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long tokens wait in each inner place of each log's net."""
    return tokens.waiting_times(_timed_log(spark, folder), log_keyed_net(spark, folder))


def variant_file_nets(spark: SparkSession, folder: str) -> DataFrame:
    """The net of each variant file, mined from its variant lines directly.

    Frequencies do not change an Alpha net, so every line with a count of at
    least one is one trace; no cases are expanded.
    """
    v = inputs.variants(spark, folder).where(F.col("n_cases") >= 1)
    ev = v.select("log_id", F.col("line_no").cast("string").alias("case_id"),
                  F.posexplode("activities").alias("seq", "activity"))
    net = AlphaNet(EventLog(ev.select("log_id", "case_id", "activity", "seq"), ("seq",)))
    return net.summary.select("log_id", *SUMMARY_COLUMNS)


def cohort_daily_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Directly-follows counts of the day-and-cohort logs of the shared events."""
    return relations.directly_follows(trace_relations(inputs.cohort_log(spark, folder), (PAIR,))).select("log_id", "src", "dst", "n")


def cohort_daily_places(spark: SparkSession, folder: str) -> DataFrame:
    """Inner Alpha places of every day-and-cohort log of the shared events."""
    return AlphaNet(inputs.cohort_log(spark, folder)).inner_places.select("log_id", "label")
