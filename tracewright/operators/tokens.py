"""Replaying traces on a net by counting tokens.

Every event takes a token from each place before its activity and puts one into
each place after it.  A place's tokens depend on nothing but the events around
it, so each place of a case is replayed on its own: with +1 for a token put
and -1 for one taken, the tokens missing are how far the running sum falls below
zero.  Running sums are taken per bucket of a trace and joined at bucket edges
from one row per bucket, so a long case spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.operators.eventlog import EventLog
from tracewright.operators.net import END, INNER, START, AlphaNet
from tracewright.operators.sequence import running

PLACE = ["log_id", "case_id", "place_id"]


def token_moves(log: EventLog, net: AlphaNet, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per event and place beside its activity, with ``move`` +1 or -1, the trace's order columns and ``_b``."""
    into = F.col("target_kind") == "place"
    beside = net.arcs.select("log_id", F.when(into, F.col("source")).otherwise(F.col("target")).alias("activity"),
                             F.when(into, F.col("target_id")).otherwise(F.col("source_id")).alias("place_id"),
                             F.when(into, 1).otherwise(-1).alias("move"))
    events = log.events.withColumn("_b", log.bucket_col())
    return events.join(beside, ["log_id", "activity"]).select(*PLACE, "_b", *log.order, "move", *columns)


def replayed_places(log: EventLog, net: AlphaNet) -> DataFrame:
    """(log_id, case_id, place_id, produced, consumed, missing, remaining) for every place that a case touches.

    Start holds a token before the first event, and one is taken from End after
    the last.  A token that is lacking is supplied: it counts as missing, not as produced.
    """
    so_far = Window.partitionBy(*PLACE, "_b").orderBy(*log.order).rowsBetween(Window.unboundedPreceding, 0)
    buckets = token_moves(log, net).withColumn("level", F.sum("move").over(so_far)).groupBy(*PLACE, "_b").agg(
        F.count_if(F.col("move") > 0).alias("puts"), F.count_if(F.col("move") < 0).alias("takes"), F.min("level").alias("lowest"))
    earlier = Window.partitionBy(*PLACE).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum(F.col("puts") - F.col("takes")).over(earlier), F.lit(0))
    places = buckets.withColumn("lowest", carried + F.col("lowest")).groupBy(*PLACE).agg(
        F.sum("puts").alias("puts"), F.sum("takes").alias("takes"), F.min("lowest").alias("lowest"))

    kinds = net.places.select("log_id", "place_id", (F.col("kind") == START).cast("long").alias("first"),
                              (F.col("kind") == END).cast("long").alias("last"))
    ends = places.join(kinds, ["log_id", "place_id"]).select(
        *PLACE, (F.col("puts") + F.col("first")).alias("produced"), (F.col("takes") + F.col("last")).alias("consumed"),
        (F.col("lowest") + F.col("first")).alias("lowest"))
    left = F.col("produced") - F.col("consumed")
    return ends.withColumn("missing", F.greatest(F.lit(0), -F.least("lowest", left))).select(
        *PLACE, "produced", "consumed", "missing", (left + F.col("missing")).alias("remaining"))


def fitness(log: EventLog, net: AlphaNet) -> DataFrame:
    """One row per log: cases, cases that fit the net exactly, token counts and the fitness from 0 to 1."""
    counts = ["produced", "consumed", "missing", "remaining"]
    cases = replayed_places(log, net).groupBy("log_id", "case_id").agg(*[F.sum(c).alias(c) for c in counts])
    logs = cases.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_cases"), F.count_if((F.col("missing") == 0) & (F.col("remaining") == 0)).alias("n_fitting"),
        *[F.sum(c).alias(c) for c in counts])
    return logs.withColumn("fitness", (1 - F.col("missing") / F.col("consumed")) / 2 + (1 - F.col("remaining") / F.col("produced")) / 2)


def waiting_times(log: EventLog, net: AlphaNet) -> DataFrame:
    """How long tokens lie in each inner place: (log_id, inputs, outputs, label, n_waits, n_missing, n_remaining, median_ms, p90_ms).

    ``log`` must carry ``ts``.  An event takes the token that has lain there
    longest, so the n-th token put goes to the n-th event that finds one.  A wait
    is negative where payload times run backwards; percentiles are waits that occur.
    """
    inner = net.places.where(F.col("kind") == INNER).select("log_id", "place_id", "inputs", "outputs", "label")
    moves = token_moves(log, net, ("ts",)).join(inner.select("log_id", "place_id"), ["log_id", "place_id"], "left_semi")
    put, order = F.col("move") > 0, list(log.order)
    level = running(running(moves, PLACE, order, "sum", puts=put.cast("long"), takes=(~put).cast("long")),
                    PLACE, order, "min", lowest=F.col("puts") - F.col("takes"))
    # Taking events that found nothing carry the number of the token taken before them, so the first of a number takes it.
    token = F.when(put, F.col("puts")).otherwise(F.col("takes") + F.least(F.lit(0), "lowest"))
    tokens = level.groupBy(*PLACE, token.alias("token")).agg(
        F.min(F.when(put, F.unix_millis("ts"))).alias("put"), F.count_if(~put).alias("takes"),
        F.min(F.when(~put, F.struct(*order, F.unix_millis("ts").alias("ms")))).alias("taken"))

    # Equal waits are counted before they are ranked, and ranks are taken minute by minute of waiting.
    place = ["log_id", "place_id"]
    waits = tokens.groupBy(*place, (F.col("taken.ms") - F.col("put")).alias("wait")).agg(
        F.count("put").alias("puts"), F.sum("takes").alias("takes"), F.count(F.col("taken.ms") - F.col("put")).alias("n"))
    ranked = running(waits.withColumn("_b", F.floor(F.col("wait") / 60_000)), place, ["wait"], "sum", rank=F.col("n"))
    totals = waits.groupBy(*place).agg(*[F.sum(c).alias(f"all_{c}") for c in ("puts", "takes", "n")])

    def percentile(share: int):
        return F.min(F.when(F.col("rank") * 100 >= F.col("all_n") * share, F.col("wait")))

    found = ranked.join(totals, place).groupBy(*place, "all_puts", "all_takes", "all_n").agg(
        percentile(50).alias("median_ms"), percentile(90).alias("p90_ms"))
    return inner.join(found, place).select(
        "log_id", "inputs", "outputs", "label", F.col("all_n").alias("n_waits"), (F.col("all_takes") - F.col("all_n")).alias("n_missing"),
        (F.col("all_puts") - F.col("all_n")).alias("n_remaining"), "median_ms", "p90_ms")
