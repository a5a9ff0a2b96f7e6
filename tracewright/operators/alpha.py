"""Maximal places of the classic Alpha algorithm, as maximal cliques.

A place (A, B) needs ``a -> b`` for all of A x B and ``#`` inside A and
inside B (each member with itself too, so an activity that follows itself
is in no place).  Give every other activity an input vertex ``<a`` and an
output vertex ``>a``; join ``<a``-``<b`` and ``>a``-``>b`` when ``a # b``,
and ``<a``-``>b`` when ``a -> b``.  The places are then exactly the maximal
cliques that hold at least one causal edge, so no subset is ever enumerated.

Every maximal clique holding the causal edge (a, b) lies inside the common
neighbours of ``<a`` and ``>b``.  One row per causal edge folds over those
neighbours, keeping the maximal cliques seen so far (adding vertex v turns
each clique C into C and (C n N(v)) u {v}, then non-maximal ones go).  The
fold is one ``aggregate`` expression, so the whole search runs as a single
distributed plan, parallel over logs and causal edges.

The search knows activities by their number in the sorted names of their log,
from 1: ``<a`` is the number of a and ``>a`` its negative.  Lists of neighbours
grow with the square of the activities, so they must not hold names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions.text import place_label
from tracewright.session import materialize

# Default ceiling on the places of one log (and the cliques of one edge);
# beyond it mining fails and names the log instead of exhausting memory.
MAX_PLACES = 5000


def _maximal(cliques: Column) -> Column:
    """Distinct cliques that are not strictly inside another one."""
    return F.get(F.transform(F.array(F.array_distinct(cliques)), lambda u: F.filter(
        u, lambda c: ~F.exists(u, lambda d: (F.size(d) > F.size(c)) & (F.size(F.array_except(c, d)) == 0))
    )), 0)


def _fold(candidates: Column) -> Column:
    """Maximal cliques among ``candidates`` (array of struct(v, nv))."""
    empty = F.array(F.array().cast("array<int>"))
    return F.aggregate(
        candidates, empty,
        lambda acc, e: _maximal(F.concat(acc, F.transform(acc, lambda c: F.array_sort(F.array_union(
            F.filter(c, lambda x: F.array_contains(e["nv"], x)), F.array(e["v"])))))),
    )


def _side(vertices: Column, sign: int, names: Column) -> Column:
    """The sorted names of the input (1) or output (-1) vertices of a clique."""
    numbers = F.array_sort(F.transform(F.filter(vertices, lambda x: x * sign > 0), F.abs))
    return F.transform(numbers, lambda x: F.get(names, x - 1))


def _causal(f: DataFrame) -> DataFrame:
    """(log_id, src, dst): the causal edges among numbered activities that don't follow themselves."""
    loops = f.where(F.col("src") == F.col("dst"))

    reverse = f.select("log_id", F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (f.where(F.col("src") != F.col("dst"))
            .join(reverse, ["log_id", "src", "dst"], "left_anti")
            .join(loops.select("log_id", "src"), ["log_id", "src"], "left_anti")
            .join(loops.select("log_id", "dst"), ["log_id", "dst"], "left_anti"))


def neighbours(f: DataFrame, causal: DataFrame) -> DataFrame:
    """(log_id, v, nbrs): the vertices that can be in a place with each vertex.

    ``f`` and ``causal`` hold (log_id, src, dst), all steps and the causal ones.
    """
    related = f.select("log_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("w")).distinct()

    def unrelated(member: str, shared: str) -> DataFrame:
        # Only activities with a causal neighbour in common can be on one side of a place.
        one, other = (causal.select("log_id", shared, F.col(member).alias(name)) for name in ("u", "w"))
        return (one.join(other, ["log_id", shared]).where("u < w").select("log_id", "u", "w").distinct()
                .join(related, ["log_id", "u", "w"], "left_anti"))

    outputs = unrelated("dst", "src").select("log_id", *[(-F.col(c)).alias(c) for c in ("u", "w")])
    steps = causal.select("log_id", F.col("src").alias("u"), (-F.col("dst")).alias("w"))
    pairs = unrelated("src", "dst").unionByName(outputs).unionByName(steps)
    edges = pairs.select("log_id", F.explode(F.array(
        F.struct(F.col("u").alias("v"), F.col("w").alias("n")),
        F.struct(F.col("w").alias("v"), F.col("u").alias("n")))).alias("e")).select("log_id", "e.*")
    return edges.groupBy("log_id", "v").agg(F.collect_set("n").alias("nbrs"))


def alpha_places(acts: DataFrame, follows: DataFrame, max_places: int = MAX_PLACES) -> DataFrame:
    """(log_id, inputs, outputs, label) for every maximal Alpha place.

    ``acts`` holds (log_id, activity), ``follows`` (log_id, src, dst).
    """
    names = acts.groupBy("log_id").agg(F.array_sort(F.collect_set("activity")).alias("names"))
    f = materialize(follows.select("log_id", "src", "dst").distinct().join(names, "log_id").select(
        "log_id", *[F.array_position("names", F.col(c)).cast("int").alias(c) for c in ("src", "dst")]), "follows")
    causal = _causal(f)
    adj = neighbours(f, causal)
    seeds = causal.select("log_id", F.col("src").alias("a"), (-F.col("dst")).alias("b"))
    adj_a = adj.select("log_id", F.col("v").alias("a"), F.col("nbrs").alias("na"))
    adj_b = adj.select("log_id", F.col("v").alias("b"), F.col("nbrs").alias("nb"))
    seeds = (seeds.join(adj_a, ["log_id", "a"]).join(adj_b, ["log_id", "b"])
             .select("log_id", "a", "b", F.array_intersect("na", "nb").alias("common")))
    adj_c = adj.select("log_id", F.col("v").alias("c"), F.col("nbrs").alias("nc"))
    cand = (seeds.select("log_id", "a", "b", "common", F.explode_outer("common").alias("c"))
            .join(adj_c, ["log_id", "c"], "left")
            .groupBy("log_id", "a", "b").agg(F.collect_list(F.when(F.col("c").isNotNull(), F.struct(
                F.col("c").alias("v"), F.array_intersect("nc", "common").alias("nv")))).alias("cand")))

    limit_msg = F.concat(F.lit("Alpha places of log '"), F.col("log_id"),
                         F.lit(f"' exceed the limit of {max_places}"))
    cliques = cand.select("log_id", "a", "b", _fold(F.array_sort("cand")).alias("cliques"))
    cliques = cliques.select("log_id", "a", "b", F.when(F.size("cliques") > max_places, F.raise_error(limit_msg))
                             .otherwise(F.col("cliques")).alias("cliques"))
    members = cliques.select("log_id", F.explode("cliques").alias("k"), "a", "b").select(
        "log_id", F.concat("k", F.array("a", "b")).alias("k"))
    places = members.select("log_id", F.array_sort("k").alias("k")).distinct().join(names, "log_id").select(
        "log_id", _side(F.col("k"), 1, F.col("names")).alias("inputs"), _side(F.col("k"), -1, F.col("names")).alias("outputs"))
    per_log = F.count(F.lit(1)).over(Window.partitionBy("log_id"))
    label = F.when(per_log > max_places, F.raise_error(limit_msg)).otherwise(
        place_label(F.col("inputs"), F.col("outputs")))
    return places.select("log_id", "inputs", "outputs", label.alias("label"))
