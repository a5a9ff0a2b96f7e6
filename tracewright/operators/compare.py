"""Comparing nets by what they say, whatever their ids, order and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def net_items(elements: DataFrame) -> DataFrame:
    """``key, kind, label, detail`` of every place, transition and arc of nets read from documents.

    ``detail`` is a place's tokens.  An arc is named by the labels of its two
    ends, and its kind says which end is the place.  An absent label is ''.
    """
    label = F.coalesce("label", F.lit("")).alias("label")
    nodes = elements.where("element != 'arc'").select("key", "element", "element_id", label, "tokens")
    sources = nodes.select("key", F.col("element_id").alias("source"), F.col("element").alias("kind"), "label")
    targets = nodes.select("key", F.col("element_id").alias("target"), F.col("label").alias("detail"))
    arcs = elements.where("element = 'arc'").select("key", "source", "target")
    return (nodes.select("key", F.col("element").alias("kind"), "label", F.coalesce(F.col("tokens").cast("string"), F.lit("")).alias("detail"))
            .unionByName(arcs.join(sources, ["key", "source"]).join(targets, ["key", "target"])
                         .select("key", F.concat(F.lit("arc from "), "kind").alias("kind"), "label", "detail")))


def net_differences(new: DataFrame, old: DataFrame) -> DataFrame:
    """How the ``new`` net of each key differs from the ``old`` one; a key that one side lacks has an empty net there.

    ``key, same, missing_activities, extra_activities, missing_places,
    extra_places``.  Nets are the same if they hold the same items equally
    often.  Missing labels are only in the new net, extra ones only in the old.
    """
    sides = (net_items(new).select("*", F.lit(1).alias("new"), F.lit(0).alias("old"))
             .unionByName(net_items(old).select("*", F.lit(0).alias("new"), F.lit(1).alias("old"))))
    items = sides.groupBy("key", "kind", "label", "detail").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    labels = items.groupBy("key", "kind", "label").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"), F.every(F.col("new") == F.col("old")).alias("same"))

    def only(kind: str, here: str, there: str):
        found = (F.col("kind") == kind) & (F.col(here) > 0) & (F.col(there) == 0)
        return F.array_sort(F.collect_list(F.when(found, F.col("label"))))

    return labels.groupBy("key").agg(
        F.every("same").alias("same"),
        only("transition", "new", "old").alias("missing_activities"), only("transition", "old", "new").alias("extra_activities"),
        only("place", "new", "old").alias("missing_places"), only("place", "old", "new").alias("extra_places"))
