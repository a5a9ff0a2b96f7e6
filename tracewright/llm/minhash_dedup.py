"""Near-duplicate groups by circulant MinHash, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles (ASCII letters in
lower case; fewer words make one shingle; no words make none).  Two documents
are linked when 100 * |A and B| >= 75 * |A or B|, and groups are the
connected components of links.

Circulant MinHash (Li and Li, 2022) takes all signature coordinates from two
permutations of the hash universe: the first mixes the set, and coordinate k
is the least value of the second one after the set is shifted by k.  Bands of
coordinates then bring likely links together.

No step writes all pairs of a group:

* Documents with the same set are one class, and only one of them goes on.
* Every document is first compared with one other, the most central of its band
  buckets.  That links most groups.
* Buckets that still hold several components are gathered by their most central
  member and cut into blocks of bounded size.  A task compares the sets of two
  blocks and returns only links that join components.  Members of a gathering's
  largest component aren't compared with each other.

A null text counts as empty.  Documents without words are linked with nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tracewright.llm.components import components
from tracewright.llm.tables import map_slices, read_table, texts
from tracewright.session import materialize

#: A side of at most this many ids (about 60 MB in memory) is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Documents and shingles that a block holds on average; they bound the memory of the task that compares two blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1_000, 500_000


@dataclass(frozen=True)
class Settings:
    shingle: int = 5
    percent: int = 75
    #: At similarity 0.75 a pair misses all 32 bands of 4 coordinates five times in a million.
    bands: int = 32
    rows: int = 4


def shingles(text: str, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's n-word shingles."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    n = min(n, len(words))
    values = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    rolling = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + values[i:len(words) - n + 1 + i]
    rolling ^= rolling >> np.uint64(31)
    rolling *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(rolling)


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: ``size`` coordinates from two permutations of the 32-bit numbers."""
    first = (hashes >> np.uint64(32)).astype(np.uint32)
    first *= np.uint32(0x85EBCA6B)
    first ^= first >> np.uint32(15)
    first *= np.uint32(0xC2B2AE35)
    shifts, least = np.arange(size, dtype=np.uint32)[:, None], np.full(size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(first), 512):
        second = first[None, start:start + 512] + shifts
        second *= np.uint32(0x9E3779B1)
        second ^= second >> np.uint32(16)
        second *= np.uint32(0x7FEB352D)
        second ^= second >> np.uint32(15)
        second *= np.uint32(0x846CA68B)
        np.minimum(least, second.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray, rows: int) -> list[int]:
    """One 64-bit number for each band of ``rows`` coordinates; the band's place is part of it."""
    return [xxh3_64_intdigest(least[i:i + rows].tobytes(), i) - (1 << 63) for i in range(0, len(least), rows)]


def signatures(docs: DataFrame, settings: Settings) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands``; ``set_id`` is a digest of the whole set."""
    def make():
        def run(cols):
            sets = [shingles(text, settings.shingle) for text in cols["text"]]
            return {"doc_id": cols["doc_id"], "n_shingles": list(map(len, sets)),
                    "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bands": [band_keys(signature(s, settings.bands * settings.rows), settings.rows) for s in sets]}
        return run

    return map_slices(texts(docs), make, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def near_groups(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document."""
    signed = materialize(signatures(docs, settings), "signatures")
    with_words = signed.where("n_shingles > 0").groupBy("set_id")
    banded = materialize(with_words.agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
                         .select("id", F.explode("bands").alias("bucket")), "bands")
    # Most buckets have one member and are left behind here.
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(banded.join(shared, "bucket"), "met")
    # The text that others were copied from shares buckets with most of them; copies meet each other less often.
    central = met.groupBy("id").agg(F.sum("n").alias("central"))
    buckets = materialize(met.drop("n").join(central, "id"), "buckets")

    sets = _sets(docs, buckets.select(F.col("id").alias("doc_id")).distinct(), settings)
    links = _links_to_centres(buckets, sets, settings)
    links = materialize(links.unionByName(_links_in_blocks(buckets, components(links), sets, settings)), "links")
    groups = components(links)

    # The smallest id of a component is that of its smallest class.
    least = groups.groupBy("component").agg(F.min("node").alias("component_id"))
    of_class = (with_words.agg(F.min("doc_id").alias("id"))
                .join(groups.withColumnRenamed("node", "id"), "id", "left").join(least, "component", "left")
                .select("set_id", F.coalesce("component_id", "id").alias("component_id")))
    out = signed.select("doc_id", "n_shingles", "set_id").join(of_class, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _sets(docs: DataFrame, ids: DataFrame, settings: Settings) -> DataFrame:
    """``id, size, shingles``: the full sets of some documents."""
    ids = materialize(ids, "ids")
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)

    def make():
        def run(cols):
            sets = [shingles(text, settings.shingle) for text in cols["text"]]
            return {"id": cols["doc_id"], "size": list(map(len, sets)), "shingles": [s.tobytes() for s in sets]}
        return run

    return materialize(map_slices(texts(docs.join(ids, "doc_id", "left_semi")), make,
                                  "id long, size long, shingles binary"), "sets")


def _centre():
    return F.max(F.struct("central", "id")).alias("centre")


def _links_to_centres(buckets: DataFrame, sets: DataFrame, settings: Settings) -> DataFrame:
    """Links of documents with the most central member of all their buckets."""
    pairs = (buckets.join(buckets.groupBy("bucket").agg(_centre()), "bucket").where("id != centre.id")
             .groupBy(F.col("id").alias("b")).agg(F.max("centre").alias("centre")).select(F.col("centre.id").alias("a"), "b"))

    def make():
        def run(cols):
            out = {"a": [], "b": []}
            for a, b, x, y in zip(cols["a"], cols["b"], cols["x"], cols["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= settings.percent * (len(x) + len(y) - both):
                    out["a"].append(a)
                    out["b"].append(b)
            return out
        return run

    with_sets = (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
                 .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a"))
    return materialize(map_slices(with_sets.select("a", "b", "x", "y"), make, "a long, b long"), "links")


def _links_in_blocks(buckets: DataFrame, groups: DataFrame, sets: DataFrame, settings: Settings) -> DataFrame:
    """Links that join different components of documents that share a bucket."""
    members = (buckets.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    unsettled = (members.groupBy("bucket").agg(_centre(), F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").select("bucket", F.col("centre.id").alias("gathering")))
    gathered = materialize(members.join(unsettled, "bucket").select("gathering", "id", "component").distinct()
                           .join(sets.select("id", "size"), "id"), "gathered")

    def blocks(documents, shingles_):
        return F.ceil(F.greatest(documents / BLOCK_DOCUMENTS, shingles_ / BLOCK_SHINGLES))

    parts = gathered.groupBy("gathering", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    whole = (parts.groupBy("gathering").agg(F.sum("n").alias("n"), F.sum("size").alias("size"),
                                            F.max(F.struct("n", "size", "component")).alias("main"))
             .withColumn("one", blocks(F.col("n"), F.col("size")) == 1)
             .select("gathering", F.when(~F.col("one"), F.col("main.component")).alias("main"),
                     F.when(F.col("one"), 1).otherwise(blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size"))).alias("others"),
                     F.when(F.col("one"), 0).otherwise(blocks(F.col("main.n"), F.col("main.size"))).alias("mains")))
    # Blocks of the main component are numbered after the others and meet only those.
    is_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    placed = (gathered.join(whole, "gathering")
              .withColumn("block", F.when(is_main, F.col("others") + F.pmod(F.xxhash64("id"), "mains"))
                          .otherwise(F.pmod(F.xxhash64("id"), "others")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(is_main, F.col("others"))
                                                        .otherwise(F.col("others") + F.col("mains")) - 1)))
              .select("gathering", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "id", "component"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows["block"] == rows["low"].iloc[0], rows["block"] == rows["high"].iloc[0]
        return joining_links(rows[left], rows[right], settings.percent)

    return (placed.join(sets.select("id", "shingles"), "id").groupBy("gathering", "low", "high")
            .applyInPandas(compare, "a long, b long"))


def joining_links(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``a, b`` between two blocks of ``id, component, shingles``, as few as join what all links would join."""
    sides = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in (left, right)]
    sizes = [np.array([len(s) for s in side], np.int64) for side in sides]
    both = np.zeros((len(left), len(right)), np.float32)
    if len(left) and len(right):
        joint = np.intersect1d(*(np.concatenate(side) for side in sides))
        entries = []
        for side, size in zip(sides, sizes):
            values, row = np.concatenate(side), np.repeat(np.arange(len(size)), size)
            column = np.minimum(np.searchsorted(joint, values), max(len(joint) - 1, 0))
            known = joint[column] == values if len(joint) else np.zeros(len(values), bool)
            order = np.argsort(column[known], kind="stable")
            entries.append((row[known][order], column[known][order]))
        # Common shingles are counted as a product of 0/1 matrices, some columns at a time.
        for start in range(0, len(joint), 4096):
            dense = []
            for (row, column), size in zip(entries, sizes):
                low, high = np.searchsorted(column, (start, start + 4096))
                part = np.zeros((len(size), min(4096, len(joint) - start)), np.float32)
                part[row[low:high], column[low:high] - start] = 1
                dense.append(part)
            both += dense[0] @ dense[1].T
    ids, groups = [side["id"].to_numpy() for side in (left, right)], [side["component"].to_numpy() for side in (left, right)]
    union = sizes[0][:, None] + sizes[1][None, :] - both.astype(np.int64)
    linked = (100 * both.astype(np.int64) >= percent * union) & (groups[0][:, None] != groups[1][None, :])

    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = parent.get(above, above)
            node = above
        return node

    out = []
    for i, j in zip(*np.nonzero(linked)):
        x, y = root(int(groups[0][i])), root(int(groups[1][j]))
        if x != y:
            parent[x] = y
            out.append((int(ids[0][i]), int(ids[1][j])))
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and which one of it stays."""
    return near_groups(read_table(spark, folder, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that are near copies of one that stays."""
    dropped = near_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
