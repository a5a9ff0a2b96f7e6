"""Packing tokenised documents into fixed-length training sequences.

Every document becomes its ids plus one separator.  Only documents longer
than a sequence are cut, into full sequences; what is left over comes first,
as a shorter piece.  Full pieces are sequences by themselves.  The others are
packed by best-two-fit: a sequence is filled greedily with the longest piece
that fits, then its smallest piece is exchanged for two unpacked pieces that
fill the gap it leaves more tightly.

Pieces are dealt at random into groups of about ``GROUP`` rows of lengths
(never texts), and each group is packed by itself: at most one sequence
per group stays poorly filled, and no task holds more than its group.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.pieces import piece_encoder
from tracewright.llm.tables import map_slices, read_table, texts, tokenizer_file
from tracewright.session import materialize

LENGTH = 2048
GROUP = 50_000
SEPARATOR = 0


def cut_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, separator: int = SEPARATOR) -> DataFrame:
    """Pieces of every document: ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit)."""
    def make():
        encoder = piece_encoder(tokenizer)

        def cut(cols):
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            for doc_id, text in zip(cols["doc_id"], cols["text"]):
                ids = np.array([*encoder.encode(text), separator], "<u4").tobytes()
                total = len(ids) // 4
                edges = [0, *range((total - 1) % length + 1, total + 1, length)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    for name, value in zip(out, (doc_id, piece, a, b - a, ids[4 * a:4 * b])):
                        out[name].append(value)
            return out
        return cut

    return map_slices(texts(docs), make, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: list[int], capacity: int = LENGTH) -> list[list[int]]:
    """Bins of indexes into ``lengths``, none over ``capacity``.

    Unpacked pieces are kept as a stack per length and a sorted list of the
    lengths that are left, so a step costs a search in that list.
    """
    stacks: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        stacks.setdefault(n, []).append(i)
    left = sorted(stacks)

    def take(n: int) -> int:
        i = stacks[n].pop()
        if not stacks[n]:
            del left[bisect_right(left, n) - 1]
        return i

    bins = []
    while left:
        bin_, gap = [], capacity
        while left and left[0] <= gap:
            n = left[bisect_right(left, gap) - 1]
            bin_.append(take(n))
            gap -= n
        if gap and left and len(bin_) > 1:
            smallest = lengths[bin_[-1]]
            pair = _best_pair(stacks, left, gap + smallest)
            if pair and sum(pair) > smallest:
                back = bin_.pop()
                bin_ += [take(pair[0]), take(pair[1])]
                if not stacks.get(smallest):
                    left.insert(bisect_right(left, smallest), smallest)
                stacks.setdefault(smallest, []).append(back)
        bins.append(bin_)
    return bins


def _best_pair(stacks: dict[int, list[int]], left: list[int], room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the greatest sum that is at most ``room``."""
    best, low, high = None, 0, bisect_right(left, room) - 1
    while low <= high:
        total = left[low] + left[high]
        if total > room or low == high and len(stacks[left[low]]) < 2:
            high -= 1
        else:
            if best is None or total > sum(best):
                best = (left[high], left[low])
                if total == room:
                    break
            low += 1
    return best


def pack(pieces: DataFrame, capacity: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens."""
    n_groups = pieces.where(F.col("length") < capacity).count() // group + 1
    names = [f.name for f in pieces.schema]

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [f for f in frames if len(f)]
        if not rows:
            return
        # A repeated task must see its rows in one order, whatever order they arrived in.
        rows = pd.concat(rows).sort_values(["_group", "doc_id", "piece", "start"], ignore_index=True)
        for number, own in rows.groupby("_group"):
            lengths = own["length"].tolist()
            place, bin_of, at = own.index.to_numpy(), [0] * len(own), [0] * len(own)
            for k, bin_ in enumerate(best_two_fit(lengths, capacity)):
                offset = 0
                for i in bin_:
                    bin_of[i], at[i] = k, offset
                    offset += lengths[i]
            yield rows.loc[place, names].assign(sequence_id=[(int(number) << 32) + k for k in bin_of], offset=at)

    full = pieces.where(F.col("length") >= capacity).select(
        *names, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = (pieces.where(F.col("length") < capacity)
             .withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups)))
             .repartition(n_groups, "_group"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return full.unionByName(short.mapInPandas(fill, f"{schema}, sequence_id long, offset long"))


def checksummed(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    return pack(materialize(checksummed(cut_documents(read_table(spark, folder, "documents"), path)), "pieces"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The training sequences: each piece's ids, and the sequence and offset where they lie.

    Only lengths are packed, so a group never holds ids; those join their places afterwards.
    """
    pieces = materialize(cut_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json")), "pieces")
    return pack(pieces.drop("ids")).join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return pack_documents(spark, docs)
