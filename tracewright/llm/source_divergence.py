"""Auditing how far the word use of sources differs, from each other and from their language as a whole.

Terms are runs of letters and non-ASCII characters, with A-Z in lower case.  They
are counted in numpy by their bytes: terms of up to 8 bytes are packed into one
64-bit word and those of up to 16 into two, which are radix-sorted and counted in
runs; longer ones are sorted as bytes, in a bucket for each order of length.
Spark adds the counts up.

A source's share of a term is p = 1 + floor(10^9 * (count + 2) / (N + 2 * V)) for
its N occurrences of the V terms that at least ``least_documents`` of the
language's documents have, and q is the share in the language or another source.
They differ by floor((p - q)^2 / (p + q)).  All of it is exact while a language has
fewer than 9 * 10^15 terms.

A null text, language or source counts as empty.  Sources without terms are
compared too, and where no term is frequent enough, all differences are 0.
Columns other than ``text``, ``lang`` and ``source`` are ignored, and repeated rows
count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.llm.tables import arrow_schema, read_table
from tracewright.session import materialize

#: Bytes of text whose terms are sorted at once.
SLICE_BYTES = 8 << 20
#: Which bytes belong to terms, and what they become.
BYTES = np.arange(256, dtype=np.uint8)
CAPITAL = (BYTES >= 0x41) & (BYTES <= 0x5A)
IN_TERM = CAPITAL | (BYTES >= 0x61) & (BYTES <= 0x7A) | (BYTES >= 0x80)
LOWER = np.where(CAPITAL, BYTES + 0x20, BYTES).astype(np.uint8)
#: Terms that are compared in one task at least, and most cells (sources times terms) of it.
BLOCK_TERMS, BLOCK_CELLS = 256, 1 << 24

COUNTS = "lang string, source string, term string, n long, documents long"


def radix_order(*words: np.ndarray) -> np.ndarray:
    """A stable order that brings equal tuples of 64-bit words together: one pass for each 16 bits in use."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 64, 16):
            digits = (word >> np.uint64(shift)).astype(np.uint16)
            if digits.any():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def runs(order: np.ndarray, changes: np.ndarray, document: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each (term, group): the place of one of its terms, its occurrences and its documents.

    ``changes`` marks where another term begins in ``order``.  Terms are given by
    document and documents by group, so a stable order keeps them together.
    """
    document = document[order]
    owner = group[document]
    changes[1:] |= owner[1:] != owner[:-1]
    first = np.flatnonzero(changes)
    changes[1:] |= document[1:] != document[:-1]
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(changes, first, dtype=np.int64)


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Term, group, occurrences and documents of all terms in ``texts``, which are ordered by group."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(offsets[-1] - offsets[0] + 16, np.uint8)
    if offsets[-1] > offsets[0]:
        data[:-16] = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets -= offsets[0]
    inside = np.concatenate([[False], IN_TERM[data]])  # the 16 bytes at the end are in no term
    edge = np.zeros(len(data), bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    lengths, document = ends - starts, np.searchsorted(offsets, starts, side="right") - 1

    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the 8 bytes from every place on
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    found = []
    size = np.frexp(lengths)[1]  # 2^(size - 1) <= length < 2^size
    bucket = np.where(lengths <= 8, 0, np.where(lengths <= 16, 1, size))
    for kind in np.unique(bucket):
        own = np.flatnonzero(bucket == kind)
        if kind <= 1:
            words = [eight[starts[own] + 8 * i] & masks[np.minimum(lengths[own] - 8 * i, 8)] for i in range(kind + 1)]
            order = radix_order(*words)
            new = [np.diff(word[order]) != 0 for word in words]
        else:
            raw = data.tobytes()
            terms = [raw[a:b] for a, b in zip(starts[own], ends[own])]
            order = np.array(sorted(range(len(terms)), key=terms.__getitem__))
            new = [np.array([terms[a] != terms[b] for a, b in zip(order, order[1:])], bool)]
        place, n, documents = runs(order, np.append(True, np.logical_or.reduce(new)), document[own], group)
        found.append((own[place], n, documents))
    if not found:
        return pa.array([], pa.string()), *[np.zeros(0, np.int64)] * 3
    place, n, documents = map(np.concatenate, zip(*found))
    length = lengths[place]
    to = np.concatenate([[0], np.cumsum(length)])
    spelled = data[np.repeat(starts[place] - to[:-1], length) + np.arange(to[-1])]
    terms = pa.Array.from_buffers(pa.large_string(), len(place), [None, pa.py_buffer(to), pa.py_buffer(spelled)])
    return terms.cast(pa.string()), group[document[place]], n, documents


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by language and source; every source has a row with an empty term."""
    schema = arrow_schema(docs.sparkSession, COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
            ends = np.cumsum(rows["size"].to_numpy())
            for part in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1):
                some = rows.slice(part[0], len(part))
                names = list(zip(some["lang"].to_pylist(), some["source"].to_pylist()))
                group = np.cumsum([a != b for a, b in zip(names, names[:1] + names)])
                own = pa.table({name: some[name].take(np.unique(group, return_index=True)[1]) for name in ("lang", "source")})
                terms, owner, n, documents = count_terms(some["text"].combine_chunks(), group)
                none = np.zeros(len(own), np.int64)
                of = own.take(np.concatenate([np.arange(len(own)), owner]))
                yield from pa.table([of["lang"], of["source"], pa.chunked_array([pa.array([""] * len(own)), terms]),
                                     np.concatenate([none, n]), np.concatenate([none, documents])], schema=schema).to_batches()

    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (texts.withColumn("size", F.octet_length("text").cast("long")).mapInArrow(run, COUNTS)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total) by long division, three decimal places at a time."""
    out, rest = np.divmod(count, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + more
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_block(terms: pa.Table, sources: pa.Table, top: int) -> dict[str, list]:
    """Sums of the differences between all sources of a language over one block of terms, and each source's ``top`` terms."""
    names, total, vocabulary = sources["source"].to_pylist(), sources["total"].to_numpy(), sources["vocabulary"][0].as_py()
    spelled = np.array(sorted(set(terms["term"].to_pylist()), key=str.encode), object)
    place, column = ({name: i for i, name in enumerate(x)} for x in (names, spelled))
    counts = np.zeros((len(names), len(spelled)), np.int64)
    counts[[place[x] for x in terms["source"].to_pylist()], [column[x] for x in terms["term"].to_pylist()]] = terms["n"].to_numpy()
    shares = share(counts + 2, total[:, None] + max(1, 2 * vocabulary))
    out = {"source": [], "part": [], "item": [], "value": []}

    def add(part, source, items, values):
        for name, column in (("source", [source] * len(items)), ("part", [part] * len(items)), ("item", items), ("value", values)):
            out[name].extend(column)

    common = share(counts.sum(axis=0) + 2, np.array(sources["lang_total"][0].as_py() + max(1, 2 * vocabulary)))
    for i, name in enumerate(names):
        add("pair", name, names[i + 1:], difference(shares[i], shares[i + 1:]).sum(axis=1).tolist())
        above = np.flatnonzero((counts[i] > 0) & (shares[i] > common))
        values = difference(shares[i, above], common[above])
        best = np.lexsort((above, -values))[:top]
        add("term", name, spelled[above[best]].tolist(), values[best].tolist())
    return out


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has the source's difference from each other source, over all
    frequent terms.  Part ``term`` has the ``top`` terms that it uses more than its
    language does.  Ranks go by value, then by the item's bytes.
    """
    same = Window.partitionBy("lang", "term")
    counted = term_counts(docs).select("lang", "source", "term", "n", F.sum("documents").over(same).alias("documents"),
                                       (F.row_number().over(same.orderBy("source")) == 1).alias("first"))
    kept = materialize(counted.where((F.col("term") == "") | (F.col("documents") >= least_documents)), "terms")

    lang = Window.partitionBy("lang")
    sources = (kept.groupBy("lang", "source")
               .agg(F.sum("n").alias("total"), F.count_if(F.col("first") & (F.col("term") != "")).alias("own"))
               .select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"),
                       F.sum("own").over(lang).alias("vocabulary"), F.count(F.lit(1)).over(lang).alias("n_sources")))
    # Enough terms that a block returns no more sums than it takes in counts, as far as memory allows.
    block = F.least(F.greatest(F.lit(BLOCK_TERMS), "n_sources"), F.greatest(F.lit(1), F.floor(BLOCK_CELLS / F.col("n_sources"))))
    sources = materialize(sources.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("vocabulary") / block))), "sources")
    blocks = sources.groupBy("lang").agg(F.max("blocks").alias("blocks"))
    terms = (kept.where("term != ''").join(blocks, "lang")
             .select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), "blocks").alias("block")))

    columns = "lang string, source string, part string, item string, value long"
    schema = arrow_schema(docs.sparkSession, columns)

    def compare(key, some_terms, some_sources):
        out = compare_block(some_terms, some_sources, top)
        return pa.table({"lang": [key[0].as_py()] * len(out["value"])} | out, schema=schema)

    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = materialize(terms.groupBy("lang", "block").cogroup(
        everywhere.select([F.col(c).alias(c) for c in everywhere.columns]).groupBy("lang", "block"))
        .applyInArrow(compare, columns), "found")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
                     .alias("of"), "value").select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value"))
    best = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(best)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
