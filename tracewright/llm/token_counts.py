"""Token counts of documents without encoding the documents.

The tokens of each distinct piece are counted once.  Those counts are joined
to every document's piece frequencies and summed, so no ids are produced for
a document.  A null or empty text has 0 tokens.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.pieces import piece_encoder
from tracewright.llm.tables import map_slices, read_table, texts, tokenizer_file
from tracewright.llm.terms import FREQUENT, NO_TERM, frequent_terms
from tracewright.session import materialize

LIMIT = 1024
#: Distinct pieces a task gathers before it hands on what it has.
GATHERED = 300_000


def piece_frequencies(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``piece, n``: how often each distinct piece occurs in all documents."""
    import pyarrow as pa

    def count(batches):
        encoder, counts = piece_encoder(tokenizer), Counter()

        def flush():
            batch = pa.RecordBatch.from_pydict({"piece": pa.array(counts, pa.string()),
                                                "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                counts.update(encoder.frequencies(text.as_py()))
                if len(counts) > GATHERED:
                    yield flush()
        yield flush()

    found = texts(docs).select("text").mapInArrow(count, "piece string, n long")
    return found.groupBy("piece").agg(F.sum("n").alias("n"))


def piece_lengths(frequencies: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``tokens``, the number of ids each piece is encoded to."""
    def make():
        encoder = piece_encoder(tokenizer)

        def measure(cols):
            return cols | {"tokens": list(map(len, map(encoder.encode, cols["piece"])))}
        return measure

    return map_slices(frequencies, make, "piece string, n long, tokens int")


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document."""
    spark = docs.sparkSession
    table = materialize(piece_lengths(piece_frequencies(docs, tokenizer), tokenizer), "pieces")
    known = spark.sparkContext.broadcast(dict(map(tuple, frequent_terms(table, "n", ["piece", "tokens"], frequent))))

    def make():
        encoder, tokens = piece_encoder(tokenizer), known.value

        def split(cols):
            out = {"doc_id": [], "key": [], "times": [], "n_bytes": []}
            for doc_id, text in zip(cols["doc_id"], cols["text"]):
                total, rare = 0, {}
                for piece, times in encoder.frequencies(text).items():
                    n = tokens.get(piece)
                    if n is None:
                        rare[piece] = times
                    else:
                        total += n * times
                out["doc_id"] += [doc_id] * (len(rare) + 1)
                out["key"] += [NO_TERM + str(doc_id).encode(), *(piece.encode() for piece in rare)]
                out["times"] += [total, *rare.values()]
                out["n_bytes"] += [len(text.encode()), *[0] * len(rare)]
            return out
        return split

    parts = map_slices(texts(docs), make, "doc_id long, key binary, times long, n_bytes long")
    rare = table.select(F.col("piece").cast("binary").alias("key"), "tokens")
    return (parts.join(rare, "key", "left").groupBy("doc_id")
            .agg(F.sum("n_bytes").alias("n_bytes"),
                 F.sum(F.col("times") * F.coalesce("tokens", F.lit(1))).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 1,024 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
