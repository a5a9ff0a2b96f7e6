"""Exact deduplication of texts that survives very large groups of copies.

Texts are equal when they are identical without their ASCII white space.  Of
equal texts the one with the most code points stays, then the smallest
``doc_id``.  Copies are combined in three stages, each of which groups by the
digest *and* the full content, so two texts with one digest never merge:

1. Spark's map-side aggregation merges the copies within each task.
2. The survivors meet in salted groups, so one text's copies are spread over
   ``salts`` tasks.
3. The few salt winners of each text are combined globally.

Only built-in functions are used.  A null text counts as empty, and all empty
texts are copies of each other.  Rows that repeat a ``doc_id`` are reported
once each.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.tables import read_table
from tracewright.session import materialize

WHITE_SPACE = "\t\n\x0b\x0c\r "
SALTS = 16


def sha256(body: Column) -> Column:
    return F.sha2(body, 256)


def exact_groups(docs: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bodies = (docs.select("doc_id", F.length(text).alias("n_chars"),
                          F.translate(text, WHITE_SPACE, "").alias("body"))
              .withColumn("digest", digest(F.col("body"))))
    # The greatest (length, -doc_id) is the row that stays.
    rank = F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))
    salted = (bodies.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("digest", "salt", "body").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n")))
    winners = materialize(
        salted.groupBy("digest", "body").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
        .select("digest", (-F.col("best.minus_id")).alias("keep_id"), "group_size"), "winners")

    members = bodies.select("doc_id", "digest")
    clashing = winners.groupBy("digest").count().where("count > 1").select("digest")
    if clashing.isEmpty():
        found = members.join(winners, "digest")
    else:  # different texts share a digest: those are told apart by their content
        plain = winners.join(clashing, "digest", "left_anti")
        kept_bodies = bodies.select(F.col("doc_id").alias("keep_id"), "digest", "body")
        clashed = winners.join(clashing, "digest", "left_semi").join(kept_bodies, ["keep_id", "digest"])
        found = (members.join(plain, "digest").select("doc_id", "digest", "keep_id", "group_size")
                 .unionByName(bodies.join(clashed, ["digest", "body"])
                              .select("doc_id", "digest", "keep_id", "group_size")))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        "digest")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_groups(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that are exact copies of one that stays."""
    dropped = exact_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
