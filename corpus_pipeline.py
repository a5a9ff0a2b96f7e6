"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a stored
table, so a lost executor never repeats more than the stage it was part of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewright.llm.exact_dedup import drop_exact_copies
from tracewright.llm.minhash_dedup import drop_near_copies
from tracewright.llm.packing import pack_stage
from tracewright.llm.pii_surrogates import replace_in_documents
from tracewright.llm.quality_rules import keep_good_documents
from tracewright.llm.tables import read_table
from tracewright.session import materialize

STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", replace_in_documents),
    ("packing", pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the pieces of the training sequences with their token ids."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
