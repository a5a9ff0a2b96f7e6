"""Replay text files of ``key:value`` lines, as a console producer sends them.

Each line loses one trailing carriage return, and the first line of a file
a leading byte-order mark.  Empty lines are skipped; a line without a colon
is rejected; otherwise the key is the text before the first colon and the
value everything after it, verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.operators.sequence import sequence_numbers


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """The text files of a folder as (file_name, line_no, line), line numbers from 1.

    Large files are read in blocks by many tasks.  Lines are numbered inside
    each block, and a block's first number follows from the sizes of those before it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    return sequence_numbers(lines, ["file_name"], ["block", "place"], F.col("block"), "line_no").select("file_name", "line_no", "line")


def _cleaned(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "\\A\uFEFF", "")).otherwise(text)
    return lines.select("file_name", "line_no", text.alias("text")).where(F.length("text") > 0)


def keyed_records(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, key, value) for every line holding a colon."""
    c = _cleaned(lines).where(F.instr("text", ":") > 0)
    parts = F.split(F.col("text"), ":", 2)
    return c.select("file_name", "line_no", F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, reason) for non-empty lines without a colon."""
    c = _cleaned(lines).where(F.instr("text", ":") == 0)
    return c.select("file_name", "line_no", F.col("text").alias("line"), F.lit("no_separator").alias("reason"))
