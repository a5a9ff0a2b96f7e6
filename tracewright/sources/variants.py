"""Variant description files: lines ``<n>x <label> <activity> <activity> ...``.

One log per file.  Lines are trimmed of blanks, tabs and carriage returns
and split on runs of blanks and tabs; lines with fewer than three tokens
give nothing.  The count is the leading ASCII digits of the first token
(``3x`` is 3, ``x`` is 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_variants(lines: DataFrame) -> DataFrame:
    """(log_id, line_no, variant, n_cases, activities) from (file_name, line_no, line)."""
    trimmed = F.regexp_replace(F.col("line"), "^[ \t\r]+|[ \t\r]+\\z", "")
    tokens = F.split(trimmed, "[ \t]+")
    t = lines.select("file_name", "line_no", F.when(F.length(trimmed) > 0, tokens).alias("tok"))
    t = t.where(F.size("tok") >= 3)
    digits = F.regexp_extract(F.get(F.col("tok"), 0), "^([0-9]+)", 1)
    return t.select(
        F.col("file_name").alias("log_id"), "line_no", F.get(F.col("tok"), 1).alias("variant"),
        F.coalesce(F.when(F.length(digits) > 0, digits.try_cast("bigint")), F.lit(0).cast("bigint")).alias("n_cases"),
        F.slice(F.col("tok"), 3, F.size("tok") - 2).alias("activities"),
    )
