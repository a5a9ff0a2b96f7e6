"""Joining per-document term frequencies with a table of terms.

Both sides grow with the corpus, and a few terms make up most of it.  So the
most frequent short terms, at most ``FREQUENT`` of them, go to every worker as a
dictionary and are summed while a text is read.  Only the rest is shuffled as
(document, term) rows and joined.  Every term takes one of the two ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bounds of the dictionary sent to workers: as a rule 5 MB pickled and 40 MB in memory, with terms this long 16 MB more.
FREQUENT, LONGEST_BYTES = 1 << 18, 64

#: First byte of keys that stand for a document instead of a term; it never occurs in UTF-8.
NO_TERM = b"\xff"


def frequent_terms(table: DataFrame, count: str, columns: list[str], most: int = FREQUENT) -> list:
    """Rows of the most frequent terms: all with at least the smallest count that leaves ``most`` or fewer.

    The term is the first of ``columns``.  Long ones, such as whole texts without blanks, are left to the join.
    """
    table = table.where(F.octet_length(columns[0]) <= LONGEST_BYTES)
    # The histogram has one row per distinct count; only its top, where at most `most` terms lie, is needed.
    top = table.groupBy(count).agg(F.count(F.lit(1)).alias("terms")).orderBy(F.desc(count)).limit(most).collect()
    least, total = None, 0
    for row in top:
        total += row["terms"]
        if total > most:
            break
        least = row[count]
    return table.where(F.col(count) >= least).select(*columns).collect() if least is not None else []
