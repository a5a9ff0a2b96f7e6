"""Quality rules from how much of a text repeats itself.

Rolling hashes of every word n-gram of several lengths are computed with
numpy, and the characters inside n-grams that the text has had before are
measured, as are those of repeated lines.  Web text that repeats itself this
much is mostly templates, lists of search terms or broken extraction.  The
limits are those of the MassiveText rules (Rae et al., 2021), one per length.

Words are runs of characters other than ASCII white space.  A null or empty
text has no words, so all counts are 0 and it is rejected as too short.  Two
different n-grams are taken for equal only if their 64-bit hashes collide.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tracewright.llm.tables import map_slices, read_table, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """The greatest values a text may have."""

    fewest_words: int = 20
    repeat_words_percent: int = 30
    #: Share of word characters inside n-grams that the text has had before, by n.
    ngram_chars: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    line_chars: float = 0.20
    symbols_per_word: float = 0.10


def repeats(words: np.ndarray, longest: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Starts of the n-grams that occur more than once, for each n from 5 to ``longest`` that has any.

    ``words`` holds a number per distinct word.  The second array leaves out
    each n-gram's first occurrence.
    """
    base = np.uint64(0x9E3779B97F4A7C15)
    values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    found, rolling = {}, values
    for n in range(2, min(longest, len(words) - 1) + 1):
        rolling = rolling[:-1] * base + values[n - 1:]
        if n < 5:
            continue
        order = rolling.argsort(kind="stable")
        same = np.diff(rolling[order]) == 0
        if not same.any():
            break  # a longer n-gram can only repeat if this one does
        later = order[1:][same]
        found[n] = np.union1d(order[:-1][same], later), later
    return found


def inside(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in the n-grams with these distinct starts."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1
    return edges[:-1].cumsum() > 0


def measure(text: str, limits: Limits) -> dict:
    """The counts and shares of one text, and the verdict."""
    words = WORD.findall(text)
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    lengths = np.array(list(map(len, words)), np.int64)
    chars = int(lengths.sum())
    found = repeats(ids, max([WINDOW, *limits.ngram_chars]))
    repeat_words = int(inside(found[WINDOW][0], WINDOW, len(words)).sum()) if WINDOW in found else 0

    seen: set[str] = set()
    dup_lines = dup_chars = line_chars = 0
    for line in text.split("\n"):
        if WORD.search(line):
            line_chars += len(line)
            if line in seen:
                dup_lines += 1
                dup_chars += len(line)
            seen.add(line)

    shares = {n: float(lengths[inside(later, n, len(words))].sum()) / chars
              for n, (_, later) in found.items() if n in limits.ngram_chars}
    symbols = len(SYMBOL.findall(text))
    failed = len(words) < limits.fewest_words or 100 * repeat_words > limits.repeat_words_percent * len(words)
    repetitive = (any(share > limits.ngram_chars[n] for n, share in shares.items())
                  or dup_chars > limits.line_chars * line_chars
                  or symbols > limits.symbols_per_word * len(words))
    return {"n_words": len(words), "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
            "n_repeat_words": repeat_words, "ngram_share": max(shares.values(), default=0.0),
            "line_share": dup_chars / line_chars if line_chars else 0.0,
            "base_failed": failed, "kept": not failed and not repetitive}


SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ngram_share double, line_share double, base_failed boolean, kept boolean")


def quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document with its repetition measures and whether the rules keep it."""
    def make():
        def run(cols):
            rows = [measure(text, limits) for text in cols["text"]]
            names = [part.split()[0] for part in SCHEMA.split(", ")][1:]
            return {"doc_id": cols["doc_id"]} | {name: [row[name] for row in rows] for name in names}
        return run

    return map_slices(texts(docs), make, SCHEMA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the rules' verdict for every document."""
    return quality(read_table(spark, folder, "documents"))


def kept_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            place = batch.schema.get_field_index("text")
            yield batch.filter(pa.array([measure(text.as_py() or "", limits)["kept"] for text in batch.column(place)],
                                        pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return kept_documents(docs)
