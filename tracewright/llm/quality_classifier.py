"""A factorisation machine that tells good texts from poor ones.

Its inputs are hashed words, a few measures of a text's structure and, where
columns of metadata are named, their hashed values; every pair of inputs interacts through low-rank factors.  The sum over all pairs is
half of (sum of v x) squared minus the sum of (v x) squared, so scoring takes
time linear in the number of inputs (Rendle, 2010).

The model is fitted on at most ``Settings.sample`` labelled rows, those with
the smallest hashes of their ids, which is a random sample; that bounds what
reaches the driver.  Every document is scored.  A null or empty text has no
words and all measures 0, and gets the score the model gives to that.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.tables import map_slices, read_table

SYMBOL, UPPER, DIGIT = re.compile(r"[#*$%&|<>{}\\=_~^]"), re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"\d")
MEASURES = 10
FOLDS, HELD_OUT = 3, 1


@dataclass(frozen=True)
class Settings:
    sample: int = 8_000
    buckets: int = 2_048
    factors: int = 8
    epochs: int = 25
    rate: float = 0.02
    decay: float = 1e-4
    seed: int = 7


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    #: The columns whose values are inputs besides the text.
    metadata: tuple[str, ...] = ()

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row of :func:`inputs`."""
        return _sigmoid(_raw((rows - self.mean) / self.scale, self.bias, self.weights, self.factors)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _raw(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = x @ factors
    return bias + x @ weights + 0.5 * ((sums ** 2).sum(1) - (x ** 2) @ (factors ** 2).sum(1)), sums


def described(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """``doc_id, text, facts``: each fact is a column's name and its value; nulls give none."""
    # No word holds the separator, which counts as white space.
    facts = [F.concat(F.lit(f"{name}\x1f"), F.col(name).cast("string")) for name in metadata]
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"),
                       F.array_compact(F.array(*facts).cast("array<string>")).alias("facts"))


def inputs(text: str, buckets: int, facts: Sequence[str] = ()) -> np.ndarray:
    """Measures of structure, then hashed words scaled to length 1, with 1 added for each fact."""
    row = np.zeros(MEASURES + buckets, np.float32)
    _add_text(row, text, buckets)
    for fact in facts:
        row[MEASURES + crc32(fact.encode()) % buckets] += 1
    return row


def _add_text(row: np.ndarray, text: str, buckets: int) -> None:
    words = text.split()
    if not words:
        return
    n, chars, counts = len(words), len(text), Counter(words)
    row[:MEASURES] = (np.log1p(n), chars / n, len(counts) / n, max(counts.values()) / n,
                      len(SYMBOL.findall(text)) / n, len(UPPER.findall(text)) / chars, len(DIGIT.findall(text)) / chars,
                      text.count("!") / n, text.count("\n") / n, sum(a == b for a, b in zip(words, words[1:])) / n)
    for word, times in counts.items():
        row[MEASURES + crc32(word.lower().encode()) % buckets] += times
    row[MEASURES:] /= np.linalg.norm(row[MEASURES:])


def fit(rows: np.ndarray, labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """Fits by Adam on the log loss; without rows, or with one label only, the scores are constant."""
    width, draw = rows.shape[1], np.random.default_rng(settings.seed)
    mean, scale = np.zeros(width, np.float32), np.ones(width, np.float32)
    if len(rows):
        mean[:MEASURES] = rows[:, :MEASURES].mean(0)
        scale[:MEASURES] = rows[:, :MEASURES].std(0) + 1e-3
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    parts = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(width, np.float32),
             draw.normal(0, 0.01, (width, settings.factors)).astype(np.float32)]
    if len(set(labels.tolist())) > 1:
        x_all = (rows - mean) / scale
        first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        for _ in range(settings.epochs):
            for chosen in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 256)):
                x, step = x_all[chosen], step + 1
                raw, sums = _raw(x, parts[0][0], parts[1], parts[2])
                error = ((_sigmoid(raw) - labels[chosen]) / len(chosen)).astype(np.float32)
                slopes = [error.sum(keepdims=True), x.T @ error + settings.decay * parts[1],
                          x.T @ (error[:, None] * sums) - ((x ** 2).T @ error)[:, None] * parts[2] + settings.decay * parts[2]]
                for part, slope, m, v in zip(parts, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope ** 2 - v)
                    part -= settings.rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, float(parts[0][0]), parts[1], parts[2])


def held_out(doc_id: Column) -> Column:
    """Rows whose labels the model never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), metadata: Sequence[str] = ()) -> Model:
    """Fits the model on a bounded sample of ``labels`` (``doc_id, quality``).

    ``metadata`` names columns of ``docs`` whose values are inputs too.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(settings.sample)

    def make():
        return lambda cols: {"row": [inputs(text, settings.buckets, facts).tobytes() for text, facts in zip(cols["text"], cols["facts"])],
                             "quality": cols["quality"], "doc_id": cols["doc_id"]}

    found = described(docs, metadata).join(F.broadcast(sample), "doc_id")  # at most settings.sample rows of two numbers
    got = map_slices(found, make, "doc_id long, quality int, row binary").toPandas().sort_values(["doc_id", "quality"])
    rows = np.frombuffer(b"".join(got["row"]), np.float32).reshape(-1, MEASURES + settings.buckets)
    return replace(fit(rows, got["quality"].to_numpy(np.float32), settings), metadata=tuple(metadata))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    buckets = len(model.weights) - MEASURES

    def make():
        return lambda cols: {"doc_id": cols["doc_id"], "score": model.scores(
            np.stack([inputs(text, buckets, facts) for text, facts in zip(cols["text"], cols["facts"])])).astype(float)}

    scored = map_slices(described(docs, model.metadata), make, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Trains on the labelled documents and scores all of them."""
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs, read_table(spark, folder, "labels")))
