"""Language-model scores by logistic mixing of hashed-context bit predictors.

Tokens are words in lower case (ASCII) and one end per text.  Each frequent
word is a path of binary decisions in a Huffman tree of the training counts;
all other words share one leaf and are told apart by their own counts.  Three
predictors estimate every bit: one knows the tree node, one also the previous
word, one also the script or language signs seen so far in the text and how the
previous word ended.  Contexts are hashed into tables of fixed size.

The predictors' log odds are added with weights that the depth in the tree
selects.  Contexts are counted over all training texts first.  The mixer then
goes through these texts in quarters, and predicts each quarter with what it
learned from those before: two quarters refine the weights, the others an
adaptive probability map, which corrects the mixed odds by what followed such
odds.  A word that is learned from is left out of the counts that predict it.
All tasks predict with the same numbers and hand on sums, so a text's score
doesn't depend on how the corpus is split into partitions.

Four passes read the training texts: words, contexts, mixing (each quarter
once) and scores.  What leaves a task is bounded by the size of the tables.  A
null or empty text has one token, its end.  An unseen word counts as the one
word outside the vocabulary.
"""

from __future__ import annotations

import heapq
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.tables import SLICE, map_slices, read_table, texts
from tracewright.llm.terms import FREQUENT, NO_TERM, frequent_terms
from tracewright.session import materialize

END = b""
FOLDS, HELD_OUT = 5, 1
QUARTERS = 4
SLOT_BITS = 20
DEPTHS = 24
INPUTS = 3
#: The map's steps: log odds in halves from -12 to 12.
STEPS = 49
#: Words whose bits are worked on at once, which bounds memory for texts of any length.
BLOCK = 3_000
#: Distinct words a task gathers before it hands on what it has.
GATHERED = 300_000
PRIOR = 4.0


def is_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def quarter(doc_id: Column) -> Column:
    """Which quarter of the corpus a document is in, whether or not it is held out."""
    return F.floor(F.crc32(doc_id.cast("string").cast("binary")) / FOLDS) % QUARTERS


def tokens(text: str) -> list[bytes]:
    words = text.encode().lower().split()
    words.append(END)
    return words


class Tree:
    """Huffman paths of the frequent words; leaf 0 stands for all other words.

    The paths themselves exist on workers only, which expand them on arrival.
    """

    def __init__(self, words: list[tuple[bytes, int]], other: int):
        self.index = {word: i for i, (word, _) in enumerate(words, 1)}
        counts = [other + 0.5, *(n for _, n in words)]
        heap = [(n, i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        parent, side, total = np.zeros(2 * len(counts), np.int32), np.zeros(2 * len(counts), np.int8), len(counts)
        ones, sums = np.zeros(2 * len(counts), np.float32), np.zeros(2 * len(counts), np.float32)
        while len(heap) > 1:
            (n0, a), (n1, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[a, b]], side[b], ones[total], sums[total] = total, 1, n1, n0 + n1
            heapq.heappush(heap, (n0 + n1, total))
            total += 1
        self.shape = len(counts), total - 1, parent, side, ones, sums

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.expand()

    def expand(self) -> None:
        n_leaves, root, parent, side, ones, sums = self.shape
        paths, at = [], np.arange(n_leaves)
        while (live := at != root).any():
            paths.append((np.flatnonzero(live), parent[at[live]], side[at[live]]))
            at = np.where(live, parent[at], root)
        owner = np.concatenate([p[0] for p in paths]) if paths else np.empty(0, int)
        order = np.lexsort((-np.repeat(np.arange(len(paths)), [len(p[0]) for p in paths]), owner))
        node = np.concatenate([p[1] for p in paths])[order] if paths else np.empty(0, np.int32)
        self.length = np.bincount(owner, minlength=n_leaves)
        self.start = self.length.cumsum() - self.length
        # Each step of each path, word after word.
        bit = np.concatenate([p[2] for p in paths])[order] if paths else np.empty(0, np.int8)
        #: A hash of the node, with the bit taken there as its lowest bit.
        self.hash = (node.astype(np.uint32) * np.uint32(0x85EBCA6B) & ~np.uint32(1)) | bit.astype(np.uint32)
        #: The prior weight of a one (real part) and of a zero at the node.
        one, zero = ones[node], (sums - ones)[node]
        self.prior = (PRIOR * one / (one + zero) + 0.001 + 1j * (PRIOR * zero / (one + zero) + 0.001)).astype(np.complex64)
        # Signs of a word that later words can use: its last non-ASCII letter, and a last byte that is no letter.
        self.letter, self.ending = np.zeros(n_leaves, np.int64), np.zeros(n_leaves, np.int64)
        for word, i in self.index.items():
            high = [c for c in word.decode() if c > "\x7f"] if not word.isascii() else ()
            self.letter[i] = ord(high[-1]) if high else 0
            self.ending[i] = word[-1] if word and word[-1] < 128 and not chr(word[-1]).isalnum() else 0
        self.end = self.index.get(END, 0)


@dataclass
class Counts:
    tree: Tree
    #: Counts of zeros and ones, as complex numbers, for each hashed context.
    tables: np.ndarray


@dataclass
class Mixer:
    """How the predictors' odds are combined."""

    #: Weight of each predictor, by depth.
    weights: np.ndarray
    #: What the adaptive map adds to the odds, by depth and step.
    map: np.ndarray


def contexts(tree: Tree, words: np.ndarray) -> np.ndarray:
    """The two contexts of every word in texts that follow each other, each closed by its end."""
    before = np.r_[tree.end, words[:-1]].astype(np.int64)
    signs = (tree.letter[before] > 0) | (before == tree.end)
    last = np.maximum.accumulate(np.where(signs, np.arange(len(words)), 0))
    return np.stack([before, (tree.letter[before[last]] << 8) + tree.ending[before] + (1 << 40)])


def spread(tree: Tree, words: np.ndarray, seen: np.ndarray):
    """For each bit of a block of words: its word, value, depth, place in the paths and slot in each context's table."""
    lengths = tree.length[words]
    first = lengths.cumsum() - lengths
    every = np.arange(lengths.sum())
    owner = np.repeat(np.arange(len(words)), lengths)
    depth = np.minimum(every - np.repeat(first, lengths), DEPTHS - 1)
    place = every + np.repeat(tree.start[words] - first, lengths)
    own = tree.hash[place]
    bit = (own & np.uint32(1)).astype(np.int64)
    own &= ~np.uint32(1)
    slots = []
    for context in seen:
        mixed = np.repeat((context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32), lengths)
        mixed ^= own
        mixed *= np.uint32(0xC2B2AE35)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x27D4EB2F)
        slots.append((mixed >> np.uint32(32 - SLOT_BITS)).astype(np.int64))
    return owner, bit, depth, place, slots


def evidence(known: Counts, place: np.ndarray, slots: list[np.ndarray], own: np.ndarray | None = None) -> list[np.ndarray]:
    """Log odds of a one by each predictor; ``own`` are bits that are in the counts and are left out, each for itself."""
    prior = known.tree.prior[place]
    one, zero = prior.real.copy(), prior.imag.copy()
    rows = [np.log(one / zero)]
    if own is not None:
        one -= own
        zero -= 1 - own
    for table, slot in zip(known.tables, slots):
        counts = table[slot]  # zeros are the real part and ones the imaginary one, so both come at once
        rows.append(np.log((counts.imag + one) / (counts.real + zero)))
    return rows


def mixed(weights: np.ndarray, depth: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    return sum(w[depth] * row for w, row in zip(weights.T.astype(np.float32), rows))


def step(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(2 * odds) + STEPS // 2, 0, STEPS - 1).astype(np.int64)


def solve(sums: np.ndarray) -> np.ndarray:
    """Weights per depth from summed curvature and response; without data each predictor has an equal share."""
    curve = sums[:, :INPUTS] + np.eye(INPUTS)
    return np.linalg.solve(curve, (sums[:, INPUTS] + 1 / INPUTS)[..., None])[..., 0]


def blocks(tree: Tree, texts_: list[str]):
    """Blocks of word indexes and their contexts, with the number of each word's text."""
    words = [tokens(text) for text in texts_]
    numbers = np.repeat(np.arange(len(words)), list(map(len, words)))
    flat = np.concatenate([np.fromiter(map(tree.index.get, own, repeat(0)), np.int64, len(own)) for own in words])
    seen = contexts(tree, flat)
    for at in range(0, len(flat), BLOCK):
        yield flat[at:at + BLOCK], seen[:, at:at + BLOCK], numbers[at:at + BLOCK]


def gathered(docs: DataFrame, make, size: int) -> np.ndarray:
    """The sum over all texts of an array of ``size`` numbers.

    ``make()`` runs once per task and returns a function that takes texts and
    the array to add to.  Tasks hand on stretches that are not empty.  Each is
    added up by the task it is sent to, which holds only sums, however many
    there are to add.  The total, whose size is fixed, reaches the driver.
    """
    import pyarrow as pa

    stretch = 1 << 11

    def batch_of(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"at": pa.array(parts, pa.int64()),
                                           "part": pa.array([p.astype(np.float32).tobytes() for p in parts.values()], pa.binary())})

    def run(batches):
        add, total = make(), np.zeros(size, np.float64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                add(batch.column("text").slice(start, SLICE).to_pylist(), total)
        yield batch_of({i: total[i:i + stretch] for i in range(0, size, stretch) if total[i:i + stretch].any()})

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column("at").to_pylist(), batch.column("part")):
                part = np.frombuffer(part.as_buffer(), np.float32)
                sums[at] = sums[at] + part if at in sums else part.astype(np.float64)
        yield batch_of(sums)

    out = np.zeros(size, np.float32)
    schema = "at long, part binary"
    for row in docs.select("text").mapInArrow(run, schema).repartition("at").mapInArrow(add_up, schema).toLocalIterator():
        part = np.frombuffer(row["part"], np.float32)
        out[row["at"]:row["at"] + len(part)] = part
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of all texts, with the number of times in training texts."""
    import pyarrow as pa

    def run(batches):
        counts: Counter[bytes] = Counter()

        def flush():
            batch = pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.binary()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return batch

        for batch in batches:
            for text, unseen in zip(batch.column("text"), batch.column("held_out")):
                if not unseen.as_py():
                    counts.update(tokens(text.as_py()))
                if len(counts) > GATHERED:
                    yield flush()
        yield flush()

    found = docs.select("text", "held_out").mapInArrow(run, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def count_contexts(train: DataFrame, tree: Broadcast) -> np.ndarray:
    """How often each bit followed each hashed context in all training texts."""
    slots = 2 << SLOT_BITS

    def make():
        own = tree.value

        def add(texts_, total):
            for words, seen, _ in blocks(own, texts_):
                _, bit, _, _, found = spread(own, words, seen)
                for i, slot in enumerate(found):
                    np.add.at(total, i * slots + 2 * slot + bit, 1.0)
        return add

    return gathered(train, make, 2 * slots).view(np.complex64).reshape(2, -1)


def learn_mixing(train: DataFrame, counts: Broadcast) -> Mixer:
    """Weights from two quarters of the training texts, and the map from the others."""
    def predicted(weights, add):
        """Call ``add`` with the total and each block's bits, depths, predictors and mixed odds."""
        def make():
            known = counts.value

            def run(texts_, total):
                for words, seen, _ in blocks(known.tree, texts_):
                    _, bit, depth, place, found = spread(known.tree, words, seen)
                    x = evidence(known, place, found, bit)
                    add(total, bit, depth, x, mixed(weights, depth, x))
            return run
        return make

    def add_curve(total, bit, depth, x, odds):
        sums = total.reshape(DEPTHS, INPUTS + 1, INPUTS)
        p = 1 / (1 + np.exp(-np.clip(odds, -9, 9)))
        curve = p * (1 - p)
        wanted = curve * odds + bit - p
        for i in range(INPUTS):
            for j in range(i + 1):
                sums[:, i, j] += np.bincount(depth, curve * x[i] * x[j], DEPTHS)
                sums[:, j, i] = sums[:, i, j]
            sums[:, INPUTS, i] += np.bincount(depth, wanted * x[i], DEPTHS)

    def add_outcome(total, bit, depth, _, odds):
        total += np.bincount((depth * STEPS + step(odds)) * 2 + bit, minlength=len(total))

    own = quarter(F.col("doc_id"))
    weights = np.full((DEPTHS, INPUTS), 1 / INPUTS)
    for turn in range(2):
        sums = gathered(train.where(own == turn), predicted(weights, add_curve), DEPTHS * (INPUTS + 1) * INPUTS)
        weights = solve(sums.reshape(DEPTHS, INPUTS + 1, INPUTS).astype(float))
    outcomes = gathered(train.where(own > 1), predicted(weights, add_outcome), DEPTHS * STEPS * 2)
    zeros, ones = outcomes.reshape(DEPTHS, STEPS, 2).transpose(2, 0, 1)
    middle = (np.arange(STEPS) - STEPS // 2) / 2
    prior = 1 / (1 + np.exp(-middle))
    seen_odds = np.log((ones + 50 * prior) / (zeros + 50 * (1 - prior)))
    return Mixer(weights, ((seen_odds - middle) / 2).astype(np.float32).ravel())


def word_scores(known: Counts, mixer: Mixer, words: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """log10 probability of each word of a block."""
    owner, bit, depth, place, slots = spread(known.tree, words, seen)
    odds = mixed(mixer.weights, depth, evidence(known, place, slots))
    odds += mixer.map[depth * STEPS + step(odds)]
    odds *= (1 - 2 * bit).astype(np.float32)
    return -np.bincount(owner, np.log1p(np.exp(np.minimum(odds, 60))), len(words)) / np.log(10)


def score(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Scores of every text by a model of the texts that are not held out.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``; ``base_score`` is that of smoothed word counts alone.
    """
    spark = docs.sparkSession
    docs = texts(docs).withColumn("held_out", is_held_out(F.col("doc_id")))
    table = materialize(word_counts(docs), "words")
    total, kinds = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words = [(bytes(word), n) for word, n in frequent_terms(table, "n", ["word", "n"], frequent)]
    words.sort(key=lambda row: (-row[1], row[0]))  # frequent words side by side in memory are found faster
    other, other_kinds = total - sum(n for _, n in words), kinds - len(words)
    train, tree = docs.where("not held_out"), Tree(words, other)
    shape = spark.sparkContext.broadcast(tree)
    known = spark.sparkContext.broadcast(Counts(tree, count_contexts(train, shape)))
    shape.unpersist()
    mixer = learn_mixing(train, known)
    counts = np.array([0, *(n for _, n in words)], float)
    base = np.log10((counts + 0.5) / (total + 0.5 * (kinds + 1)))
    base[0] = 0  # words of the shared leaf get their part from the join below

    def make():
        own = known.value

        def run(cols):
            n, size = len(cols["text"]), own.tree.index
            sums = np.zeros((3, n))
            for words_, seen, number in blocks(own.tree, cols["text"]):
                for row, values in zip(sums, (word_scores(own, mixer, words_, seen), base[words_], words_ > 0)):
                    row += np.bincount(number, values, n)
            out = {name: [] for name in ("doc_id", "key", "times", "n_bytes", "n_tokens", "n_known", "base_score", "score")}
            for i, (doc_id, text) in enumerate(zip(cols["doc_id"], cols["text"])):
                all_words = tokens(text)
                rare = Counter(word for word in all_words if word not in size)
                extra = len(rare)
                out["doc_id"] += [doc_id] * (extra + 1)
                out["key"] += [NO_TERM + str(doc_id).encode(), *rare]
                out["times"] += [0, *rare.values()]
                for name, value in (("n_bytes", len(text.encode())), ("n_tokens", len(all_words)), ("n_known", int(sums[2, i])),
                                    ("base_score", sums[1, i]), ("score", sums[0, i])):
                    out[name] += [value, *[0] * extra]
            return out
        return run

    parts = map_slices(docs.select("doc_id", "text"), make, "doc_id long, key binary, times long, n_bytes long, n_tokens long, "
                                                            "n_known long, base_score double, score double")
    found = parts.join(table.select(F.col("word").alias("key"), "n"), "key", "left")
    seen_times = F.when(F.col("n") > 0, F.col("times")).otherwise(0)

    def share(of: float, kinds_: int) -> Column:
        return F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(of + 0.5 * (kinds_ + 1))))

    bits = -F.col("score") / F.lit(float(np.log10(2)))
    return (found.groupBy("doc_id").agg(
                F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + seen_times).alias("n_known"),
                F.sum(F.col("base_score") + share(total, kinds)).alias("base_score"),
                F.sum(F.col("score") + share(other, other_kinds)).alias("score"), F.sum("n_bytes").alias("n_bytes"))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                    F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
                    (bits / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model of the rest of the corpus predicts every document."""
    return score(read_table(spark, folder, "documents"))
