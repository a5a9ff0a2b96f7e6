"""The divergence audit against a plain reading of its definition, on made-up texts with odd ones among them."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tracewright.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n int, term string"


def _texts():
    draw = np.random.default_rng(5)
    words = ["a", "ab", "Eightcha", "ninechars", "Sixteencharacter", "seventeencharacte", "x" * 40, "y" * 3000, "ÄÖÜ", "中文字符没有空格" * 5, "don't", "B2B"]
    rows = [(" ".join(draw.choice(words, draw.integers(0, 30))), ["en", "de", ""][i % 3], f"s{draw.integers(4)}") for i in range(200)]
    return [*rows, *rows[:30], (None, "en", "only null"), ("", None, None), ("12 _ \x00", "xx", "s1"), ("one", "xx", "s2"), ("a " * 50000, "en", "s1")]


def _terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(rows, least, top):
    counts, documents = {}, {}
    for text, lang, source in rows:
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(_terms(text))
        documents.setdefault(lang or "", Counter()).update(set(_terms(text)))
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 2) // (sum(count[x] for x in kept) + 2 * len(kept)) for t in kept}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-differ(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


def test_divergence_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 3)  # so that a language has several blocks
    rows = _texts()
    table = spark.createDataFrame([(i, *row, i, "") for i, row in enumerate(rows)], SCHEMA).repartition(5)
    got = [tuple(r) for r in source_divergence.source_divergence(table, least_documents=10, top=4).collect()]
    want = list(_expected(rows, 10, 4))
    assert len(got) == len(want) and set(got) == set(want)
    assert source_divergence.source_divergence(table.where(F.lit(False))).count() == 0


def test_terms_of_all_lengths_are_counted_by_document_and_group():
    texts, group = [text or "" for text, *_ in _texts()], np.arange(len(_texts())) // 50
    # A slice of a longer array, as batches can be.
    terms, owner, n, documents = source_divergence.count_terms(pa.array(["before", *texts])[1:], group)
    got = {(t, g): (a, b) for t, g, a, b in zip(terms.to_pylist(), owner.tolist(), n.tolist(), documents.tolist())}
    want = {}
    for text, g in zip(texts, group):
        for t, count in Counter(_terms(text)).items():
            a, b = want.get((t, g), (0, 0))
            want[t, g] = (a + count, b + 1)
    assert got == want and len(terms) == len(want)


def test_shares_are_exact_beyond_64_bits():
    for count, total in [(2, 7), (5 * 10**14, 8 * 10**14 + 1), (3, 3), (9 * 10**14 - 1, 9 * 10**14)]:
        assert source_divergence.share(np.array([count]), np.array([total]))[0] == 1 + 10**9 * count // total
