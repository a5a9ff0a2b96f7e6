"""Text operators against brute force, round trips and held-out labels, on small made-up rows with odd ones among them."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tracewright.llm import (bpe_codec, components, context_mixing, exact_dedup, minhash_dedup, packing,
                             pii_surrogates, quality_classifier, quality_rules, terms, token_counts, warc_revisits)

SCHEMA = "doc_id long, text string, key string, n int"
LONG = " ".join(f"word{i * 7919 % 4001}" for i in range(6000))
BASE = [f"token{i}" for i in range(60)]
TEXTS = ["", None, " \n\t", "one", "a b  c\n\nd ", "The same text.", "The  same text.\n", "The same text.", LONG, LONG + " end",
         " ".join(BASE), " ".join([*BASE[:58], "x", "y"]), " ".join([*BASE[2:], "z"]), "ÉCOLE Σας naïve <|endoftext|> it's",
         "again and again and " * 30, "mail jo.1@mail.example.com or +1 (437) 555-0100", "x\x1cy\x85z 　q"]


@pytest.fixture(scope="module")
def docs(spark):
    """The columns ``key`` and ``n`` carry names that operators use themselves."""
    return spark.createDataFrame([(i, text, "k", i) for i, text in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    return {name: (f"{folder}/{name}.json", Tokenizer.from_file(f"{folder}/{name}.json"))
            for name in ("word_bpe_49k", "byte_bpe_50k")}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda body: F.length(body).cast("string")])
def test_exact_groups_compare_content_even_if_digests_clash(docs, digest):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(members)[1], len(members)) for members in groups.values() for _, i in members}
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_groups(docs, digest=digest).collect()}
    assert got == want


def test_near_groups_equal_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = _words(text)
        n = min(5, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in minhash_dedup.near_groups(docs).collect()}
    assert got == {i: (root[i], len(sets[i])) for i in sets}


def test_near_groups_over_many_blocks(spark, monkeypatch):
    # Each text shares most words with its neighbours and none with far ones; two chains share no word.
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCUMENTS", 4)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{j}" for j in range(i, i + 60))) for i in range(120)]
    got = minhash_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 2 for i in range(120)}


def test_block_links_join_what_all_pairs_join():
    rng = np.random.default_rng(5)
    base = rng.choice(100_000, (4, 9_000), replace=False).astype(np.uint64)
    sets = [np.unique(base[i % 4][rng.random(9_000) < 0.75 + 0.24 * rng.random()]) for i in range(40)]
    rows = pd.DataFrame({"id": range(40), "component": range(40), "shingles": [s.tobytes() for s in sets]})
    for left, right in ((rows, rows), (rows[:25], rows[25:]), (rows[:0], rows)):
        pairs = [(a, b) for a in left["id"] for b in right["id"] if a != b
                 and 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
        found = list(minhash_dedup.joining_links(left, right, 75).itertuples(index=False, name=None))
        assert set(found) <= set(pairs) and len(found) < 40

        def groups(links):
            root = list(range(40))
            for a, b in links:
                root = [root[a] if r == root[b] else r for r in root]
            return {frozenset(i for i in range(40) if root[i] == r) for r in root}

        assert groups(found) == groups(pairs)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert components.components(links).select("component").distinct().count() == 1


def test_codec_equals_the_library_and_decodes(docs, tokenizers):
    path, library = tokenizers["word_bpe_49k"]
    for row in bpe_codec.decode(bpe_codec.encode(docs, path), path).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_by_both_ways_equal_the_library(docs, tokenizers):
    path, library = tokenizers["byte_bpe_50k"]
    want = {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(TEXTS)}
    for frequent in (5, 1000):  # almost all pieces by the join, and all by the dictionary
        got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path, frequent=frequent).collect()}
        assert got == want


def test_packed_pieces_restore_every_document(docs, tokenizers):
    path, library = tokenizers["byte_bpe_50k"]
    rows = packing.pack(packing.cut_documents(docs, path, length=128), capacity=128).toPandas()
    for i, text in enumerate(TEXTS):
        own = rows[rows.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (own.length.iloc[1:] == 128).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 128 and own.offset.tolist() == [0, *own.length.cumsum()[:-1]]


def test_packed_documents_hold_their_tokens(spark, docs, tokenizers):
    path, library = tokenizers["byte_bpe_50k"]
    rows = packing.pack_documents(spark, docs, path).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(rows[rows.doc_id == i].sort_values("piece").ids), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.length.tolist() == [len(ids) // 4 for ids in own.ids]
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= packing.LENGTH


def test_repetition_counts_equal_brute_force(docs):
    for row in quality_rules.quality(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))


# With 60 frequent words a quarter of the words take the way of rare ones, which know no context.
@pytest.mark.parametrize("frequent, share", [(60, 1.0), (100, 0.95)])
def test_base_scores_and_gain_of_context(spark, frequent, share):
    # Two made-up languages: a word tells which words may follow.
    draw = np.random.default_rng(1)
    texts = [" ".join(f"{'ab'[i % 2]}{draw.integers(40)}" for _ in range(80)) for i in range(1500)] + ["", None]
    rows = context_mixing.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), frequent).toPandas()
    train = Counter(w for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1 for w in [*_words(t), None])
    total = sum(train.values())
    for row in rows.itertuples():
        own = [*_words(texts[row.doc_id]), None]
        base = sum(math.log10((train[w] + 0.5) / (total + 0.5 * (len(train) + 1))) for w in own)
        assert row.n_tokens == len(own) and row.base_score == pytest.approx(base) and row.score < 0
    unseen = rows[rows.held_out]
    assert unseen.score.sum() > share * unseen.base_score.sum()


def test_language_scores_do_not_depend_on_partitions(spark):
    draw = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in draw.zipf(1.5, 60) % 500) for _ in range(300)] + ["", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = (context_mixing.score(table.repartition(n), 200).toPandas().set_index("doc_id").sort_index() for n in (1, 16))
    assert one.n_tokens.equals(many.n_tokens) and np.allclose(one.score, many.score, rtol=1e-5)


def test_context_counts_equal_brute_force(spark):
    texts = ["a b a b c", "b a", "", "c a b"]
    words = Counter(w for t in texts for w in context_mixing.tokens(t))
    tree = context_mixing.Tree(sorted(words.items()), 0)
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    tables = context_mixing.count_contexts(table, spark.sparkContext.broadcast(tree))
    tree.expand()
    pairs = Counter()
    for text in texts:
        before = context_mixing.END
        for word in context_mixing.tokens(text):
            pairs[before, word] += 1
            before = word
    # After each word, the first bit of the next one's path was seen as often as brute force finds it.
    for before in words:
        bits = [0, 0]
        for word in words:
            at = tree.start[tree.index[word]]
            bits[tree.hash[at] & 1] += pairs[before, word]
        *_, slots = context_mixing.spread(tree, np.array([tree.index[before]]), np.array([[tree.index[before]], [0]]))
        found = tables[0][slots[0][0]]
        assert (found.real, found.imag) == tuple(bits)


def test_classifier_learns_a_pair_of_words_on_held_out_rows(spark):
    # The made-up label needs both words or neither, which no sum over single words can tell.
    rows = [(i, " ".join(["red"] * (i % 2) + ["round"] * (i // 2 % 2) + ["thing"]), int(i % 2 == i // 2 % 2)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, 1)], "doc_id long, text string, quality int")
    scored = quality_classifier.score(table, quality_classifier.train(table, table)).join(table, "doc_id").toPandas()
    unseen = scored[scored.held_out]
    assert len(scored) == 601 and (unseen.predicted == unseen.quality).mean() > 0.95


def test_classifier_lets_words_and_metadata_interact(spark):
    # The made-up label depends on whether the word suits the source, which neither tells alone.
    rows = [(i, ["red thing", "thing"][i % 2], "ab"[i // 2 % 2], int(i % 2 == i // 2 % 2)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, None, 1)], "doc_id long, text string, source string, quality int")
    model = quality_classifier.train(table, table, metadata=["source"])
    scored = quality_classifier.score(table, model).join(table, "doc_id").toPandas()
    unseen = scored[scored.held_out]
    assert len(scored) == 601 and (unseen.predicted == unseen.quality).mean() > 0.95


def test_surrogates_keep_format_coreference_and_distinctness(spark):
    # Invented people and numbers.
    rows = [(i, f"Mr. John Smith, Frau Eva Braun, +1 (437) 555-{i:04d}, 4111 1111 1111 1111", i) for i in range(300)]
    out = pii_surrogates.replace_personal_data(
        spark.createDataFrame([*rows, (300, None, 0), (301, "nothing here", 0)], "doc_id long, text string, n_replaced int")).toPandas()
    texts = out.set_index("doc_id").text
    assert texts[300] is None and texts[301] == "nothing here"
    people = {re.match(r"Mr\. (\w+o) (\w+), Frau (\w+a) (\w+),", t).groups() for t in texts[:300]}
    phones = {re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", t)[0] for t in texts[:300]}
    assert len(people) == 1 and len(phones) == 300 and not texts[:300].str.contains("Smith|4111 1111").any()


@pytest.mark.parametrize("mention, kept", [
    ("+14375550100", "+1"), ("+1437 555-0100", "+1"), ("+1 (437) 555-0100", "+1 ("), ("+4915155501000", "+49"),
    ("+35315550100", "+353"), ("+99955501000", "+")])
def test_phone_numbers_keep_only_their_calling_code(monkeypatch, mention, kept):
    # Invented numbers.  Every digit that is replaced becomes the next one.
    monkeypatch.setattr(pii_surrogates, "_like", lambda value, _: re.sub(r"\d", lambda d: str((int(d[0]) + 1) % 10), value))
    value = pii_surrogates.canonical("phone", mention)
    written = pii_surrogates.render("phone", mention, pii_surrogates.surrogate(b"own key", "phone", value))
    assert re.sub(r"\d", "0", written) == re.sub(r"\d", "0", mention) and os.path.commonprefix([written, mention]) == kept
    assert all(a != b for a, b in zip(written[len(kept):], mention[len(kept):]) if b.isdigit())


def test_written_phone_numbers_stay_distinct_and_are_nobodys(spark):
    # Invented numbers, so short that many first surrogates clash.
    numbers = {f"+852 1{i % 10} {i // 10:02d}" for i in range(300)}
    rows = spark.createDataFrame(list(enumerate(sorted(numbers))), "doc_id long, text string")
    written = [re.sub(r"\D", "", r.text) for r in pii_surrogates.replace_personal_data(rows).collect()]
    assert len(set(written)) == len(numbers) and not set(written) & {re.sub(r"\D", "", n) for n in numbers}


def test_crowded_formats_settle_and_any_column_passes(spark):
    # Invented mailboxes, more than there are surrogates of their length; a column has a name that the operator uses.
    boxes = [f"{a}@mail.example.com" for a in "abcdefghijklmnopqrstuvwxyz"]
    boxes += [f"{a}{b}@mail.example.com" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrst"][:500]
    rows = spark.createDataFrame([(i, f"to {box}", i) for i, box in enumerate(boxes)], "doc_id long, text string, `_attempts` int")
    out = pii_surrogates.replace_personal_data(rows.withColumn("attempts", F.col("_attempts"))).collect()
    written = {r.text for r in out}
    assert len(written) == len(boxes) and not written & {f"to {box}" for box in boxes}
    assert all(r.doc_id == r._attempts == r.attempts for r in out)


def test_longer_surrogates_keep_their_kind():
    for kind, value in [("card", "4111111111111111"), ("phone", "+14375550100"), ("ssn", "078051120"), ("ip", "192.0.2.1")]:
        new = {pii_surrogates.surrogate(b"own key", kind, value, attempt) for attempt in range(64)}
        assert len(new) == 64 and all(re.fullmatch(r"[+\d]+|[\da-f.:]+", n) for n in new)
    assert pii_surrogates.render("ssn", "078-05-1120", "1234567890") == "123-45-67890"


def test_addresses_end_before_a_full_stop():
    found = pii_surrogates.entities("From 192.0.2.17. Not 1.2.3.4.5, but 192.0.2.18")
    assert [value for *_, value in found] == ["192.0.2.17", "192.0.2.18"]


def test_names_are_replaced_without_their_title_too(spark):
    # Invented people.
    text = "Smith came. Mr. John Smith met Frau Braun; John's smithy, SMITH said, is Braun's. Write to Smith@mail.example.com, Smithson."
    out = pii_surrogates.replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = re.fullmatch(r"(\w+) came\. Mr\. (\w+) (\w+) met Frau (\w+); (\w+)'s smithy, (\w+) said, is (\w+)'s\. "
                         r"Write to \w+@\w+\.\w+\.com, Smithson\.", out.text).groups()
    smith, john, again, braun, untitled, upper, last = found
    assert smith == again == upper.capitalize() != "Smith" and upper.isupper()
    assert john == untitled != "John" and braun == last != "Braun" and out.n_replaced == 8


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.A.example/p?b=2&a=1", 0, 200, {"ETag": "v1", "Content-Length": "9"}, "d1"),
            (2, "https://a.example/p?a=1&b=2#x", 9000, 200, {"ETag": "v2"}, "d2"),
            (3, "http://a.example/p?a=1&b=2&utm_source=f", 8000, 304, {"etag": 'W/v1', "Date": "now", "Content-Length": "0"}, None),
            (4, "http://a.example/p?a=1&b=2", 20000, 304, {"ETag": "v1"}, None), (5, None, 5, 304, None, None),
            (6, "http://a.example/p?a=1&b=2", 0, 304, {"ETag": "v1"}, None), (7, "http://a.example/p?a=1&b=2", 9001, 304, None, None)]
    df = spark.createDataFrame(rows, "record_id long, url string, t long, status int, headers map<string,string>, digest string")
    got = {r.record_id: r for r in warc_revisits.resolve_revisits(df.withColumn("captured_at", F.timestamp_seconds("t"))).collect()}
    assert {i: r.outcome for i, r in got.items()} == {3: "resolved", 4: "changed", 5: "no_response", 6: "no_response", 7: "no_validator"}
    assert got[3].refers_to == 1 and got[3].headers == {"etag": "W/v1", "date": "now", "content-length": "9"}


def test_long_terms_stay_on_the_workers(spark, tokenizers):
    # Made-up texts without blanks, each frequent enough to be shared if it were short.
    path, library = tokenizers["byte_bpe_50k"]
    rows = [(i, ["中文字符没有空格" * (40 + i // 10), "short one"][i % 2]) for i in range(40)]
    table = spark.createDataFrame([(text, len(text)) for _, text in rows], "piece string, n long")
    assert {r.piece for r in terms.frequent_terms(table, "n", ["piece", "n"])} == {"short one"}
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    assert got == {i: len(library.encode(text, add_special_tokens=False).ids) for i, text in rows}


def test_empty_tables(docs, tokenizers):
    none, path = docs.where("false"), tokenizers["byte_bpe_50k"][0]
    for made in (exact_dedup.exact_groups(none), minhash_dedup.near_groups(none), quality_rules.quality(none),
                 context_mixing.score(none), token_counts.token_counts(none, path), pii_surrogates.replace_personal_data(none),
                 packing.pack(packing.cut_documents(none, path))):
        assert made.count() == 0
    assert hashlib.sha256(b"").hexdigest() == exact_dedup.exact_groups(docs).where("doc_id = 0").first().digest
