"""BPE encoding by dynamic programming over prefixes, and decoding.

The BPE encoding of a text has a useful property: the encoding of a prefix
ends in exactly one token, and two encodings can be joined if and only if BPE
would leave the pair at the joint alone.  So it is enough to store the last
token of every prefix.  For each position, an automaton lists the tokens that
end there; the one that is compatible with the last token before it is the
prefix's last token.  Following these back from the end gives the ids.  The
work grows with the length of the piece, where merging step by step can grow
with its square.

The tokenizer file may have a normaliser of NFC, white space and lower case,
a pattern that selects pieces, byte-level symbols and a word-end suffix.
A null or empty text has no ids and decodes to the empty text.  Letters that
Unicode has gained since version 15 may be split otherwise than by other
libraries.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.tables import map_slices, read_table, texts, tokenizer_file

#: Stands for the word-end suffix inside the automaton; a private character no byte maps to.
WORD_END = "\ue000"
#: Words, pieces and pairs that a worker remembers, of each; a full memory is emptied, which costs only time.
CACHED = 600_000
NEVER = float("inf")


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PrefixBpe:
    """Exact BPE over one vocabulary with ranked merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        def own(token: str) -> str:
            return token[:-len(suffix)] + WORD_END if suffix and token.endswith(suffix) else token

        self.suffix = bool(suffix)
        self.ids = {own(token): i for token, i in vocab.items()}
        self.rank = {(own(a), own(b)): r for r, (a, b) in enumerate(merges)}
        #: How a token that BPE can produce was merged: its halves and their rank.
        self.halves: dict[str, tuple[str, str, float]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        merged = {a + b for a, b in self.rank}
        for token in self.ids:
            if token not in merged:
                self.automaton.add_word(token, token)
        for (a, b), r in self.rank.items():
            # Halves come before what they make, so both are known; a pair that BPE never leaves whole makes nothing.
            if a + b not in self.halves and self._meets(a, b, r):
                self.halves[a + b] = (a, b, r)
                self.automaton.add_word(a + b, a + b)
        self.automaton.make_automaton()

    def _meets(self, left: str, right: str, until: float = NEVER) -> bool:
        """Whether no merge of rank below ``until`` crosses the joint of two tokens.

        Both tokens are followed upwards from the symbols at the joint.  A
        merge across it happens when its rank comes before those of the
        merges that take up either side; of equal ranks the leftmost is first.
        """
        ups_left, ups_right = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, next_a), (b, next_b) = ups_left[i], ups_right[j]
            across = self.rank.get((a, b), NEVER)
            if across < until and across < next_a and across <= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens at one edge of a token from the symbol up, each with the rank of the merge that takes it up."""
        chain_, rank = [], NEVER
        while True:
            chain_.append((token, rank))
            if token not in self.halves:
                return chain_[::-1]
            *halves, rank = self.halves[token]
            token = halves[side]

    def compatible(self, left: str, right: str) -> bool:
        """Whether BPE leaves the pair alone where the two tokens meet; the answer is remembered."""
        if len(self.pairs) > CACHED:
            self.pairs.clear()
        known = self.pairs[left, right] = self._meets(left, right)
        return known

    def encode(self, symbols: str) -> list[int]:
        """Ids of a piece that is given as byte symbols, without its suffix."""
        if not symbols:
            return []
        text = symbols + WORD_END if self.suffix else symbols
        last: list[str | None] = [None] * (len(text) + 1)
        pairs = self.pairs
        for end, token in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = end - len(token)
                if before:
                    previous = last[before]
                    if previous is None:
                        continue
                    fits = pairs.get((previous, token))
                    if not (self.compatible(previous, token) if fits is None else fits):
                        continue
                last[end] = token
        ids, at = [], len(text)
        while at:
            token = last[at]
            if token is None:
                raise ValueError(f"no token of the vocabulary ends at symbol {at} of {symbols[:80]!r}")
            ids.append(self.ids[token])
            at -= len(token)
        return ids[::-1]


class Codec:
    """Text to ids and back for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.bpe = PrefixBpe(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.symbols = byte_symbols()
        self.tokens = {i: token for token, i in (model["vocab"] | self.specials).items()}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > CACHED:
                self.pieces.clear()
            ids = self.bpe.encode("".join(map(self.symbols.__getitem__, piece.encode())))
            ids = self.pieces[piece] = array("i", ids).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a stretch without blanks; no piece or composed character reaches over a blank."""
        if len(self.words) > CACHED:
            self.words.clear()
        # Lower case goes character by character, so a final sigma gets no form of its own.
        plain = unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3").lower()
        ids = self.words[word] = b"".join(map(self._piece, self.split.findall(plain)))
        return ids

    def encode(self, text: str) -> np.ndarray:
        codes = []
        for part in self.special.split(text) if self.special.search(text) else [text]:
            if part in self.specials:
                codes.append(array("i", [self.specials[part]]).tobytes())
                continue
            words = part.replace("\n", " ").split(" ")
            for word, ids in zip(words, map(self.words.get, words)):
                codes.append(self._word(word) if ids is None else ids)
        return np.frombuffer(b"".join(codes), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by blanks, as a file without a decoder asks for; special tokens stay."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The worker's codec for a tokenizer file, kept between its tasks."""
    return Codec(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text."""
    def make():
        own = codec(tokenizer)
        return lambda cols: {"doc_id": cols["doc_id"], "ids": list(map(own.encode, cols["text"]))}

    return map_slices(texts(docs), make, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; null ids decode to the empty text."""
    def make():
        own = codec(tokenizer)
        return lambda cols: cols | {"decoded": [own.decode(ids or ()) for ids in cols["ids"]]}

    return map_slices(encoded.select("doc_id", "ids"), make, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, to compare tokenised copies of a corpus."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    coded = decode(encode(read_table(spark, folder, "documents"), path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
