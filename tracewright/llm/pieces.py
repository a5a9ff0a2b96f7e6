"""Byte-level BPE: encoding whole texts, and the stretches that are encoded on their own.

A byte-level BPE tokenizer splits a text into pieces (words with their
leading blank, digit runs, punctuation, white space) and encodes each piece on
its own.  The vocabulary comes from a ``tokenizers`` file.  ``tiktoken``
encodes with it, because it gives the same ids several times faster.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import regex
import tiktoken

from tracewright.llm.bpe_codec import byte_symbols

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SPLIT = regex.compile(PATTERN)


def blank_separated(text: str) -> list[str]:
    """The text cut before every blank and line break, which no piece reaches over from the left.

    A blank in front of a word is left out and a line break stays.
    """
    return text.replace("\n", " \n").split(" ")


class PieceEncoder:
    """Encodes texts by one tokenizer file; strings of its special tokens are those tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in specials}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN,
                                          mergeable_ranks=ranks, special_tokens=specials)
        self.specials = set(specials)
        longest_first = sorted(specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if specials else None

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def parts(self, text: str) -> list[str]:
        """The text cut at the strings of special tokens, which are parts of their own."""
        if self.special is None or not self.special.search(text):
            return [text] if text else []
        return [part for part in self.special.split(text) if part]

    def frequencies(self, text: str) -> Counter[str]:
        """How often each stretch that is encoded on its own occurs in the text: words with their blank, or pieces."""
        total: Counter[str] = Counter()
        for part in self.parts(text):
            first, *words = blank_separated(part)
            counts = Counter(words)
            if part in self.specials:
                total[part] += 1
            elif is_loose(first) and words or any(map(is_loose, counts)):
                total.update(SPLIT.findall(part))
            else:
                total.update({literal(word): n for word, n in counts.items()})
                total[first] += 1
        return total


def literal(word: str) -> str:
    """A word of :func:`blank_separated` as it stands in the text."""
    return word if word[0] == "\n" else " " + word


def is_loose(word: str) -> bool:
    """Whether white space at a word's end may belong to one piece with what follows."""
    return not word or word[-1].isspace()


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept between its tasks."""
    return PieceEncoder(path)
