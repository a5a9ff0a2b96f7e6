"""Replacing personal data by surrogates of the same type.

E-mail addresses, phone, card and social security numbers, IP addresses,
secrets and names after a title are found by patterns, and a name found so is
replaced wherever the same document mentions it.  Each distinct entity gets one surrogate, derived from it with a secret key, so mentions in any
document stay mentions of one person or account:

* digits become digits and letters letters of the same script and case, and
  separators stay, so a replacement has its original's format;
* a given name gets an ending of the gender that its title states;
* phone numbers keep their international calling code;
* card numbers with a valid check digit keep a valid one.

Surrogates must also keep entities apart.  All distinct entities are
therefore checked together: where two would share a surrogate, or one would
get what is itself somebody's data, all but the first try the next derivation
until none is left.  Every second derivation is a character longer than the
one before, so this ends even where a format has too few values, as one-letter
mailboxes have.  Documents need only the few entities that moved on.

A null text stays null; texts without entities are returned as they are, and
all other columns, whatever their names, pass through.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.tables import map_slices, read_table, texts
from tracewright.session import materialize

#: Default key.  Anyone who knows it can test guesses, so publish data only with a key of your own.
KEY = b"tracewright"

MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Sr|г-н|господин", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|госпожа"
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)(?P<secret>[\w+/=-]{8,})",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "person": rf"\b(?P<title>{MALE}|{FEMALE})\b\.? (?P<person>[^\W\d_a-zа-я][^\W\d_]+(?: [^\W\d_a-zа-я][^\W\d_]+)?)",
}
#: A capitalised word, as names are.
NAME = re.compile(r"(?<!\w)[^\W\d_a-zа-я][^\W\d_]+(?!\w)")
#: The assigned international calling codes, none of which begins another; nothing where a number has none.
CALLING_CODE = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|21[1-3689]|2[2-46]\d|25[0-8]|29[01789]|35\d|37[0-8]|38[0-35-79]|42[013]|50\d|59\d|67[02-9]|68[0-35-9]|69[0-2]"
    r"|80[08]|85[02356]|87[08]|88[0-368]|96[0-8]|97[0-79]|99[2-68])|")
ENTITY = re.compile("|".join(f"(?P<{kind}_>{pattern})" for kind, pattern in PATTERNS.items()))
#: Every entity holds a sign, a digit or a title; other texts need no search.
HINT = re.compile(rf"[@=\d]|(?:{MALE}|{FEMALE})\b|(?i:token|secret|passw|key)")
#: From this attempt on, an IP address gets one of the longer kind, below the prefix kept for examples.
SHORT_ADDRESSES, LONG_ADDRESS = 32, "2001:db8:"
LETTERS = {"latin": ("aeiou", "bcdfghklmnprstvz"), "greek": ("αεηιου", "βγδκλμνπρστ"), "cyrillic": ("аеиоу", "бвгдзклмнпрст")}
ENDINGS = {"latin": ("o", "a"), "greek": ("ος", "α"), "cyrillic": ("ий", "а")}


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """``start, end, kind, value`` of each part to replace; a name's parts are entities of their own."""
    found, names = [], {}
    if not HINT.search(text):
        return found
    for match in ENTITY.finditer(text):
        kind = match.lastgroup if match.lastgroup in PATTERNS else match.lastgroup[:-1]
        start, end = match.span(kind if kind in ("secret", "person") else 0)
        if kind == "person":
            gender = "male" if re.fullmatch(MALE, match["title"]) else "female"
            *given, surname = text[start:end].split(" ")
            if given:
                found.append((start, start + len(given[0]), gender, given[0]))
                names.setdefault(given[0].lower(), gender)
            found.append((end - len(surname), end, "surname", surname))
            names.setdefault(surname.lower(), "surname")
        else:
            found.append((start, end, kind, text[start:end]))
    return _with_untitled(text, found, names) if names else found


def _with_untitled(text: str, found: list[tuple[int, int, str, str]], names: dict[str, str]) -> list[tuple[int, int, str, str]]:
    """``found`` and, between its parts, every other mention of the names, each of the kind it was first found as."""
    out, at = [], 0
    for part in [*found, (len(text), len(text), "", "")]:
        for match in NAME.finditer(text, at, part[0]):
            if kind := names.get(match[0].lower()):
                out.append((*match.span(), kind, match[0]))
        out.append(part)
        at = part[1]
    return out[:-1]


def canonical(kind: str, value: str) -> str:
    """What mentions of one entity have in common: digits without separators, other values without case."""
    if kind in ("card", "phone", "ssn"):
        return "+" * value.startswith("+") + re.sub(r"\D", "", value)
    return value if kind == "secret" else value.lower()


def script(char: str) -> str:
    return "greek" if "Ͱ" <= char <= "Ͽ" else "cyrillic" if "Ѐ" <= char <= "ӿ" else "latin"


@lru_cache(maxsize=100_000)
def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a canonical value; another ``attempt`` gives another one, in time a longer one."""
    longer = attempt // 2
    seed = hashlib.blake2b(f"{kind}|{attempt}|{value}".encode(), key=key, digest_size=32).digest()
    draw = random.Random(int.from_bytes(seed, "big"))
    if kind == "email":
        local, _, domain = value.rpartition("@")
        name, dot, top = domain.rpartition(".")
        return f"{_like(local + '0' * longer, draw)}@{surrogate(key, 'domain', name)}{dot}{top}"
    if kind == "ip" and attempt >= SHORT_ADDRESSES:
        return LONG_ADDRESS + ":".join(f"{draw.randrange(1, 1 << 16):x}" for _ in range(6))
    if kind == "ip":
        return ".".join(str(draw.randrange(1, 255)) for _ in range(4))
    if kind in ("male", "female"):
        own = script(value[0])
        return _spell(own, draw, max(3, len(value) - 1) + longer) + ENDINGS[own][kind == "female"]
    if kind == "surname":
        return _spell(script(value[0]), draw, max(3, len(value)) + longer)
    if kind == "secret" and re.fullmatch(r"[0-9a-f]+", value):
        return "".join(draw.choice("0123456789abcdef") for _ in range(len(value) + longer))
    checked = kind == "card" and _check_digit(value[:-1]) == value[-1]
    value += "0" * longer
    if kind == "phone":
        code = CALLING_CODE.match(value)[0]
        return code + _like(value[len(code):], draw)
    new = _like(value, draw)
    if checked:
        new = new[:-1] + _check_digit(new[:-1])
    return new


def _spell(own: str, draw: random.Random, length: int) -> str:
    vowels, consonants = LETTERS[own]
    return "".join(draw.choice(vowels if i % 2 else consonants) for i in range(length))


def _like(value: str, draw: random.Random) -> str:
    """Digits for digits and letters for letters, each of the same script and case."""
    out = []
    for char in value:
        if char.isdigit():
            char = draw.choice("0123456789")
        elif char.isalpha():
            new = draw.choice("".join(LETTERS[script(char)]))
            char = new.upper() if char.isupper() else new
        out.append(char)
    return "".join(out)


def _check_digit(digits: str) -> str:
    """The Luhn digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(n - 9 * (n > 9) for n in doubled) % 10)


def render(kind: str, mention: str, new: str) -> str:
    """A surrogate in the format of one mention; digits that a longer one has beyond it follow at the end."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(new.lstrip("+"))
        return re.sub(r"\d", lambda _: next(digits), mention) + "".join(digits)
    if kind in ("male", "female", "surname"):
        return new.upper() if mention.isupper() else new.capitalize()
    return new


def settled(docs: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, attempt`` of the entities whose first surrogate was taken."""
    def make_entities():
        def run(cols):
            found = {(kind, canonical(kind, value)) for text in cols["text"] for *_, kind, value in entities(text)}
            return {"kind": [kind for kind, _ in found], "value": [value for _, value in found]}
        return run

    def make_surrogates():
        return lambda cols: cols | {"new": [surrogate(key, *row) for row in zip(cols["kind"], cols["value"], cols["attempt"])]}

    schema = "kind string, value string, attempt int, new string"
    distinct = map_slices(texts(docs).select("text"), make_entities, "kind string, value string").distinct()
    table = materialize(map_slices(distinct.withColumn("attempt", F.lit(0)), make_surrogates, schema), "entities")
    while True:
        first = table.groupBy("kind", "new").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("attempt", "value")).alias("first"))
        real = table.select("kind", F.col("value").alias("new"), F.lit(True).alias("real"))
        taken = first.join(real, ["kind", "new"], "left").where("n > 1 or real")
        clashing = materialize(table.join(taken, ["kind", "new"])
                               .where("real or value != first.value").select("kind", "value"), "clashing")
        if clashing.isEmpty():
            return table.where("attempt > 0").select("kind", "value", "attempt")
        again = table.join(clashing, ["kind", "value"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
        table = materialize(table.join(clashing, ["kind", "value"], "left_anti")
                            .unionByName(map_slices(again.drop("new"), make_surrogates, schema)), "entities")


def replace_personal_data(docs: DataFrame, key: bytes = KEY) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced`` as a last column."""
    moved = materialize(settled(docs, key), "moved")
    attempts = "attempts"
    while attempts in map(str.lower, docs.columns):
        attempts += "_"
    if moved.isEmpty():
        source = docs.withColumn(attempts, F.lit(None).cast("map<string,int>"))
    else:  # only documents that mention such an entity get anything from this join
        def make_mentions():
            def run(cols):
                rows = {(d, kind, canonical(kind, value)) for d, text in zip(cols["doc_id"], cols["text"])
                        for *_, kind, value in entities(text)}
                return {name: [row[i] for row in rows] for i, name in enumerate(("doc_id", "kind", "value"))}
            return run

        mentions = map_slices(texts(docs), make_mentions, "doc_id long, kind string, value string").distinct()
        own = (mentions.join(moved, ["kind", "value"]).groupBy("doc_id")
               .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "value"), "attempt"))).alias(attempts)))
        source = docs.join(own, "doc_id", "left").select(*[F.col(f"`{c}`") for c in docs.columns], attempts)

    def run(batches):
        for batch in batches:
            out, counts = [], []
            place = batch.schema.get_field_index("text")
            for text, tries in zip(batch.column(place), batch.column(batch.num_columns - 1)):
                text, tries = text.as_py(), dict(tries.as_py() or ())
                found = entities(text) if text else []
                parts, at = [], 0
                for start, end, kind, mention in found:
                    value = canonical(kind, mention)
                    new = surrogate(key, kind, value, tries.get(f"{kind}|{value}", 0))
                    parts += [text[at:start], render(kind, mention, new)]
                    at = end
                out.append("".join([*parts, text[at:]]) if found else text)
                counts.append(len(found))
            columns = batch.columns[:-1]
            columns[place] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())],
                                             names=[*batch.schema.names[:-1], "n_replaced"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "n_replaced")
    if "n_replaced" in docs.columns:
        source = source.drop("n_replaced")
    return source.mapInArrow(run, f"{schema}, n_replaced int")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates in place of personal data, and how many were put in."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))


def replace_in_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with surrogates in their texts and ``n_chars`` counted again."""
    replaced = replace_personal_data(docs).select(docs.columns)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced
