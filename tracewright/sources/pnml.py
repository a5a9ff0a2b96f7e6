"""Reading published PNML documents back into net tables.

A document is valid if it is well-formed XML with root ``pnml``, every place,
transition and arc has an id of its own, every arc joins a place and a
transition, and every initial marking is a whole number that fits 32 bits.
Values are read as UTF-8, whatever they declare.  Namespaces, drawing details,
the order of elements and everything inside ``toolspecific`` don't matter.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELEMENTS = ("place", "transition", "arc")
NET_COLUMNS = ["key", "element", "element_id", "label", "tokens", "source", "target"]
PARSED = ("key string, src_offset long, reason string, element string, element_id string, label string, tokens int, "
          "source string, target string")


def _name(node: ET.Element) -> str:
    return node.tag.rpartition("}")[2]


def _nodes(node: ET.Element) -> Iterator[ET.Element]:
    """All nodes below and including ``node`` in document order, without tool-specific ones."""
    waiting = [node]
    while waiting:
        node = waiting.pop()
        yield node
        waiting += [child for child in reversed(node) if _name(child) != "toolspecific"]


def _text(node: ET.Element, child: str) -> str | None:
    """The text of a node's ``child``, null if it has none."""
    found = next((c for x in node if _name(x) == child for c in x if _name(c) == "text"), None)
    return None if found is None else "".join(found.itertext())


def net_elements(document: bytes) -> list[tuple]:
    """``element, element_id, label, tokens, source, target`` of a document; raises ValueError with the reason if it is invalid."""
    try:
        root = ET.fromstring(document, ET.XMLParser(encoding="utf-8"))
    except (ET.ParseError, ValueError, LookupError):
        raise ValueError("not_well_formed") from None
    if _name(root) != "pnml":
        raise ValueError("not_a_net")
    rows, kinds = [], {}
    for node in _nodes(root):
        kind = _name(node)
        if (marking := _text(node, "initialMarking")) is not None and (
                not re.fullmatch(r"\s*\+?[0-9]+\s*", marking, re.ASCII) or int(marking) >= 1 << 31):
            raise ValueError("bad_marking")
        if kind in ELEMENTS:
            own = node.get("id")
            if own is None or own in kinds:
                raise ValueError("bad_id")
            kinds[own] = kind
            rows.append((kind, own, _text(node, "name"), int(marking or 0) if kind == "place" else None,
                         *((node.get("source"), node.get("target")) if kind == "arc" else (None, None))))
    for kind, *_, source, target in rows:
        if kind == "arc" and {kinds.get(source), kinds.get(target)} != {"place", "transition"}:
            raise ValueError("bad_arc")
    return rows


def parse_nets(documents: DataFrame) -> DataFrame:
    """The elements of (key, value, src_offset) documents, and for each document one row without element.

    That row's ``reason`` says why a document is invalid; such a document has no other rows.
    """
    def run(batches):
        for batch in batches:
            for key, value, offset in zip(*(batch.column(i).to_pylist() for i in range(3))):
                try:
                    rows, reason = net_elements(value), None
                except ValueError as error:
                    rows, reason = [], str(error)
                rows = [(None,) * 6, *rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        [[key] * len(rows), [offset] * len(rows), [reason] * len(rows), *zip(*rows)],
                        [pa.string(), pa.int64(), pa.string(), *[pa.string()] * 3, pa.int32(), pa.string(), pa.string()])],
                    names=["key", "src_offset", "reason", "element", "element_id", "label", "tokens", "source", "target"])

    return documents.select("key", F.col("value").cast("binary").alias("value"), "src_offset").mapInArrow(run, PARSED)
