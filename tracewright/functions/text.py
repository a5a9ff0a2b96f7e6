"""Escaping and labelling expressions for published nets and files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def xml_escape(text: Column) -> Column:
    """Escape text for XML element content or a quoted attribute.

    Characters that XML 1.0 cannot hold become U+FFFD.  Carriage returns, line feeds and tabs become character references so
    that a parser hands back the exact text instead of normalising them.
    """
    allowed = F.regexp_replace(text, "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\uFFFE\uFFFF]", "\uFFFD")
    out = F.replace(allowed, F.lit("&"), F.lit("&amp;"))
    for raw, ref in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"),
                     ("\r", "&#13;"), ("\n", "&#10;"), ("\t", "&#9;")):
        out = F.replace(out, F.lit(raw), F.lit(ref))
    return out


def dot_escape(text: Column) -> Column:
    """Escape text for a double-quoted Graphviz DOT string.

    A carriage return stays as it is: its escape would mean "align right".
    """
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (('"', '\\"'), ("\n", "\\n")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def place_label(inputs: Column, outputs: Column) -> Column:
    """The label of an Alpha place, ``([a, b],[c])``, from sorted activity arrays."""
    return F.concat(
        F.lit("(["), F.array_join(inputs, ", "), F.lit("],["), F.array_join(outputs, ", "), F.lit("])")
    )


# Bytes kept as they are in file names: A-Z, a-z, 0-9, '-' and '_' (as hex).
_SAFE_BYTE = r"^(3[0-9]|4[1-9A-F]|5[0-9A]|6[1-9A-F]|7[0-9A]|2D|5F)$"


def percent_encode_bytes(raw: Column) -> Column:
    """Percent-encode every byte outside ``[A-Za-z0-9_-]`` as ``%XX`` (upper-case hex).

    The result can never contain a path separator or a dot, so a name built
    from it always lies directly in its folder.
    """
    hexed = F.hex(raw)
    pairs = F.transform(
        F.sequence(F.lit(0), (F.length(hexed) / 2 - 1).cast("int")),
        lambda i: F.substring(hexed, i * 2 + 1, 2),
    )
    pieces = F.transform(
        pairs,
        lambda h: F.when(h.rlike(_SAFE_BYTE), F.decode(F.unhex(h), "UTF-8")).otherwise(F.concat(F.lit("%"), h)),
    )
    return F.when(F.length(hexed) == 0, F.lit("")).otherwise(F.array_join(pieces, ""))
