"""Strict number parsing and time conversions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else (no blanks, no decimal point).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Largest epoch-millisecond magnitude a microsecond timestamp can hold.
MAX_TIMESTAMP_MILLIS = 9_223_372_036_854_775


def strict_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null unless it is exactly a signed decimal.

    Spark's cast trims blanks and ``try_cast`` alone would accept ``" 12"``;
    the pattern check rejects that, and ``try_cast`` turns overflow into null.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def epoch_ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp; null where no timestamp can hold it."""
    # abs() of the smallest 64-bit number has no value, so both ends are compared.
    return F.when(ms.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS), F.timestamp_millis(ms))


def ts_to_epoch_ms(ts: Column) -> Column:
    """A timestamp as whole epoch milliseconds."""
    return F.unix_millis(ts)


def utc_day(ts: Column, tz: str = "UTC") -> Column:
    """Calendar day of ``ts`` as ``yyyy-MM-dd`` in zone ``tz``.

    The session runs in UTC, so the instant is first shifted to the wall
    clock of ``tz``; day boundaries then fall on local midnight.
    """
    if tz == "UTC":
        return F.date_format(ts, "yyyy-MM-dd")
    return F.date_format(F.from_utc_timestamp(ts, tz), "yyyy-MM-dd")
