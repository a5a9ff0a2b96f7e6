"""Cutting events into logs: calendar days and tumbling or hopping windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewright.functions.parsing import utc_day

HOP_SECONDS, HOP_SLIDE_SECONDS, TUMBLE_SECONDS = 10, 3, 10
HOP_SIZE, HOP_SLIDE = f"{HOP_SECONDS} seconds", f"{HOP_SLIDE_SECONDS} seconds"


def window_key(key: Column, start: Column, end: Column) -> Column:
    """``key[start ms,end ms)``: the name of a windowed log."""
    return F.concat(key, F.lit("["), F.unix_millis(start).cast("string"), F.lit(","),
                    F.unix_millis(end).cast("string"), F.lit(")"))


# A windowed log name: the key, then the window bounds in epoch milliseconds.
WINDOW_KEY_PATTERN = r"(?s)^(.*)\[(-?[0-9]+),(-?[0-9]+)\)$"


def window_of_key(name: Column) -> dict[str, Column]:
    """The inverse of :func:`window_key`: window_key, log_key, window_start and window_end of a log name."""
    def part(i):
        return F.regexp_extract(name, WINDOW_KEY_PATTERN, i)
    return {"window_key": name, "log_key": part(1),
            "window_start": F.timestamp_millis(part(2).cast("long")),
            "window_end": F.timestamp_millis(part(3).cast("long"))}


def run_key(partition: Column, run_no: Column, day: Column) -> Column:
    """``partition/run/day``: the name of a day run's log."""
    return F.concat_ws("/", partition.cast("string"), run_no.cast("string"), day)


def run_of_key(name: Column) -> dict[str, Column]:
    """The inverse of :func:`run_key`: partition, run_no and log_day of a log name."""
    parts = F.split(name, "/")
    return {"partition": F.get(parts, 0).cast("int"), "run_no": F.get(parts, 1).cast("bigint"), "log_day": F.get(parts, 2)}


def by_day(events: DataFrame, tz: str = "UTC", ts: str = "ts", name: str = "log_id") -> DataFrame:
    """Tag each event with the calendar day of its payload time in ``tz``."""
    return events.withColumn(name, utc_day(F.col(ts), tz))


#: Windows that start in the same block of so many seconds are cut in one task.
BLOCK_SECONDS = 300


def traces_in_windows(events: DataFrame, time_col: str, trace: list[str], size: int, slide: int | None = None) -> DataFrame:
    """As :func:`in_windows`, with lengths in seconds, dealt out so that each trace of a window lies in one task.

    Events are shuffled before they are repeated for every window: by the columns
    ``trace`` and the ``block`` of time in which their windows start.  Only those
    near the edge of a block go to two.  Grouping by these columns and the window
    needs no further shuffle.
    """
    length, step = 1_000_000 * size, 1_000_000 * (slide or size)
    block = step * -(-1_000_000 * max(BLOCK_SECONDS, size) // step)
    at = F.unix_micros(time_col)
    last = at - F.pmod(at, F.lit(step))
    first = last - F.floor((F.lit(length - 1) - F.pmod(at, F.lit(step))) / F.lit(step)) * F.lit(step)
    blocks = F.array_distinct(F.array(*[t - F.pmod(t, F.lit(block)) for t in (first, last)]))
    dealt = events.select("*", F.explode(blocks).alias("block")).repartition(*trace, "block")
    starts = F.sequence(F.greatest(first, "block"), F.least(last, F.col("block") + F.lit(block - step)), F.lit(step))
    return dealt.select("*", F.explode(starts).alias("_start")).select(
        *dealt.columns, F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(length)).alias("window_end"))


def in_windows(events: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """One row per event and window holding it: adds ``window_start`` and ``window_end``.

    Windows are half-open and aligned to whole multiples of the slide since
    the epoch; with a slide shorter than the size an event is in several.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (events.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end"))
            .drop("_w"))
