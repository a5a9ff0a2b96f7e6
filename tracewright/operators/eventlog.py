"""The event-log abstraction every discovery operator takes.

An :class:`EventLog` is a DataFrame of events with ``log_id``, ``case_id``
and ``activity`` plus the columns that order a trace.  A log is all events
sharing a ``log_id``; a trace is all events of one case in that log, in the
order given.  Optionally a column ``m`` says how many identical consecutive
events a row stands for, so exact copies can be collapsed map-side first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one case are split into buckets of this many order positions.  A
# bucket is the unit that must fit one task; a case longer than a bucket is
# spread over several tasks and stitched at the bucket edges.
BUCKET_SPAN = 1 << 20


@dataclass
class EventLog:
    """Events grouped into logs and traces.

    ``events`` holds ``log_id, case_id, activity`` and the ``order`` columns.
    ``bucket`` is an expression monotone in the trace order that splits long
    traces; by default the first order column divided by :data:`BUCKET_SPAN`.
    Where each trace lies whole in one task and is short enough for it,
    ``dealt_by`` names the columns by which the events were dealt out, with
    ``case_id``; its traces are not split.  Where even whole logs lie in one task,
    ``logs_by`` names the columns to deal them out by; the events of logs that
    are too long for it have true in the column ``split``.
    """

    events: DataFrame
    order: tuple[str, ...] = ("seq",)
    bucket: Column | None = field(default=None)
    dealt_by: tuple[str, ...] = ()
    logs_by: tuple[str, ...] = ()

    def bucket_col(self) -> Column:
        if self.bucket is not None:
            return self.bucket
        return F.floor(F.col(self.order[0]) / F.lit(BUCKET_SPAN))

    def with_multiplicity(self) -> DataFrame:
        """Events with a multiplicity column ``m`` (1 unless collapsed)."""
        if "m" in self.events.columns:
            return self.events
        return self.events.withColumn("m", F.lit(1).cast("long"))

    def collapse_copies(self) -> "EventLog":
        """Collapse identical events into one row with a multiplicity.

        Rows equal in log, case, order columns and activity are exact
        copies; a partial aggregate folds them map-side, so a group of
        copies never piles up in one task.
        """
        keys = ["log_id", "case_id", *self.order, "activity"]
        return EventLog(self.events.groupBy(*keys).agg(F.count(F.lit(1)).alias("m")), self.order, self.bucket)
