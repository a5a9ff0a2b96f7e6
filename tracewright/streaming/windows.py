"""Windowed logs of a record stream, mined from stored events.

A micro-batch's valid events are stored before anything is mined, so windows
can be mined when they change, when they close, or when the input ends, and a
stream that was ended goes on where it stopped.  A window closes once the
watermark, the newest event time of earlier micro-batches less a delay, passes
its end.  An event none of whose windows is still open is late: it is stored
apart and takes no part.  Below a job's folder lie:

* ``events`` (by day of event time), ``late`` and ``rejects``: every new record is in exactly one;
* ``ids`` of all records, to tell copies;
* ``newest``: the greatest event time up to each micro-batch;
* ``nets``: mined rows by step, from which they are published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.operators import export, windows
from tracewright.plans.discovery import NET_COLUMNS, Discovery, net_changes, window_nets, with_activities
from tracewright.sinks.tables import exists
from tracewright.sinks.topics import IMAGES_TOPIC, TopicSink
from tracewright.sources import records as rec
from tracewright.streaming.common import (new_records, publish_nets, run_available, start_query, store_ids, unpublished,
                                          write_batch_once)

ARRIVAL, PAYLOAD = "timestamp", "ts"
KEYS = ["log_key", "window_start"]


def micros(length: dt.timedelta) -> int:
    return length // dt.timedelta(microseconds=1)


def day(time: Column | str) -> Column:
    """The UTC day of a time, as a number."""
    return F.floor(F.unix_micros(time) / F.lit(micros(dt.timedelta(days=1)))).cast("int")


@dataclass
class WindowedEvents:
    """The stored events of a stream, in windows of ``size`` every ``slide`` over the time column ``time``.

    Without a ``delay`` no window ever closes and nothing is late.
    """

    out: str
    size: dt.timedelta
    delay: dt.timedelta | None
    slide: dt.timedelta | None = None
    wire_format: str = rec.LOG_KEYED
    time: str = ARRIVAL

    def watermark(self, spark: SparkSession, batch_id: int) -> int | None:
        """The time in epoch microseconds up to which windows are closed when micro-batch ``batch_id`` begins."""
        if batch_id == 0 or self.delay is None:
            return None
        newest = spark.read.parquet(f"{self.out}/newest/batch_id={batch_id - 1}").first()[0]
        return None if newest is None else newest - micros(self.delay)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's new records."""
        closed = self.watermark(df.sparkSession, batch_id)
        new = new_records(df, f"{self.out}/ids", batch_id).persist()
        parsed = rec.split_records(new, self.wire_format)
        write_batch_once(rec.reject_rows(parsed), f"{self.out}/rejects", batch_id)
        keyed = self.wire_format == rec.LOG_KEYED
        at = F.unix_micros(self.time)
        valid = parsed.where(F.col("reason").isNull()).select(
            "topic", "partition", F.col("offset").alias("seq"), (F.col("_key") if keyed else F.lit("")).alias("log_key"),
            F.col("_case" if keyed else "_key").alias("case_id"), "activity", F.col(self.time).alias("at"),
            (at - F.pmod(at, F.lit(micros(self.slide or self.size))) + micros(self.size)).alias("last_end"))
        late = F.lit(False) if closed is None else F.col("last_end") <= closed
        write_batch_once(valid.where(~late).withColumn("day", day("at")).drop("last_end"), f"{self.out}/events", batch_id, ["day"])
        write_batch_once(valid.where(late).withColumns({
            "last_end": F.timestamp_micros("last_end"), "watermark": F.timestamp_micros(F.lit(closed).cast("bigint"))}),
            f"{self.out}/late", batch_id)
        before = None if closed is None else closed + micros(self.delay)
        newest = F.greatest(F.max(F.unix_micros("at")), F.lit(before).cast("bigint"))
        write_batch_once(valid.agg(newest.alias("newest")), f"{self.out}/newest", batch_id)
        store_ids(new, f"{self.out}/ids", batch_id)
        new.unpersist()

    def events(self, spark: SparkSession, batch_id: int, after: int | None, upto: int | None = None, since: int = 0) -> DataFrame:
        """Events of micro-batches ``since`` to ``batch_id`` in windows that end after ``after`` and not after ``upto``."""
        schema = ("topic string, partition int, seq bigint, log_key string, case_id string, activity string, at timestamp, "
                  "batch_id int, day int")
        stored = spark.read.schema(schema).parquet(f"{self.out}/events").where(F.col("batch_id").between(since, batch_id))
        if after is not None:  # these two only spare reading
            first = F.timestamp_micros(F.lit(after - micros(self.size)))
            stored = stored.where((F.col("at") >= first) & (F.col("day") >= day(first)))
        if upto is not None:
            last = F.timestamp_micros(F.lit(upto))
            stored = stored.where((F.col("at") < last) & (F.col("day") <= day(last)))
        size, slide = (length and int(length.total_seconds()) for length in (self.size, self.slide))
        end = F.unix_micros("window_end")
        return windows.traces_in_windows(stored, "at", ["log_key", "case_id"], size, slide).where(
            (F.lit(True) if after is None else end > after) & (F.lit(True) if upto is None else end <= upto))

    def closing(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Events of the windows that close with a micro-batch."""
        upto = self.watermark(spark, batch_id + 1)
        return None if upto is None else self.events(spark, batch_id, self.watermark(spark, batch_id), upto)

    def changed(self, spark: SparkSession, batch_id: int, since: int | None = None) -> DataFrame:
        """All events so far of the open windows that a micro-batch, or all from ``since`` to it, added to."""
        closed = self.watermark(spark, batch_id)
        since = batch_id if since is None else since
        touched = self.events(spark, batch_id, closed, since=since)
        if since == 0:  # there are no earlier events to add
            return touched
        return self.events(spark, batch_id, closed).join(touched.select(*KEYS).distinct(), KEYS, "left_semi")

    def last_batch(self, spark: SparkSession) -> int:
        """The last stored micro-batch, -1 before the first."""
        path = f"{self.out}/newest"
        return spark.read.parquet(path).agg(F.max("batch_id")).first()[0] if exists(spark, path) else -1

    def query(self, records: DataFrame, checkpoint: str, trigger: dict):
        """Only store what arrives."""
        return start_query(records.writeStream.foreachBatch(self.add), checkpoint, trigger)

    def still_open(self, spark: SparkSession) -> tuple[DataFrame, int]:
        """Events of all windows that no micro-batch has closed, and the last micro-batch."""
        last = self.last_batch(spark)
        return self.events(spark, last, self.watermark(spark, last + 1)), last


def mined(events: DataFrame) -> Discovery:
    """The nets of windowed events, one log per key and window."""
    return window_nets(events, ("window_key", *KEYS, "window_end"))


@dataclass
class WindowNets:
    """Publishes windows' nets under ``key``, each step once; a net that was published and hasn't grown is left out.

    Windows are published when they close, or with ``refine`` whenever they change.
    """

    store: WindowedEvents
    key: Column
    sink: TopicSink | None = None
    refine: bool = False
    drawings: bool = False

    def _publish(self, events: DataFrame | None, step: int) -> None:
        out = self.store.out
        if events is None or (due := unpublished(events, f"{out}/nets", KEYS)).isEmpty():
            return
        sink, found = self.sink or TopicSink(f"{out}/topics"), mined(due)
        publish_nets(found.rows().withColumn("key", self.key).select("key", "window_key", *KEYS, "window_end", *NET_COLUMNS, "pnml"),
                     out, step, "key", sink)
        if self.drawings:
            name = windows.window_of_key(F.col("key"))
            dots = export.dot_documents(found.net).select(*[name[c].alias(c) for c in (*KEYS, "window_end")], "value")
            write_batch_once(dots.select(self.key.alias("key"), "value"), f"{out}/drawings", step)
            sink.publish(dots.sparkSession.read.parquet(f"{out}/drawings/batch_id={step}"), IMAGES_TOPIC, step)

    def query(self, records: DataFrame, checkpoint: str, trigger: dict):
        def batch(df: DataFrame, batch_id: int) -> None:
            self.store.add(df, batch_id)
            find = self.store.changed if self.refine else self.store.closing
            self._publish(find(df.sparkSession, batch_id), 2 * batch_id)

        return start_query(records.writeStream.foreachBatch(batch), checkpoint, trigger)

    def run(self, records: DataFrame, checkpoint: str) -> int:
        """One run of a scheduled job: take all new records, publish every window they changed, and end.

        Returns the number of the run, from 1.  A run that failed is made up for
        by the next one, which gets its number.
        """
        spark, runs = records.sparkSession, f"{self.store.out}/runs"
        done = spark.read.parquet(runs).agg(F.max("batch_id"), F.max("last")).first() if exists(spark, runs) else (0, -1)
        run_available(self.store.query(records, checkpoint, {"availableNow": True}))
        last, number = self.store.last_batch(spark), done[0] + 1
        if last > done[1]:
            self._publish(self.store.changed(spark, last, done[1] + 1), number)
        write_batch_once(spark.createDataFrame([(last,)], "last int"), runs, number)
        return number

    def end(self, spark: SparkSession) -> None:
        """Publish the windows that are open when the input ends; the stream can go on later."""
        events, last = self.store.still_open(spark)
        self._publish(events, 2 * last + 1)


@dataclass
class WindowChanges:
    """Compares each window's net with that of its key's window before, as windows close.

    Only the last closed window of each key is kept, in ``last``.  Rows go to ``changes``.
    """

    store: WindowedEvents

    def _compare(self, spark: SparkSession, events: DataFrame | None, batch_id: int, step: int) -> DataFrame | None:
        """Write the rows of newly closed windows; returns the last window of each key."""
        shape = ["log_key", "window_start", "window_end", "inner_places", "acts"]
        before = spark.read.schema("log_key string, window_start timestamp, window_end timestamp, inner_places array<string>, "
                                   "acts array<string>, batch_id int").parquet(f"{self.store.out}/last").where(
            F.col("batch_id") == batch_id - 1).select(*shape, F.lit(False).alias("new")) if batch_id else None
        if events is None:
            return before
        found = mined(events)
        new = with_activities(found, found.rows(with_pnml=False)).select(*shape, F.lit(True).alias("new"))
        both = new if before is None else new.unionByName(before)
        rows = net_changes(both, ["log_key"], "window_start", "prev_window_start", keep=("window_end", "new")).where("new").drop("new")
        write_batch_once(rows, f"{self.store.out}/changes", step)
        latest = Window.partitionBy("log_key").orderBy(F.desc("window_start"))
        return both.withColumn("_r", F.row_number().over(latest)).where("_r = 1")

    def query(self, records: DataFrame, checkpoint: str, trigger: dict):
        def batch(df: DataFrame, batch_id: int) -> None:
            spark = df.sparkSession
            self.store.add(df, batch_id)
            last = self._compare(spark, self.store.closing(spark, batch_id), batch_id, 2 * batch_id)
            if last is None:
                last = spark.createDataFrame([], "log_key string, window_start timestamp, window_end timestamp, "
                                                 "inner_places array<string>, acts array<string>, new boolean")
            write_batch_once(last.select("log_key", "window_start", "window_end", "inner_places", "acts"), f"{self.store.out}/last", batch_id)

        return start_query(records.writeStream.foreachBatch(batch), checkpoint, trigger)

    def end(self, spark: SparkSession) -> None:
        """Write the rows of the windows that are open when the input ends."""
        events, last = self.store.still_open(spark)
        self._compare(spark, events, last + 1, 2 * last + 1)


def arrival_windows(out: str, delay: dt.timedelta | None = dt.timedelta(hours=1), hopping: bool = False) -> WindowedEvents:
    """Ten-second windows of arrival time per log key; hopping ones start every three seconds."""
    return WindowedEvents(out, dt.timedelta(seconds=10), delay, dt.timedelta(seconds=3) if hopping else None)


def payload_days(out: str, delay: dt.timedelta = dt.timedelta(days=4)) -> WindowedEvents:
    """UTC days of payload time over all cases of a case-keyed stream."""
    return WindowedEvents(out, dt.timedelta(days=1), delay, wire_format=rec.CASE_KEYED, time=PAYLOAD)
