"""Day runs of a case-keyed stream, each mined as soon as it closes.

A run is a stretch of one topic partition's events with the same payload day, so
a late record ends the open run and starts another.  Between micro-batches a
partition keeps only its last offset, the open day and its run number; a record
up to that offset is a copy of one that was seen.  The state is a small stored
table.  Below a job's folder lie:

* ``events``: tagged with their run, by micro-batch;
* ``rejects``: invalid records;
* ``state``: one row per partition after each micro-batch;
* ``nets``: the rows of closed runs, from which they are published.

Records of a partition must arrive in offset order, as a topic delivers them.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.functions.parsing import utc_day
from tracewright.operators import sequence
from tracewright.plans import discovery
from tracewright.sinks.tables import exists
from tracewright.sinks.topics import TopicSink
from tracewright.sources import records as rec
from tracewright.streaming.common import latest_per_key, publish_nets, start_query, unpublished, with_ticks, write_batch_once

STATE = "partition int, last_seq bigint, open_day string, run_no bigint, since int, idle boolean"
# A partition silent for this long releases its open daily log.
IDLE_SECONDS = 10


def open_runs(spark: SparkSession, out: str, before: int) -> DataFrame:
    """Each partition's state before micro-batch ``before``; the run that is open began in micro-batch ``since``."""
    if before == 0:
        return spark.createDataFrame([], STATE)
    return spark.read.schema(f"{STATE}, batch_id int").parquet(f"{out}/state").where(F.col("batch_id") == before - 1).drop("batch_id")


def staged_records(df: DataFrame, state: DataFrame) -> DataFrame:
    """A micro-batch's new records, decoded once and kept on disk until they are stored; ``_run`` counts days in a bucket."""
    new = (df.join(F.broadcast(state.select("partition", "last_seq")), "partition", "left")
           .where(F.col("last_seq").isNull() | (F.col("offset") > F.col("last_seq"))))
    bad = F.col("reason").isNotNull()
    rows = rec.split_records(new, rec.CASE_KEYED).select(
        "topic", "partition", F.col("offset").alias("seq"), "reason", F.col("_key").alias("case_id"),
        F.when(~bad, F.col("activity")).alias("activity"), F.when(~bad, utc_day(F.col("ts"))).alias("log_day"),
        F.when(bad, F.col("_value")).alias("value"))
    return sequence.bucket_runs(rows, ["partition"], "seq", "log_day").persist(StorageLevel.DISK_ONLY)


def numbered_events(staged: DataFrame, state: DataFrame) -> DataFrame:
    """The valid events among :func:`staged_records` with their run numbers, which go on from ``state``."""
    events = staged.where(F.col("reason").isNull())
    buckets = events.groupBy("partition", "_b").agg(
        F.min_by("log_day", "seq").alias("first_day"), F.max_by("log_day", "seq").alias("last_day"), F.max("_run").alias("changes"))
    order = Window.partitionBy("partition").orderBy("_b")
    earlier = F.lag("last_day").over(order)
    before = F.coalesce(earlier, F.when(~F.coalesce("idle", F.lit(False)), F.col("open_day")))
    starts = (before.isNull() | (before != F.col("first_day"))).cast("long")
    counted = (buckets.join(F.broadcast(state.select("partition", "open_day", "run_no", "idle")), "partition", "left")
               .withColumn("starts", starts))
    so_far = F.sum(F.col("starts") + F.col("changes")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("changes")
    shifts = counted.select("partition", "_b", (F.coalesce("run_no", F.lit(0)) + so_far).alias("shift"))
    return events.join(F.broadcast(shifts), ["partition", "_b"]).select(
        "partition", "seq", "case_id", "activity", "log_day", (F.col("shift") + F.col("_run")).alias("run_no"))


def store_rejects(staged: DataFrame, out: str, batch_id: int) -> None:
    write_batch_once(staged.where(F.col("reason").isNotNull()).select(
        "topic", "partition", F.col("seq").alias("offset"), "reason", F.col("case_id").alias("key"), "value"), f"{out}/rejects", batch_id)


def _stage(df: DataFrame, state: DataFrame, out: str, batch_id: int) -> None:
    """Store a micro-batch's new events with their run numbers, and its rejects."""
    staged = staged_records(df, state)
    write_batch_once(numbered_events(staged, state), f"{out}/events", batch_id)
    store_rejects(staged, out, batch_id)
    staged.unpersist()


def move_on(spark: SparkSession, state: DataFrame, out: str, batch_id: int) -> None:
    """Store the state after a micro-batch, from what it has stored.

    A partition of which only a row without ``seq`` was stored has fallen silent.
    """
    def stored(name):
        return spark.read.parquet(f"{out}/{name}/batch_id={batch_id}")

    last = F.max(F.struct("seq", "log_day", "run_no")).alias("last")
    runs = stored("events").groupBy("partition").agg(last)
    seen = (stored("events").select("partition", "seq").unionByName(stored("rejects").select("partition", F.col("offset").alias("seq")))
            .groupBy("partition").agg(F.max("seq").alias("seq")))
    began = F.when(F.col("last.run_no") > F.coalesce("run_no", F.lit(0)), F.lit(batch_id)).otherwise(F.col("since"))
    write_batch_once(state.join(seen, "partition", "full").join(runs, "partition", "left").select(
        "partition", F.coalesce("seq", "last_seq").alias("last_seq"), F.coalesce("last.log_day", "open_day").alias("open_day"),
        F.coalesce("last.run_no", "run_no", F.lit(0)).alias("run_no"),
        F.coalesce(began, "since", F.lit(batch_id)).cast("int").alias("since"),
        F.when(F.col("last").isNotNull(), F.col("last.seq").isNull()).otherwise(F.coalesce("idle", F.lit(False))).alias("idle")),
        f"{out}/state", batch_id)


def _publish(spark: SparkSession, runs: DataFrame, out: str, step: int, sink: TopicSink) -> None:
    """Mine and publish the runs ``first`` to ``last`` of each partition, whose events begin in micro-batch ``since``."""
    since = runs.agg(F.min("since")).first()[0]
    if since is None:
        return
    events = (spark.read.parquet(f"{out}/events").where(F.col("batch_id") >= since).join(F.broadcast(runs.drop("since")), "partition")
              .where(F.col("run_no").between(F.col("first"), F.col("last"))))
    events = unpublished(events, f"{out}/nets", ["partition", "run_no"])
    publish_nets(discovery.run_nets(events), out, step, "key", sink)


def day_run_query(records: DataFrame, out: str, checkpoint: str, trigger: dict, sink: TopicSink | None = None):
    """Publish the net of every day run once, when the next run of its partition starts.

    Nets go to ``sink``, by default the stand-in ``out/topics``.
    """
    sink = sink or TopicSink(f"{out}/topics")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        state = open_runs(spark, out, batch_id)
        _stage(df, state, out, batch_id)
        move_on(spark, state, out, batch_id)
        now = open_runs(spark, out, batch_id + 1).select("partition", (F.col("run_no") - 1).alias("last"))
        before = state.select("partition", F.greatest("run_no", F.lit(1)).alias("first"), "since")
        closed = now.join(before, "partition", "left").select(
            "partition", F.coalesce("first", F.lit(1)).alias("first"), "last", F.coalesce("since", F.lit(batch_id)).alias("since"))
        _publish(spark, closed.where("first <= last"), out, 2 * batch_id, sink)

    return start_query(records.writeStream.foreachBatch(batch), checkpoint, trigger)


def end_day_runs(spark: SparkSession, out: str, sink: TopicSink | None = None) -> None:
    """Publish the runs that are open when the input ends.

    The stream can go on later.  A run that then grows is published again when
    it closes, and one that doesn't is not.
    """
    last = spark.read.parquet(f"{out}/state").agg(F.max("batch_id")).first()[0]
    still = open_runs(spark, out, last + 1).where("run_no > 0")
    _publish(spark, still.select("partition", F.col("run_no").alias("first"), F.col("run_no").alias("last"), "since"), out,
             2 * last + 1, sink or TopicSink(f"{out}/topics"))


def run_nets(spark: SparkSession, out: str) -> DataFrame:
    """The net of each run as last published."""
    return latest_per_key(spark.read.parquet(f"{out}/nets"), ["partition", "run_no"])


def _closed_runs(runs: DataFrame) -> DataFrame:
    """The runs whose next one has begun."""
    return runs.join(runs.select("partition", (F.col("run_no") - 1).alias("run_no")), ["partition", "run_no"], "left_semi")


def idle_release_query(records: DataFrame, out: str, checkpoint: str, trigger: dict):
    """Tag case-keyed events with run numbers, releasing the open run when a partition falls silent.

    Tagged events are stored under ``out/events`` with the kind ``event``; a row of kind ``closed`` marks
    each run that ended in the micro-batch, and one of kind ``released`` a run
    that ten seconds of processing time without an event ended.  Ticks make
    the query look for silent partitions when no record comes; such a look stores nothing unless it releases a run.
    """
    heard: dict[int, float] = {}  # when each partition with an open run last had events
    newest: list[int] = []  # the last micro-batch that stored a state

    def marks(runs: DataFrame, kind: str) -> DataFrame:
        none = F.lit(None)
        return runs.select("partition", none.cast("bigint").alias("seq"), none.cast("string").alias("case_id"), "log_day", "run_no",
                           F.lit(kind).alias("kind"))

    def batch(df: DataFrame, batch_id: int) -> None:
        spark, now = df.sparkSession, time.monotonic()
        if not newest:
            last = None
            if exists(spark, f"{out}/state"):
                last = spark.read.parquet(f"{out}/state").where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
            newest.append(-1 if last is None else last)
            still = open_runs(spark, out, newest[0] + 1).where("run_no > 0 and not idle")
            heard.update((r.partition, now) for r in still.select("partition").collect())
        new = df.where(F.col("offset").isNotNull())
        silent = [p for p, at in heard.items() if now - at >= IDLE_SECONDS]
        if not silent and new.isEmpty():
            return
        state = open_runs(spark, out, newest[0] + 1)
        staged = staged_records(new, state)
        events = numbered_events(staged, state)
        active = [r.partition for r in staged.where(F.col("reason").isNull()).select("partition").distinct().collect()]
        still = state.where("run_no > 0 and not idle").select("partition", "run_no", F.col("open_day").alias("log_day"))
        runs = events.groupBy("partition", "run_no").agg(F.first("log_day").alias("log_day")).unionByName(still).distinct().persist()
        released = still.where(F.col("partition").isin([p for p in silent if p not in active]))
        write_batch_once(events.select("partition", "seq", "case_id", "log_day", "run_no", F.lit("event").alias("kind"))
                         .unionByName(marks(_closed_runs(runs), "closed")).unionByName(marks(released, "released")), f"{out}/events", batch_id)
        store_rejects(staged, out, batch_id)
        runs.unpersist()
        staged.unpersist()
        move_on(spark, state, out, batch_id)
        newest[0] = batch_id
        for partition in silent:
            heard.pop(partition)
        heard.update(dict.fromkeys(active, now))

    return start_query(with_ticks(records).writeStream.foreachBatch(batch), checkpoint, trigger)
