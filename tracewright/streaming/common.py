"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.sinks.tables import exists, write_once
from tracewright.sinks.topics import NETS_TOPIC, TopicSink
from tracewright.sources.topics import RECORD_ID, dedupe_records

#: Offsets that share a folder of the stored record ids.
ID_SPAN = 1 << 20


def write_batch_once(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, also if the micro-batch is repeated."""
    write_once(df, f"{path}/batch_id={batch_id}", partition_by)


def new_records(records: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Each record of a micro-batch once, without copies of records that earlier ones held.

    The ids of earlier records are read from ``path``, where
    :func:`store_ids` puts them, and only in the ranges of offsets that the
    micro-batch touches.
    """
    spark, fresh = records.sparkSession, dedupe_records(records)
    if not exists(spark, path):
        return fresh
    low, high = fresh.agg(F.min("offset"), F.max("offset")).first()
    if low is None:
        return fresh
    earlier = spark.read.parquet(path).where(
        (F.col("batch_id") < batch_id) & F.col("id_range").between(low // ID_SPAN, high // ID_SPAN))
    return fresh.join(earlier.select(*RECORD_ID), RECORD_ID, "left_anti")


def store_ids(records: DataFrame, path: str, batch_id: int) -> None:
    """Remember the ids of a micro-batch's records, see :func:`new_records`."""
    ids = records.select(*RECORD_ID, F.floor(F.col("offset") / ID_SPAN).alias("id_range"))
    write_batch_once(ids, path, batch_id, ["id_range"])


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batch outputs below ``path`` (with ``batch_id``), or no rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the greatest batch_id per key: the last published version."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def start_query(stream_writer, checkpoint: str, trigger: dict):
    """A function that starts a query from its checkpoint."""
    def start():
        return stream_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    return start


def unpublished(events: DataFrame, nets: str, keys: list[str]) -> DataFrame:
    """The events of those logs, named by ``keys``, that have no stored net of their present number of events."""
    if not exists(events.sparkSession, nets):
        return events
    done = events.sparkSession.read.parquet(nets).select(*keys, "n_events")
    due = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events")).join(done, [*keys, "n_events"], "left_anti")
    return events.join(due.select(*keys), keys, "left_semi")


def publish_nets(rows: DataFrame, out: str, step: int, key: str, sink: TopicSink) -> None:
    """Store the net rows of one step below ``out/nets``, then publish their PNML from there under column ``key``.

    What is published is what was stored first, so a step that is repeated after a
    failure publishes the same nets.
    """
    write_batch_once(rows, f"{out}/nets", step)
    stored = rows.sparkSession.read.parquet(f"{out}/nets/batch_id={step}")
    sink.publish(stored.select(F.col(key).alias("key"), F.col("pnml").alias("value")), NETS_TOPIC, step)


def run_available(query_start) -> None:
    """Start a query with ``trigger(availableNow=True)`` and wait until its input is used up."""
    q = query_start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def with_ticks(records: DataFrame) -> DataFrame:
    """A record stream with an empty row every second, so that a query also runs when no record comes."""
    ticks = records.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return records.unionByName(ticks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in records.schema]))


def _took_records(progress) -> bool:
    """Whether a micro-batch took anything but ticks."""
    return any(s.startOffset != s.endOffset for s in progress.sources if not s.description.startswith("Rate"))


def run_until_idle(query_start, settle_seconds: float, poll_seconds: float = 0.5) -> None:
    """Run a query on a processing-time trigger until its input is drained, then stop it.

    For queries :func:`with_ticks`, which always have another batch and so never
    end under ``availableNow``.  After the last batch with records, the query
    keeps running for ``settle_seconds`` of processing time and two more
    batches, so that what is due by then has been done.
    """
    import time

    q = query_start()
    try:
        busy, drained_at, after = None, None, None
        while q.isActive:
            last = q.lastProgress
            took = max((p.batchId for p in q.recentProgress if _took_records(p)), default=None)
            if last is None or took != busy or last.batchId == took:
                busy, drained_at, after = took, None, None
            elif drained_at is None:
                drained_at = time.time()
            elif after is None and time.time() - drained_at >= settle_seconds:
                after = last.batchId
            elif after is not None and last.batchId >= after + 2:
                break
            time.sleep(poll_seconds)
        if q.exception():
            raise q.exception()
        # Stop between triggers, so that no batch is interrupted halfway.
        deadline = time.time() + 30
        while q.isActive and q.status["isTriggerActive"] and time.time() < deadline:
            time.sleep(0.05)
    finally:
        q.stop()
