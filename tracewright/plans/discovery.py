"""End-to-end discovery: decode, cut into logs, mine, serialise, publish.

Every job mines all of its logs in one plan: the events carry a
``log_id`` naming their log (a day, a day run, a window, a replay log),
the miner reduces them to per-log relations, and the nets come out as one
row per log with its summary and PNML document.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.operators import export, replay, windows
from tracewright.operators.eventlog import BUCKET_SPAN, EventLog
from tracewright.operators.net import SUMMARY_COLUMNS, AlphaNet
from tracewright.plans import inputs, logs
from tracewright.session import run_dir, stored
from tracewright.sinks.files import write_keyed_files
from tracewright.sinks.topics import IMAGES_TOPIC, NETS_TOPIC, TopicSink
from tracewright.sources import records
from tracewright.sources.lines import keyed_records, read_text_files, rejected_lines
from tracewright.sources.topics import read_table

DEFAULT_SEED = 42
NET_COLUMNS = ["n_traces", "n_events", *SUMMARY_COLUMNS]


class Discovery:
    """Nets of the logs in ``events`` (log_id, case_id, activity + order columns).

    ``attrs`` names extra per-log columns (such as window bounds) carried
    through to the result rows.  When ``attrs_of`` derives them from the
    log name, or there are none, trace and event counts come from the
    miner's relation table and the events are read only once; otherwise
    they are counted over the events in a second pass.  ``dealt_by`` and
    ``logs_by`` are those of the :class:`~tracewright.operators.eventlog.EventLog`.
    """

    def __init__(self, events: DataFrame, order=("seq",), bucket=None, attrs: tuple[str, ...] = (),
                 attrs_of=None, dealt_by: tuple[str, ...] = (), logs_by: tuple[str, ...] = ()):
        self.events = events
        self.attrs = list(attrs)
        self.attrs_of = attrs_of
        columns = dict.fromkeys(["log_id", "case_id", "activity", *order, *dealt_by, *(["split"] if logs_by else [])])
        self.net = AlphaNet(EventLog(events.select(*columns), tuple(order), bucket, dealt_by, logs_by))

    def stats(self) -> DataFrame:
        """(log_id, attrs..., n_traces, n_events)."""
        if self.attrs and self.attrs_of is None:
            return self.events.groupBy("log_id", *self.attrs).agg(
                F.countDistinct("case_id").alias("n_traces"), F.count(F.lit(1)).alias("n_events"))
        sizes = self.net.log_sizes
        if not self.attrs:
            return sizes
        derived = self.attrs_of(F.col("log_id"))
        return sizes.select("log_id", *[derived[a].alias(a) for a in self.attrs], "n_traces", "n_events")

    def rows(self, with_pnml: bool = True) -> DataFrame:
        out = self.stats().join(self.net.summary, "log_id")
        if with_pnml:
            docs = export.pnml_documents(self.net).select(F.col("key").alias("log_id"), F.col("value").alias("pnml"))
            out = out.join(docs, "log_id")
        return out


def published(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Net rows, stored below ``out`` and published from there under column ``key`` to the nets topic."""
    nets = stored(rows, f"{out}/nets")
    TopicSink(f"{out}/topics").publish(nets.select(F.col(key).alias("key"), F.col("pnml").alias("value")), NETS_TOPIC)
    return nets


def quarantine(spark: SparkSession, folder: str, table: str, wire_format: str, out: str) -> None:
    """Write the invalid records of a topic to ``out/rejects``."""
    records.rejected(read_table(spark, folder, table), wire_format).write.parquet(f"{out}/rejects")


def daily_discovery_rows(events: DataFrame, tz: str = "UTC") -> Discovery:
    return Discovery(windows.by_day(events, tz))


def daily_discovery(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One net per UTC day of the case-keyed topic, keyed by date.

    Below ``out_path``, by default a fresh folder below the shared one, the job
    quarantines rejects, publishes PNML and DOT drawings to the topics, and
    writes both as ``<date>`` files and the net tables.
    """
    out = out_path or run_dir(spark, "daily_discovery")
    quarantine(spark, folder, inputs.CASE_RECORDS, records.CASE_KEYED, out)
    found = daily_discovery_rows(inputs.case_events(spark, folder))
    nets = published(found.rows().select(F.col("log_id").alias("key"), *NET_COLUMNS, "pnml"), "key", out)
    drawings = stored(export.dot_documents(found.net), f"{out}/drawings")
    TopicSink(f"{out}/topics").publish(drawings, IMAGES_TOPIC)
    write_keyed_files(nets.select("key", F.col("pnml").alias("value")), f"{out}/files", "pnml")
    write_keyed_files(drawings, f"{out}/files", "dot")
    found.net.write_tables(f"{out}/tables")
    return nets


def daily_discovery_log_keyed(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One net per UTC day from the log-keyed topic, across all keys, published by date."""
    out = out_path or run_dir(spark, "daily_discovery_log_keyed")
    found = Discovery(windows.by_day(inputs.log_events(spark, folder).drop("log_id")))
    return published(found.rows().withColumnRenamed("log_id", "key"), "key", out).select("key", *NET_COLUMNS)


def run_nets(events: DataFrame) -> DataFrame:
    """The net of each day run of stored events (partition, seq, case_id, activity, log_day, run_no).

    Runs follow each other in a partition, so nearly all lie whole in one
    bucket of it and are mined where the bucket is.  Those that cross the edge
    of a bucket, one per edge at most, are told by its first and last run.
    """
    run = ["partition", "run_no"]
    placed = events.withColumn("bucket", F.floor(F.col("seq") / F.lit(BUCKET_SPAN)))
    ends = placed.groupBy("partition", "bucket").agg(F.array_distinct(F.array(F.min("run_no"), F.max("run_no"))).alias("runs"))
    crossing = ends.select("partition", F.explode("runs").alias("run_no")).groupBy(*run).count().where("count > 1")
    told = placed.join(F.broadcast(crossing), run, "left").withColumn("split", F.col("count").isNotNull())
    named = told.withColumn("log_id", windows.run_key(F.col("partition"), F.col("run_no"), F.col("log_day")))
    rows = Discovery(named, attrs=("partition", "run_no", "log_day"), attrs_of=windows.run_of_key,
                     dealt_by=("partition", "bucket", "case_id"), logs_by=("partition", "bucket")).rows()
    return rows.select(*run, F.col("log_day").alias("key"), *NET_COLUMNS, "pnml")


def day_run_discovery(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One net per day run (a late record closes the open day), published under the bare date."""
    tagged = logs.tagged_runs(inputs.case_events(spark, folder), idle=False)
    ev = tagged.withColumn("log_id", windows.run_key(F.col("partition"), F.col("run_no"), F.col("log_day")))
    rows = Discovery(ev, attrs=("partition", "run_no", "log_day"), attrs_of=windows.run_of_key).rows()
    return published(rows.select("partition", "run_no", F.col("log_day").alias("key"), *NET_COLUMNS, "pnml"), "key",
                     out_path or run_dir(spark, "day_run_discovery"))


def window_nets(events: DataFrame, attrs: tuple[str, ...]) -> Discovery:
    """The nets of windowed events (see :func:`~tracewright.operators.windows.traces_in_windows`), one log per key and window."""
    named = events.withColumn("log_id", windows.window_key(*(F.col(c) for c in ("log_key", "window_start", "window_end"))))
    return Discovery(named, attrs=attrs, attrs_of=windows.window_of_key, dealt_by=logs.WINDOW_TRACE)


def _window_discovery(spark: SparkSession, folder: str, hopping: bool, key: str, out: str) -> DataFrame:
    quarantine(spark, folder, inputs.LOG_RECORDS, records.LOG_KEYED, out)
    columns = ("window_key", "log_key", "window_start", "window_end")
    rows = window_nets(logs.windowed_events(spark, folder, hopping), columns).rows()
    return published(rows.select(*columns, *NET_COLUMNS, "pnml"), key, out)


def hopping_discovery(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One net per log key and 10 s / 3 s hopping window of broker time, published as key[start,end)."""
    return _window_discovery(spark, folder, True, "window_key", out_path or run_dir(spark, "hopping_discovery"))


def tumbling_discovery(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One net per log key and 10 s tumbling window, published under the bare key."""
    return _window_discovery(spark, folder, False, "log_key", out_path or run_dir(spark, "tumbling_discovery")).drop("window_key")


def replay_file_discovery(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One net per log of the replay files, events ordered by (file_name, line_no).

    Rejected lines and values go to ``rejected_lines`` and ``rejected_values`` below ``out_path``.
    """
    out = out_path or run_dir(spark, "replay_file_discovery")
    events, rejects = inputs.replay_log(inputs.keyed_line_records(spark, folder))
    rejects.write.parquet(f"{out}/rejected_values")
    rejected_lines(read_table(spark, folder, inputs.KEYED_LINES)).write.parquet(f"{out}/rejected_lines")
    log = inputs.replay_event_log(events)
    rows = Discovery(events, order=log.order, bucket=log.bucket).rows()
    return rows.select(F.col("log_id").alias("key"), *NET_COLUMNS, "pnml")


def demo_replay(spark: SparkSession, folder: str, out_path: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replay variant files as keyed text files, read these back, and publish the net of each replayed day.

    File k is replayed on the k-th day after the first.  Files that the line
    format cannot carry are left out and listed in ``left_out`` below ``out_path``.
    """
    out = out_path or run_dir(spark, "demo_replay")
    lines, variants = read_table(spark, folder, inputs.VARIANT_LINES), inputs.variants(spark, folder)
    left_out = stored(replay.unreplayable(lines, variants), f"{out}/left_out")
    days = stored(replay.file_index(lines).join(left_out.select(F.col("file_name").alias("log_id")), "log_id", "left_anti"), f"{out}/days")
    replay.write_replay_files(replay.interleave(replay.timeline(replay.expand(variants, days), seed)), f"{out}/replay")

    events, _ = inputs.replay_log(keyed_records(read_text_files(spark, f"{out}/replay/files")))
    log = inputs.replay_event_log(events)
    rows = Discovery(events, order=log.order, bucket=log.bucket).rows()
    day = F.date_format(F.date_add(F.lit(replay.FIRST_DAY).cast("date"), F.col("k").cast("int")), "yyyy-MM-dd")
    keys = days.select(replay.log_key(F.col("k"), F.col("log_id")).alias("log_key"), day.alias("key"))
    named = rows.withColumnRenamed("log_id", "log_key").join(keys, "log_key")
    return published(named.select("key", "log_key", *NET_COLUMNS, "pnml"), "key", out).drop("pnml")


def net_changes(nets: DataFrame, key: list[str], order: str, prev_name: str, keep: tuple[str, ...] = (),
                compare: tuple[str, ...] = ("inner_places", "acts")) -> DataFrame:
    """Each net of a ``key`` but the first with the one before it along ``order``: added and removed places and activities.

    ``drifted`` says whether any of the arrays named by ``compare`` differ.
    """
    w = Window.partitionBy(*key).orderBy(order)
    lagged = nets.select("*", F.lag(order).over(w).alias(prev_name),
                         *[F.lag(c).over(w).alias(f"_{c}") for c in {"inner_places", "acts", *compare}])
    same = [F.array_sort(c) == F.array_sort(f"_{c}") for c in compare]
    return lagged.where(F.col(prev_name).isNotNull()).select(
        *key, order, *keep, prev_name, (~reduce(and_, same)).alias("drifted"),
        F.array_sort(F.array_except("inner_places", "_inner_places")).alias("added_places"),
        F.array_sort(F.array_except("_inner_places", "inner_places")).alias("removed_places"),
        F.array_sort(F.array_except("acts", "_acts")).alias("added_activities"),
        F.array_sort(F.array_except("_acts", "acts")).alias("removed_activities"))


def with_activities(d: Discovery, rows: DataFrame) -> DataFrame:
    """Net rows with the activities of each log as ``acts``."""
    acts = d.net.activities.groupBy("log_id").agg(F.array_sort(F.collect_list("activity")).alias("acts"))
    return rows.join(acts, "log_id")


def window_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Where each log key's net changes between consecutive tumbling windows."""
    d = window_nets(logs.windowed_events(spark, folder, hopping=False), ("log_key", "window_start"))
    cur = with_activities(d, d.rows(with_pnml=False))
    out = net_changes(cur, ["log_key"], "window_start", "prev_window_start")
    return out.where("drifted").select("log_key", "window_start", "prev_window_start", "added_places", "removed_places",
                      "added_activities", "removed_activities")


def daily_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's net differs from the closest earlier day's, also where only its start or end activities do.

    Days form one short ordered series (one row per day), so the comparison
    is a single small window.
    """
    d = daily_discovery_rows(inputs.case_events(spark, folder))
    cur = with_activities(d, d.rows(with_pnml=False)).withColumnRenamed("log_id", "key")
    out = net_changes(cur, [], "key", "prev_key", compare=("inner_places", "acts", "start_activities", "end_activities"))
    return out.where("drifted").select("key", "prev_key", "added_places", "removed_places", "added_activities", "removed_activities")
