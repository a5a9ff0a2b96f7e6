"""Replaying variant tables as event streams.

``expand`` turns each variant line into ``n`` cases (ids
``<label>.<i>.<file index>``), ``timeline`` gives every event a reproducible
whole-second time on its log's day, and ``interleave`` numbers a log's
events so cases mix while each keeps its order.  Together they produce the
keyed lines a replay producer writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewright.operators.sequence import sequence_numbers
from tracewright.sinks.files import write_joined_files

# Day of log 0; log k falls k days later.
FIRST_DAY = "2018-01-01"
DAY_SECONDS = 86_399
STEP_FLOOR = 0.00001


def file_index(lines: DataFrame) -> DataFrame:
    """(log_id, k): 0-based position of each file name in code-point order.

    Files without a valid line count too, so a file keeps its number when
    another one is emptied.

    The distinct file names form a small dimension table, numbered by a
    single global window.
    """
    files = lines.select(F.col("file_name").alias("log_id")).distinct()
    return files.select("log_id", (F.row_number().over(Window.orderBy("log_id")) - 1).alias("k"))


def log_key(k: Column, file_name: Column) -> Column:
    """``k_<file name>``: the name of a replayed log."""
    return F.concat(k.cast("string"), F.lit("_"), file_name)


def _tasks(df: DataFrame) -> int:
    """How many tasks share a replay's events.

    Few lines make very many events, and these pack well, so the size of what is shuffled doesn't tell.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def expand(variants: DataFrame, index: DataFrame) -> DataFrame:
    """(log_key, line_no, case_id, pos, activity): n cases per variant line."""
    tasks = _tasks(variants)
    v = variants.where(F.col("n_cases") >= 1).join(index, "log_id").repartition(tasks, "log_id", "line_no")
    cases = v.select("log_id", "k", "line_no", "variant", "activities",
                     F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_cases"))).alias("i"))
    named = cases.select(
        log_key(F.col("k"), F.col("log_id")).alias("log_key"), "k", "line_no",
        F.concat_ws(".", F.col("variant"), F.col("i").cast("string"), F.col("k").cast("string")).alias("case_id"), "activities")
    ev = named.repartition(tasks, "log_key", "line_no", "case_id").select(
        "log_key", "k", "line_no", "case_id", F.posexplode("activities").alias("p", "activity"))
    return ev.select("log_key", "k", "line_no", "case_id", (F.col("p") + 1).cast("int").alias("pos"), "activity")


def _uniform(seed: int, *cols) -> F.Column:
    """A reproducible uniform draw in (0, 1) from a hash of the seed and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def timeline(expanded: DataFrame, seed: int) -> DataFrame:
    """Add ``ts``: day of the log plus floor(86399 x running step sum / case length) seconds."""
    case = ["log_key", "line_no", "case_id"]
    step = _uniform(seed, *[F.col(c) for c in case], F.col("pos")) + STEP_FLOOR
    run = Window.partitionBy(*case).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*case)
    t = expanded.withColumn("_step", step).withColumn("_sum", F.sum("_step").over(run)) \
        .withColumn("_n", F.count(F.lit(1)).over(whole))
    secs = F.least(F.floor(F.lit(DAY_SECONDS) * F.col("_sum") / F.col("_n")), F.lit(DAY_SECONDS))
    day0 = F.unix_seconds(F.to_timestamp(F.lit(FIRST_DAY)))
    ts = F.timestamp_seconds(day0 + F.col("k") * 86_400 + secs)
    return t.withColumn("ts", ts).drop("_step", "_sum", "_n")


def interleave(timed: DataFrame) -> DataFrame:
    """Add ``seq`` per log (ts, pos, case_id, line_no order) and the replay ``line``."""
    # Hours, since seconds would be about as many as the events.
    dealt = timed.withColumn("_hour", F.floor(F.unix_seconds("ts") / 3600)).repartition(_tasks(timed), "log_key", "_hour")
    numbered = sequence_numbers(dealt, ["log_key"], ["ts", "pos", "case_id", "line_no"], F.col("_hour"), "seq").drop("_hour")
    line = F.concat(F.col("log_key"), F.lit(":"), F.col("case_id"), F.lit(","),
                    F.unix_millis("ts").cast("string"), F.lit(","), F.col("activity"))
    return numbered.withColumn("line", line)


def write_replay_files(lines: DataFrame, path: str) -> None:
    """One text file per log, ``path/files/<log key>.txt``, with its lines in ``seq`` order."""
    none = F.lit("")
    write_joined_files(lines.select(F.col("log_key").alias("key"), "seq", "line"),
                       lines.select(F.col("log_key").alias("key")).distinct().select("key", none.alias("head"), none.alias("tail")),
                       path, "txt", order=("seq",))


def unreplayable(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """(file_name, reason) of the variant files whose texts the line format cannot carry.

    These are a colon or line break in the file's name, and in its lines with
    cases a line break anywhere, a comma in a label, or a label that repeats.
    """
    broken = "[\r\n]"
    names = lines.select("file_name").distinct().select("file_name", F.when(F.col("file_name").contains(":"), "colon_in_name")
                                                        .when(F.col("file_name").rlike(broken), "line_break").alias("reason"))
    used = variants.where("n_cases >= 1")
    labels = used.select(F.col("log_id").alias("file_name"), F.when(F.col("variant").contains(","), "comma_in_label").when(
        F.col("variant").rlike(broken) | F.exists("activities", lambda a: a.rlike(broken)), "line_break").alias("reason"))
    repeated = used.groupBy(F.col("log_id").alias("file_name"), "variant").count().where("count > 1").select(
        "file_name", F.lit("repeated_label").alias("reason"))
    return (names.unionByName(labels).unionByName(repeated).where("reason is not null")
            .groupBy("file_name").agg(F.min("reason").alias("reason")))
