"""Day runs mined where they lie, also across the edges of buckets."""

from pyspark.sql import functions as F

from tracewright.operators.eventlog import BUCKET_SPAN, EventLog
from tracewright.operators.steps import trace_relations


def test_whole_runs_are_counted_in_one_shuffle(spark):
    events = spark.range(400).select(
        F.concat(F.lit("run "), F.floor(F.col("id") / 30).cast("string")).alias("log_id"), (F.col("id") % 3).cast("string").alias("case_id"),
        (F.col("id") * 7 % 5).cast("string").alias("activity"), (F.col("id") * (BUCKET_SPAN // 100)).alias("seq"))
    placed = events.withColumn("bucket", F.floor(F.col("seq") / F.lit(BUCKET_SPAN)))
    crossing = placed.groupBy("log_id").agg((F.countDistinct("bucket") > 1).alias("split"))
    told = spark.createDataFrame(placed.join(crossing, "log_id").collect())
    by_run = EventLog(told, dealt_by=("bucket", "case_id"), logs_by=("bucket",))
    assert sorted(trace_relations(by_run).collect(), key=str) == sorted(trace_relations(EventLog(events)).collect(), key=str)

    whole = trace_relations(EventLog(told.withColumn("split", F.lit(False)), dealt_by=("bucket", "case_id"), logs_by=("bucket",)))
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
