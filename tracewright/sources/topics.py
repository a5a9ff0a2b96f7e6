"""Kafka-shaped record tables, read in batch or as a stream.

A topic table has the columns of Spark's Kafka source: ``key`` and
``value`` (binary), ``topic``, ``partition``, ``offset``, ``timestamp``
and ``timestampType``.  With a broker, read it with
``format("kafka")``; offline, the same rows come from Parquet files, which
is what these helpers read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Identity of one record: re-exported copies share it.
RECORD_ID = ["topic", "partition", "offset"]


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType = RECORD_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` in ``folder``.

    ``name`` may be a single ``name.parquet`` file or a folder of part files;
    the file source picks up new files as they land.  A query can read one
    table after another from the same checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that matches this name alone: a plain path must be a folder, and binds the checkpoint to it.
    return reader.parquet(f"{table_path(folder, name)[:-1]}[t]")


def stream_folder(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every Parquet file in ``path`` (a topic stand-in)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic; needs the Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())


def dedupe_records(records: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset): re-exports repeat whole rows.

    Since copies are equal in every column, a plain ``distinct`` over the
    columns used keeps exactly one of them; it is a hash aggregate that
    combines copies map-side before the shuffle, so even a large group of
    copies reaches one task as a single row.  Producer retries carry new
    offsets and therefore stay.
    """
    cols = [c for c in ["key", "value", *RECORD_ID, "timestamp"] if c in records.columns]
    return records.select(*cols).distinct()


def key_value(records: DataFrame) -> DataFrame:
    """Project a record table to its key and value (broker metadata dropped)."""
    return records.select("key", "value")


def as_text(col: str) -> F.Column:
    """A binary key or value read as UTF-8 text."""
    return F.col(col).cast("string")
