"""Compacting the published artefact topics and saving them as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.functions.text import percent_encode_bytes
from tracewright.operators.compare import net_differences
from tracewright.plans import inputs
from tracewright.plans.discovery import daily_discovery_rows
from tracewright.session import run_dir, stored
from tracewright.sinks.files import write_files
from tracewright.sinks.topics import NETS_TOPIC, TopicSink
from tracewright.sources.pnml import ELEMENTS, NET_COLUMNS, parse_nets
from tracewright.sources.topics import as_text, dedupe_records, read_table


def latest_versions(records: DataFrame) -> DataFrame:
    """Per (topic, key): the record with the greatest offset and the version count."""
    recs = dedupe_records(records).where(F.col("key").isNotNull())
    return recs.groupBy("topic", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("w"),
        F.count(F.lit(1)).alias("n_versions"))


def latest_artefacts(spark: SparkSession, folder: str) -> DataFrame:
    """Compacted table of the current net and image per key; tombstoned keys vanish."""
    g = latest_versions(read_table(spark, folder, inputs.ARTEFACT_RECORDS)).where(F.col("w.value").isNotNull())
    return g.select("topic", as_text("key").alias("key"), F.col("w.value").alias("value"),
                    F.col("w.offset").alias("src_offset"), F.col("w.timestamp").alias("published_at"), "n_versions")


def artefact_file_rows(records: DataFrame) -> DataFrame:
    """(topic, key, file_name, src_offset, n_bytes, value) of the files to save."""
    g = latest_versions(records).where(F.col("w.value").isNotNull())
    ext = F.when(F.col("topic") == NETS_TOPIC, F.lit(".pnml")).otherwise(F.lit(".png"))
    return g.select("topic", as_text("key").alias("key"),
                    F.concat(percent_encode_bytes(F.col("key")), ext).alias("file_name"),
                    F.col("w.offset").alias("src_offset"),
                    F.length(F.col("w.value")).cast("bigint").alias("n_bytes"), F.col("w.value").alias("value"))


def artefact_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Save the latest net or image of each key as one file per key; returns the file rows.

    Files go to ``out_path``, by default a fresh folder below the shared
    checkpoint folder.
    """
    out_path = out_path or f"{run_dir(spark, 'artefact_files')}/files"
    rows = artefact_file_rows(read_table(spark, folder, inputs.ARTEFACT_RECORDS))
    write_files(rows, out_path)
    return rows.drop("value")


def published_net_tables(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The places, transitions and arcs of each key's current published net.

    They are also written as tables below ``out_path``, and invalid documents
    with their key, offset and the reason to ``quarantine``.
    """
    out = out_path or run_dir(spark, "published_net_tables")
    docs = latest_artefacts(spark, folder).where(F.col("topic") == NETS_TOPIC)
    parsed = stored(parse_nets(docs), f"{out}/parsed")
    parsed.where("reason is not null").select("key", "src_offset", "reason").write.parquet(f"{out}/quarantine")
    elements = parsed.where("element is not null").select(*NET_COLUMNS)
    for element in ELEMENTS:
        elements.where(F.col("element") == element).write.parquet(f"{out}/{element}s")
    return elements


def stale_nets(mined: DataFrame, current: DataFrame, out: str) -> DataFrame:
    """How the published documents ``current`` (key, value, src_offset) differ from the nets ``mined`` (key, pnml).

    Both are read from their documents, so what XML cannot hold is no
    difference.  The parsed nets are stored below ``out``.
    """
    own = parse_nets(mined.select("key", F.col("pnml").alias("value"), F.lit(None).cast("long").alias("src_offset")))
    new = stored(own.where("element is not null"), f"{out}/mined")
    old = stored(parse_nets(current.join(mined.select("key"), "key", "left_semi")), f"{out}/published")
    found = old.where("element is null").select("key", "src_offset", "reason")
    status = (F.when(F.col("src_offset").isNull(), "missing").when(F.col("reason").isNotNull(), "invalid")
              .when(F.col("same"), "current").otherwise("outdated"))
    return (net_differences(new, old.where("element is not null")).join(found, "key", "left")
            .select("key", status.alias("status"), "src_offset", "missing_activities", "extra_activities",
                    "missing_places", "extra_places"))


def republish_stale_nets(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Check each day's published net against the day's events, and publish what is missing, broken or outdated.

    Returns every day with its ``status`` and the labels that differ.  Only nets
    that aren't current are published, to ``topics`` below ``out_path``.
    """
    out = out_path or run_dir(spark, "republish_stale_nets")
    rows = daily_discovery_rows(inputs.case_events(spark, folder)).rows()
    mined = stored(rows.select(F.col("log_id").alias("key"), "pnml"), f"{out}/nets")
    current = latest_artefacts(spark, folder).where(F.col("topic") == NETS_TOPIC)
    report = stored(stale_nets(mined, current, out), f"{out}/report")
    stale = mined.join(report.where("status != 'current'"), "key", "left_semi")
    TopicSink(f"{out}/topics").publish(stale.select("key", F.col("pnml").alias("value")), NETS_TOPIC)
    return report
