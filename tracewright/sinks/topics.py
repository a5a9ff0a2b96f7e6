"""Publishing keyed records to a topic.

With bootstrap servers the rows go to Kafka through Spark's Kafka sink; the
stand-in writes them as Parquet with the same key/value/topic columns, one
folder per published batch.  The Kafka sink is at-least-once, so published rows
are keyed and deterministic: a repeated batch republishes the same values.  The
stand-in keeps a repeated batch once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.sinks.tables import write_once

NETS_TOPIC, IMAGES_TOPIC, INPUT_TOPIC = "logs-petri", "logs-images", "logs-input"


@dataclass
class TopicSink:
    """Where published records go: ``servers`` for Kafka, else Parquet below ``path``."""

    path: str | None = None
    servers: str | None = None
    options: dict = field(default_factory=dict)

    def publish(self, records: DataFrame, topic: str, batch: int | None = None) -> None:
        """Add (key, value) rows to ``topic``.

        A ``batch`` names what a job publishes in one step, so that repeating the
        step adds no second copy to the stand-in.
        """
        rows = records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        if self.servers:
            writer = rows.write.format("kafka").option("kafka.bootstrap.servers", self.servers).option("topic", topic)
            for k, v in self.options.items():
                writer = writer.option(k, v)
            writer.save()
        elif self.path:
            name = uuid.uuid4().hex if batch is None else f"step-{batch}"
            write_once(rows.withColumn("topic", F.lit(topic)), f"{self.path}/{topic}/batch={name}")
        else:
            raise ValueError("a TopicSink needs servers or a path")
