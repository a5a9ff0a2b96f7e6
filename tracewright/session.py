"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming state, staged tables and lineage cuts live there, so that
    they survive the loss of any executor.  The setting is read from the
    session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/tracewright/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str = "table"):
    """Compute ``df`` once and cut its lineage: write it below the shared
    checkpoint folder and read it back.

    Used for small intermediate tables that many later steps read.  The copy
    survives the loss of executors, and writing costs one job (an RDD
    checkpoint would compute the plan twice).
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'stage')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a result table to ``path``, where nothing may be yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
