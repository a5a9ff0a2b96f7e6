"""Tables that grow by one folder per step of a job, each written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever store it names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def write_once(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the folder ``target`` unless that was done before.

    A step that is repeated after a failure finds its committed folder and
    writes nothing; a folder left without a commit marker by a failed attempt
    of this writer is replaced.
    """
    if exists(df.sparkSession, f"{target}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
