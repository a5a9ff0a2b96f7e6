"""One file per key in a folder, each written completely or not at all.

File names are percent-encoded from the key bytes (see
``functions.text.percent_encode_bytes``), so no key can reach outside the
folder.  The folder is a path in the cluster's default store or a URI of any store
that Arrow can write to (``file:``, ``hdfs:``, ``s3:``).  Each file is written under a temporary name in the same folder and
renamed into place, so a reader never sees a partial file; a failed write
raises and fails the Spark task, hence the batch.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.functions.text import percent_encode_bytes


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it that a folder's path or URI names."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the cluster's default store, unless it names one or is relative."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.toUri().getScheme() or not folder.startswith("/"):
        return folder
    default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
    return path.makeQualified(default, path).toString()


@contextmanager
def _new_file(store: fs.FileSystem, path: str, name: str) -> Iterator[pa.NativeFile]:
    """An output stream that becomes the file ``name`` once it is written completely."""
    temp = f"{path}/.{uuid.uuid4().hex}.part"
    try:
        with store.open_output_stream(temp, compression=None) as out:
            yield out
        store.move(temp, f"{path}/{name}")
    except BaseException:
        if store.get_file_info(temp).type == fs.FileType.File:
            store.delete_file(temp)
        raise


def _writer(folder: str):
    def write(batches):
        store, path = _store(folder)
        for pdf in batches:
            sizes = []
            for name, data in zip(pdf["file_name"], pdf["value"]):
                with _new_file(store, path, name) as out:
                    out.write(bytes(data))
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": pdf["file_name"], "written": pd.Series(sizes, dtype="int64")})
    return write


def _created(spark: SparkSession, folder: str) -> str:
    folder = qualified(spark, folder)
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    return folder


def write_files(rows: DataFrame, folder: str) -> None:
    """Write (file_name, value BINARY) rows as files in ``folder``; names must be unique."""
    folder = _created(rows.sparkSession, folder)
    (rows.select("file_name", "value").mapInPandas(_writer(folder), "file_name string, written bigint")
     .write.format("noop").mode("overwrite").save())


def write_keyed_files(docs: DataFrame, folder: str, extension: str) -> DataFrame:
    """Write (key, value) documents as ``<encoded key>.<extension>``; returns the file rows."""
    rows = docs.select("key", F.concat(percent_encode_bytes(F.col("key").cast("binary")), F.lit(f".{extension}"))
                       .alias("file_name"), F.col("value").cast("binary").alias("value"))
    write_files(rows, folder)
    return rows.select("key", "file_name", F.length("value").cast("bigint").alias("n_bytes"))


#: Longest encoded key in a file name; the rest of a longer one is told by its digest.
NAME_LENGTH = 150
COPIED_BYTES = 4 << 20


def write_joined_files(lines: DataFrame, ends: DataFrame, folder: str, extension: str, order: tuple[str, ...] = ()) -> None:
    """One file per key from many rows: its ``head``, the ``line`` of every row of the key by ``order``, its ``tail``.

    ``lines`` has (key, line) and the columns of ``order``, lines without line breaks; ``ends`` has (key, head,
    tail).  Tasks write the lines to part files of even size, whatever the keys'
    sizes, below ``folder/parts``.  Then one task per key copies its parts to the
    file piece by piece, so no task ever holds a whole file.

    All ``spark.sql.shuffle.partitions`` tasks share the lines.  Fewer would each sort
    too much text: lines may pack very well, so the size of what is shuffled doesn't tell.
    """
    digest = F.sha2("key", 256)
    parts = f"{folder}/parts"
    named = lines.select(digest.alias("of"), "line", *order)
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Part files are named by the number of their task, which follows the order of the ranges.
    even = named.repartitionByRange(tasks, "of", *(order or [F.xxhash64("line")]))
    if order:
        even = even.sortWithinPartitions("of", *order)
    even.select("of", "line").write.partitionBy("of").text(parts)
    folder, parts = _created(lines.sparkSession, f"{folder}/files"), qualified(lines.sparkSession, parts)
    encoded = percent_encode_bytes(F.col("key").cast("binary"))
    name = F.when(F.length(encoded) <= NAME_LENGTH, encoded).otherwise(F.concat(F.substring(encoded, 1, NAME_LENGTH), F.lit("-"), digest))

    def join(batches):
        (store, path), (_, source) = _store(folder), _store(parts)
        for pdf in batches:
            for row in pdf.itertuples():
                found = store.get_file_info(fs.FileSelector(f"{source}/of={row.of}", allow_not_found=True))
                with _new_file(store, path, row.file_name) as out:
                    out.write(row.head.encode())
                    for part in sorted(f.path for f in found if f.base_name.startswith("part-")):
                        with store.open_input_stream(part, compression=None) as data:
                            while piece := data.read(COPIED_BYTES):
                                out.write(piece)
                    out.write(row.tail.encode())
            yield pdf[["file_name"]]

    (ends.select(digest.alias("of"), F.concat(name, F.lit(f".{extension}")).alias("file_name"), "head", "tail")
     .mapInPandas(join, "file_name string").write.format("noop").mode("overwrite").save())
