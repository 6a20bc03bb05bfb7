"""Binary files written and read by Spark on any file system it supports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(rows: DataFrame, content: Column, path: str, separator: str = "\n", compression: str = "none") -> None:
    """Write one binary column as plain files, one per partition, rows in order.

    The text writer copies the bytes of a string unchanged, so a file is the
    rows' bytes, each followed by ``separator``. Empty partitions leave no
    content. ``compression`` (such as gzip) applies to a whole file, and ``read_binary``
    returns it as it lies on disk. Files appear only when the whole job has succeeded.
    """
    rows.select(content.cast("string").alias("value")).write.option("lineSep", separator).text(path, compression=compression)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """The non-empty files of a folder: (path, content)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.where("length > 0").select("path", "content")
