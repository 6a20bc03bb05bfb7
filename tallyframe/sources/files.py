"""Writers and readers of delimited text files.

``write_sorted_delimited`` writes one folder per value of the partition
columns, each holding headerless delimited text sorted by the sort columns.
Rows are range-partitioned on the sort columns only, then sorted inside each
task by (partition columns, sort columns): every task writes one contiguous
key range into every folder, so the part files of a folder, taken in name
order, are sorted, and no task ever holds a whole folder. A hot key is split
across tasks by the columns after it.

``expand`` turns each shuffled row into its output rows inside the task
(after the range shuffle), so a job that writes every input row k times
(k folds) shuffles n rows, not k * n.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F


def write_sorted_delimited(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
    fields: Sequence[str],
    sep: str = "\t",
    expand: Callable[[DataFrame], DataFrame] | None = None,
    parts: int | None = None,
) -> None:
    """Write ``fields`` as headerless ``sep``-separated text, one folder per partition value.

    Rows are sorted by ``sort_cols`` ascending with nulls last; nulls are
    written as empty fields. ``expand``, if given, maps the range-partitioned
    input to the rows to write (it must keep ``sort_cols`` and add the
    partition columns), and runs without a further shuffle. ``parts`` is the
    number of key ranges, each sorted by one task; without it Spark chooses by
    the size before ``expand``.
    """
    by_key = [F.col(c).asc_nulls_last() for c in sort_cols]
    ranged = df.repartitionByRange(parts, *by_key) if parts else df.repartitionByRange(*by_key)
    rows = expand(ranged) if expand is not None else ranged
    (
        rows.select(*partition_cols, *fields)
        .sortWithinPartitions(*[F.col(c).asc() for c in partition_cols], *by_key)
        .write.partitionBy(*partition_cols)
        .option("sep", sep)
        .option("header", "false")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = "\t",
    header: bool = False,
    escape: str = "\\",
) -> DataFrame:
    """Read delimited text with a declared schema; partition folders become columns.

    ``escape`` is the character before a quote inside a quoted field.

    Fields that do not parse become null (the reader's permissive mode).
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read comma-separated files with a header line, taking column types from the values.

    ``multi_line`` accepts line breaks inside quoted fields; each file is then
    read by one task, so large data should come as many files.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "true")
    return reader.option("multiLine", str(multi_line).lower()).csv(path)
