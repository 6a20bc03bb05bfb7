"""Reading plain-text files as one row per line with file name and line number.

A file scan yields rows but no line numbers, and a large file is read as
several splits by different tasks. ``with_line_numbers`` tags each row at the
scan with its file, the byte offset where its split starts (``_metadata``)
and a ``monotonically_increasing_id``. Inside one task the id grows by one
per row, and a split's rows are read in one run, so within a split
``line_no = id + shift``, where a split's shift is (lines in the earlier
splits of its file) - (its first id) + 1.

The shifts form a table with one row per split. When the number of splits is
known to be small (at most input files + scan partitions, counted on the
driver without a job), that table is broadcast and the lines are numbered
where they were read, without moving them; otherwise Catalyst joins it the
ordinary way. No task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Split tables up to this many rows (about 12 MB) are broadcast.
BROADCAST_SPLITS = 100_000


def with_line_numbers(
    scan: DataFrame, broadcast_splits: int = BROADCAST_SPLITS, source_col: str | None = None
) -> DataFrame:
    """Add ``source`` (file name) and ``line_no`` (from 1, in file order) to a frame read straight from files.

    ``scan`` must be the direct output of a file reader (text, CSV, ...), one
    row per line, before any shuffle. ``source_col`` names a partition column
    that takes the place of the file name: a source is then a folder, and the
    numbers run on through its part files.
    """
    data_cols = [c for c in scan.columns if c != source_col]
    tagged = scan.select(
        F.col("_metadata.file_path").alias("__file"),
        F.col(source_col or "_metadata.file_name").alias("source"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__seq"),
        *data_cols,
    )
    per_split = tagged.groupBy("source", "__file", "__split").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__first")
    )
    # A window over one source's splits: bounded by its size / split size. Part
    # files count up, so of two names in a folder the shorter comes first.
    owner = "source" if source_col else "__file"
    in_order = Window.partitionBy(owner).orderBy(F.length("__file"), "__file", "__split")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_split.select(
        "__file",
        "__split",
        (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + F.lit(1)).alias("__shift"),
    )
    most_splits = len(scan.inputFiles()) + scan.rdd.getNumPartitions()
    if most_splits <= broadcast_splits:
        shifts = F.broadcast(shifts)
    return tagged.join(shifts, ["__file", "__split"]).select(
        "source", (F.col("__seq") + F.col("__shift")).cast("int").alias("line_no"), *data_cols
    )


def read_text_lines(spark: SparkSession, path: str, source_folders: bool = False) -> DataFrame:
    """One row per line of the UTF-8 text files under ``path``: ``source``, ``line_no`` (from 1), ``value``.

    Blank lines are kept; line text is unchanged apart from its line break.
    With ``source_folders``, the text of a source lies in the part files of a
    folder ``source=<name>``, as Spark writes it.
    """
    if source_folders:
        return with_line_numbers(spark.read.schema("value string, source string").text(path), source_col="source")
    return with_line_numbers(spark.read.text(path))
