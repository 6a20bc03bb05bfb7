"""Lines to typed records, lookup files, and SQL over named views.

``parse_records`` turns raw text lines into typed columns by field position,
with no quote handling: the line is split on a literal separator (or on
whitespace runs) and field ``i`` is cast to its type. ``strict=True`` fails
the job on a short line or an unparsable number, as a hand-written parser
would; ``strict=False`` yields null instead.

``read_lookup`` reads the first two fields of a delimited file, in any
encoding the CSV reader knows, as (id, name) and keeps, per id, the name from
its last line in file order. Quoting is off, so a quote is an ordinary
character of a name, and an empty name stays an empty string.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.tokens import WHITESPACE_RUN
from tallyframe.sources.text import with_line_numbers


def parse_records(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    sep: str | None = ",",
    strict: bool = True,
    column: str = "value",
) -> DataFrame:
    """Typed records from text lines; ``fields`` lists (name, Spark type) by position.

    ``sep=None`` splits on runs of whitespace, ignoring leading and trailing
    whitespace. Fields beyond those listed are ignored.
    """
    text = F.col(column)
    if sep is None:
        parts = F.array_remove(F.split(text, WHITESPACE_RUN), "")
    else:
        parts = F.split(text, re.escape(sep))
    if strict:
        out = [parts[i].cast(dtype).alias(name) for i, (name, dtype) in enumerate(fields)]
    else:
        out = [F.get(parts, i).try_cast(dtype).alias(name) for i, (name, dtype) in enumerate(fields)]
    return lines.select(*out)


def read_lookup(
    spark: SparkSession, path: str, sep: str = "|", encoding: str = "ISO-8859-1", id_type: str = "long"
) -> DataFrame:
    """(id, name) from the first two fields of each line; the last line of a repeated id wins.

    Lines whose first field is not an id of ``id_type`` are skipped. The
    per-id winner is a ``max`` over (file, line number, name), an aggregate
    that combines map-side.
    """
    scan = (
        spark.read.option("sep", sep)
        .option("encoding", encoding)
        .option("quote", "")
        .option("header", "false")
        .csv(path)
    )
    first, second = scan.columns[0], scan.columns[1] if len(scan.columns) > 1 else None
    numbered = with_line_numbers(scan.select(first, *([second] if second else [])))
    name = F.coalesce(F.col(second), F.lit("")) if second else F.lit("")
    keyed = numbered.select(
        "source", "line_no", F.col(first).try_cast(id_type).alias("id"), name.alias("name")
    ).where(F.col("id").isNotNull())
    last = F.max(F.struct("source", "line_no", "name")).alias("last")
    return keyed.groupBy("id").agg(last).select("id", F.col("last.name").alias("name"))


def query(spark: SparkSession, sql: str, cache: bool = False, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` over the given frames, registered as temporary views under their keyword names.

    ``cache=True`` caches each frame first, for views that several queries
    read; leave it off for a single query.
    """
    for name, df in tables.items():
        (df.cache() if cache else df).createOrReplaceTempView(name)
    return spark.sql(sql)
