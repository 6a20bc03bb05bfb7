"""Order-dependent numbering without a single-task window.

Numbering rows in file order (a dense 0-based position, a running count of
flagged rows, or each key's 1st, 2nd, ... occurrence) looks like a window over
the whole table, and an unpartitioned window sends every row to one task. The
helpers here instead cut the order column into contiguous ranges ("buckets")
of roughly equal size:

1. count the rows, and pick one bucket per shuffle partition, or more where a
   bucket would exceed ``rows_per_bucket``;
2. take bucket boundaries from a sample of the order column (``SAMPLE_PER_BUCKET``
   numbers per bucket are the only thing that reaches the driver);
3. number rows inside each bucket with a window partitioned by bucket;
4. add the bucket's offset: a prefix sum over the per-bucket counts, a table
   of one row per bucket, joined on the bucket that the rows are already
   partitioned by.

Per-key occurrence numbering partitions by (key, bucket), so a key holding a
third of all rows is still spread over many tasks; each key's per-bucket
counts are prefix-summed the same way.

Boundaries only decide which task numbers which rows; any boundaries give the
same numbers, so the sample affects balance, never results. The plan is the same at
every size. All expressions are deterministic, so a recomputed partition
(after a lost executor) gets the same numbers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__order_bucket"
ROWS_PER_BUCKET = 2_000_000
SAMPLE_PER_BUCKET = 32


@dataclass(frozen=True)
class OrderBuckets:
    """A frame carrying a bucket column of contiguous ``order_col`` ranges, with the bucket and row counts.

    One bucketing can feed several numberings (occurrences, then a running
    count) as long as the frame keeps its bucket column.
    """

    frame: DataFrame
    order_col: str
    n_buckets: int
    n_rows: int

    def replace(self, frame: DataFrame) -> OrderBuckets:
        return OrderBuckets(frame, self.order_col, self.n_buckets, self.n_rows)


def order_buckets(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> OrderBuckets:
    """Cut ``order_col`` (numeric, non-null) into contiguous ranges of at most about ``rows_per_bucket`` rows.

    Bucket ``b`` holds only values below those of bucket ``b + 1``; equal
    values always share a bucket.
    """
    n = df.count()
    n_buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / rows_per_bucket))
    share = min(1.0, SAMPLE_PER_BUCKET * n_buckets / max(n, 1))
    sampled = df.select(F.col(order_col).cast("double").alias("v")).where("v is not null").sample(share, seed=1).collect()
    values = sorted(row.v for row in sampled)
    cuts = {values[i * len(values) // n_buckets] for i in range(1, n_buckets)} if values else set()
    splits = [-math.inf, *sorted(cuts or {0.0}), math.inf]
    as_double = "__order_double"
    bucketizer = Bucketizer(splits=splits, inputCol=as_double, outputCol=BUCKET, handleInvalid="keep")
    out = bucketizer.transform(df.withColumn(as_double, F.col(order_col).cast("double")))
    return OrderBuckets(out.withColumn(BUCKET, F.col(BUCKET).cast("int")).drop(as_double), order_col, len(splits) - 1, n)


def running_sums_in(
    buckets: OrderBuckets, sums: Mapping[str, Column], tie_breakers: Sequence[str] = ()
) -> OrderBuckets:
    """Add inclusive running sums, in (order column, ``tie_breakers``) order, to a bucketed frame."""
    order_cols = [buckets.order_col, *tie_breakers]
    names = list(sums)
    staged = buckets.frame.select("*", *[sums[n].cast("long").alias(f"__term_{n}") for n in names])
    within = Window.partitionBy(BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    numbered = staged.select("*", *[F.sum(f"__term_{n}").over(within).alias(f"__within_{n}") for n in names])
    totals = staged.groupBy(BUCKET).agg(*[F.sum(f"__term_{n}").alias(f"__total_{n}") for n in names])
    # A window over one row per bucket, not over data rows.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET, *[F.coalesce(F.sum(f"__total_{n}").over(before), F.lit(0)).alias(f"__offset_{n}") for n in names]
    )
    out = numbered.join(offsets, on=BUCKET).select(
        "*", *[(F.col(f"__offset_{n}") + F.col(f"__within_{n}")).alias(n) for n in names]
    )
    helper = [f"__{p}_{n}" for n in names for p in ("term", "within", "offset")]
    return buckets.replace(out.drop(*[c for c in helper if c in out.columns]))


def occurrences_in(buckets: OrderBuckets, key: str, out_col: str = "occurrence") -> OrderBuckets:
    """Add ``out_col`` (1 + earlier rows with the same ``key``; null for a null key) to a bucketed frame."""
    order_col = buckets.order_col
    within = F.row_number().over(Window.partitionBy(key, BUCKET).orderBy(order_col))
    numbered = buckets.frame.withColumn("__within", within)
    per_bucket = buckets.frame.where(F.col(key).isNotNull()).groupBy(key, BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    # Per key at most one row per bucket: bounded however hot the key is.
    before = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, BUCKET, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    out = numbered.join(offsets, on=[key, BUCKET], how="left").withColumn(
        out_col, (F.col("__offset") + F.col("__within")).cast("long")
    )
    out = out.withColumn(out_col, F.when(F.col(key).isNotNull(), F.col(out_col)))
    return buckets.replace(out.drop("__within", "__offset"))


def running_sums(
    df: DataFrame,
    order: str | Sequence[str],
    sums: Mapping[str, Column],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    total_col: str | None = None,
) -> DataFrame:
    """Add, for each ``name: expr`` of ``sums``, the inclusive running sum of ``expr`` in ``order``.

    ``order`` is a column name or a list of them that together are unique
    (ascending). Buckets are cut on the first column, which must be numeric
    and non-null; equal values of it always share a bucket, so the order
    inside a bucket decides ties. Each ``expr`` should be a non-null integer
    (1 to count every row, a 0/1 flag to count matching rows).
    ``total_col``, when given, is added holding the number of rows of ``df``.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    buckets = order_buckets(df, order_cols[0], rows_per_bucket)
    out = running_sums_in(buckets, sums, order_cols[1:]).frame.drop(BUCKET)
    return out.withColumn(total_col, F.lit(buckets.n_rows).cast("long")) if total_col else out


def dense_positions(df: DataFrame, order: str | Sequence[str], pos_col: str = "pos", **bucketing) -> DataFrame:
    """Add ``pos_col``: each row's 0-based place in ``order`` (exactly 0 to n-1).

    Pass ``total_col="n"`` to also get the row count n on every row.
    """
    out = running_sums(df, order, {"__count": F.lit(1)}, **bucketing)
    return out.withColumn(pos_col, F.col("__count") - 1).drop("__count")


def occurrences(
    df: DataFrame,
    key: str,
    order_col: str,
    out_col: str = "occurrence",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out_col``: 1 + the number of earlier rows (in ``order_col`` order) with the same ``key``.

    Rows with a null ``key`` get null. ``order_col`` must be unique.
    """
    buckets = order_buckets(df, order_col, rows_per_bucket)
    return occurrences_in(buckets, key, out_col).frame.drop(BUCKET)
