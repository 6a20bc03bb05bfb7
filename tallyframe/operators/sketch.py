"""Approximate aggregates backed by mergeable sketches.

Both sketches combine map-side: each task folds its rows into a sketch of
bounded size, and only sketches cross the shuffle. Neither needs the exact
set of distinct values anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent-items sketch size. The sketch keeps a map of 16,384 counters, and
# each estimate is within 3.5 / 16,384 (about 0.02 %) of the rows counted.
ITEMS_TRACKED = 10_000

# Groups of scan partitions whose sketches are merged side by side.
MERGE_GROUPS = 64

# HLL sketch size as log2 of the number of registers: 16,384 registers give a
# relative standard error near 0.6 %; small counts stay exact.
HLL_LG_K = 14


def approx_most_frequent(
    df: DataFrame, col: str, k: int, out_col: str = "est_count", items_tracked: int = ITEMS_TRACKED
) -> DataFrame:
    """Approximate ``k`` most frequent non-null values of ``col``, with estimated counts, largest first.

    Sketches are merged in two levels: the scan's partitions form
    ``MERGE_GROUPS`` groups that merge side by side, so the last task merges
    that many sketches however large the table is.
    """
    group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group")
    values = df.where(F.col(col).isNotNull()).select(col, group)
    sketches = values.groupBy("merge_group").agg(
        F.call_function("approx_top_k_accumulate", F.col(col), F.lit(items_tracked)).alias("sketch")
    )
    # Grouped by a constant, since combining fails without any sketch.
    merged = sketches.groupBy(F.lit(0).alias("all_groups")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(items_tracked)).alias("sketch")
    )
    top = merged.select(F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k)).alias("top"))
    return (
        top.select(F.explode("top").alias("e"))
        .select(F.col("e.item").alias(col), F.col("e.count").cast("long").alias(out_col))
        .orderBy(F.col(out_col).desc(), F.col(col).asc())
    )


def approx_distinct_by(df: DataFrame, key: str, col: str, out_col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate number of distinct non-null ``col`` per non-null ``key``."""
    return (
        df.where(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias(out_col))
    )
