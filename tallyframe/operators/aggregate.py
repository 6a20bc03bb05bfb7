"""Grouped counting, ranking and scalar filters.

These are thin, declarative compositions: each returns a DataFrame whose plan
Catalyst still optimizes as a whole. Grouped aggregates always run as a
partial (map-side) aggregate, a shuffle on the key, and a final aggregate, so
a hot key costs one partial row per input partition, not one row per input
row. ``top_k`` keeps ``orderBy`` and ``limit`` adjacent so the physical plan is
a ``TakeOrderedAndProject``: each task keeps only its own best ``k`` rows and
no full sort happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequencies(df: DataFrame, key: str | Column, count_col: str = "count") -> DataFrame:
    """Rows per value of ``key``; null forms its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order``; give a total order for a stable result."""
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a small, bounded result 1, 2, ... under ``order``.

    The window has no partition key, so use this only on results whose size is
    bounded by construction (a top-k), never on data-sized tables.
    """
    from pyspark.sql import Window

    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rows_at_min(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the minimum of ``col`` over the whole frame.

    The minimum is a scalar subquery in the same plan, not a value fetched to
    the driver and pasted back in.
    """
    minimum = df.agg(F.min(col)).scalar()
    return df.where(F.col(col) == minimum)


def match_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: all rows, and rows where ``predicate`` holds, in a single pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("n_matching"),
    )
