"""Dimension lookups: the latest version of a keyed row, and attaching labels.

A dimension file may list a key more than once, later lines correcting
earlier ones. ``latest_by_key`` keeps, per key, the line with the largest
position. ``attach_labels`` left-joins a label table and either fails the
job or yields null when a key has no label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FOUND = "__label_found"


def latest_by_key(df: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: ``values`` from its row with the largest ``order``.

    ``order`` must be unique per key. The winner is a ``max`` over a struct led
    by ``order``, an aggregate that combines map-side, so a key repeated many
    times costs one partial row per input partition.
    """
    latest = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("__latest")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest)
        .select(key, *[F.col(f"__latest.{c}").alias(c) for c in (order, *values)])
    )


def attach_labels(
    df: DataFrame,
    labels: DataFrame,
    key: str,
    label_cols: Sequence[str],
    on_missing: str = "error",
    broadcast_labels: bool = False,
) -> DataFrame:
    """Left-join ``labels`` (one row per ``key``) onto ``df``.

    ``on_missing="error"`` fails the job when a row of ``df`` finds no label
    row; ``"null"`` leaves its label columns null. A label row that exists
    with null labels is not missing. Set ``broadcast_labels`` only when the
    label table's size is bounded, e.g. after restricting it to a top-k.
    """
    if on_missing not in ("error", "null"):
        raise ValueError(f"on_missing must be 'error' or 'null', not {on_missing!r}")
    marked = labels.select(key, *label_cols).withColumn(_FOUND, F.lit(True))
    if broadcast_labels:
        marked = F.broadcast(marked)
    joined = df.join(marked, on=key, how="left")
    if on_missing == "error":
        missing = F.raise_error(F.format_string("no label row for %s = %s", F.lit(key), F.col(key).cast("string")))
        # A filter also runs when no label column is read.
        joined = joined.where(F.when(F.col(_FOUND).isNull(), missing.cast("boolean")).otherwise(F.lit(True)))
    return joined.drop(_FOUND)
