"""Merging arriving batches into stored keyed tables.

* film titles: a batch of title lines upserts films by ``item_id``; the line
  with the highest ``title_pos`` wins, so batches may come in any order and
  re-merging one changes nothing;
* customer totals: a batch of purchases is first reduced to per-customer
  partial sums and row counts (a map-side combined aggregate), which are then
  added to the stored totals; the commit log makes re-applying a batch a
  no-op.

Both rewrite, per batch, only the key buckets the batch touches
(``SnapshotTable``); the per-key combine is one grouped aggregate over those
buckets' current rows plus the batch rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.merge import DEFAULT_BUCKETS, SnapshotTable, add_totals, keep_latest
from tallyframe.sources.tables import FILM_TITLES

TITLES_SCHEMA = T.StructType([FILM_TITLES["item_id"], *[f for f in FILM_TITLES.fields if f.name != "item_id"]])

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def titles_table(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> SnapshotTable:
    """The stored film titles table at ``path`` (item_id, title_pos, title, released, genre_flags)."""
    return SnapshotTable(spark, path, TITLES_SCHEMA, key="item_id", buckets=buckets)


def merge_title_batch(table: SnapshotTable, batch: DataFrame, batch_id: str) -> DataFrame:
    """Upsert a batch of title lines by film, the highest ``title_pos`` winning; null films skipped."""
    lines = batch.where(F.col("item_id").isNotNull()).select(*[f.name for f in TITLES_SCHEMA.fields])
    return table.merge(lines, batch_id, keep_latest("item_id", "title_pos"))


def totals_table(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> SnapshotTable:
    """The stored per-customer totals table at ``path`` (customer_id, total, n_rows)."""
    return SnapshotTable(spark, path, TOTALS_SCHEMA, key="customer_id", buckets=buckets)


def batch_totals(purchases: DataFrame) -> DataFrame:
    """Per non-null customer of a batch: the sum of non-null amounts (null if none) and the row count."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n_rows"))
    )


def merge_purchase_batch(table: SnapshotTable, purchases: DataFrame, batch_id: str) -> DataFrame:
    """Add a batch of purchases to the stored per-customer totals, once per ``batch_id``."""
    return table.merge(batch_totals(purchases), batch_id, add_totals("customer_id", ["total", "n_rows"]))


UPSERT_FILM_TITLES_SQL = """
SELECT item_id, max(title_pos) AS title_pos, arg_max(title, title_pos) AS title,
       arg_max(released, title_pos) AS released, arg_max(genre_flags, title_pos) AS genre_flags
FROM film_titles WHERE item_id IS NOT NULL GROUP BY item_id
"""

SPEND_TOTALS_UPSERT_SQL = """
SELECT customer_id, sum(amount) AS total, count(*) AS n_rows
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
