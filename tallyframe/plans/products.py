"""Which products carry the sales: revenue ranks and classes by cumulative share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.position import running_sums
from tallyframe.plans.spend import MONEY, MONEY_TOTAL
from tallyframe.session import stored
from tallyframe.sources.files import read_delimited
from tallyframe.sources.tables import PURCHASES

CLASS_LIMITS = {"A": 80, "B": 95}  # per cent of all revenue that the products ranked before must stay below


def revenue_classes(purchases: DataFrame) -> DataFrame:
    """Revenue, rank, cumulative share and class A, B or C of every product.

    Amounts are summed as exact thousandths. Ranks and cumulative sums come from
    range buckets of the revenue, so no task sorts all products. Share and class
    are null unless all revenue together is above zero.
    """
    revenue = F.coalesce(F.sum(F.col("amount").cast(MONEY)), F.lit(0)).cast(MONEY_TOTAL)
    products = purchases.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        revenue.alias("revenue"), F.count(F.lit(1)).alias("n_lines")
    )
    products = stored(products.withColumn("descending", (F.col("revenue") * -1000).cast("long")), "product_revenue")
    summed = running_sums(products, ["descending", "item_id"], {"rank": F.lit(1), "sum": -F.col("descending")})
    total = products.agg(-F.sum("descending")).scalar()
    before = (F.col("sum") + F.col("descending")).cast("decimal(38,0)") * 100
    grade = F.lit("C")
    for name, limit in reversed(CLASS_LIMITS.items()):
        grade = F.when(before < F.col("total").cast("decimal(20,0)") * limit, name).otherwise(grade)
    earns = F.col("total") > 0
    return summed.withColumn("total", total).select(
        "item_id", "revenue", "n_lines", "rank",
        F.when(earns, F.col("sum") / F.col("total")).alias("cum_share"),
        F.when(earns, grade).alias("abc_class"),
    )


def product_revenue_classes(spark: SparkSession, path: str) -> DataFrame:
    """Revenue classes of the products in headerless comma-separated purchase files."""
    return revenue_classes(read_delimited(spark, path, PURCHASES, sep=","))


PRODUCT_REVENUE_CLASSES_SQL = """
WITH p AS (
  SELECT item_id, CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 3))), 0) AS DECIMAL(22, 3)) AS revenue, count(*) AS n_lines
  FROM purchases WHERE item_id IS NOT NULL GROUP BY item_id),
r AS (
  SELECT *, row_number() OVER o AS rank, sum(revenue) OVER o AS cum, sum(revenue) OVER () AS total
  FROM p WINDOW o AS (ORDER BY revenue DESC, item_id ROWS UNBOUNDED PRECEDING))
SELECT item_id, revenue, n_lines, rank, CASE WHEN total > 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
       CASE WHEN total <= 0 THEN NULL WHEN (cum - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cum - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""
