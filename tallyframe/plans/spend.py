"""Spend per customer: totals under three money representations and report lines.

* ``spend_ascending``: double amounts, total rounded half to even to cents,
  sorted on the unrounded total;
* ``spend_descending``: amounts first narrowed to 32-bit floats, total rounded
  half up, sorted on the rounded total;
* ``spend_decimal``: amounts as exact 3-place decimals, summed exactly; the
  representation to use for money.

Totals are a partial aggregate per input partition plus one shuffle on the
customer, so the customer holding 1 % of all rows costs one partial row per
partition. ``spend_report_lines`` numbers customers 1, 2, ... in total order
with the bucketed position helper, so no single task sorts all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.formatting import plain_double
from tallyframe.functions.numbers import half_even_cents, half_up_2
from tallyframe.operators.position import dense_positions
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table

ONE_CUSTOMER = 44
MONEY = "decimal(19,3)"
MONEY_TOTAL = "decimal(22,3)"


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def sum_by_customer(purchases: DataFrame, amount=None) -> DataFrame:
    """Per non-null customer: ``s``, the sum of non-null amounts (null when all are null)."""
    value = F.col("amount") if amount is None else amount
    return purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum(value).alias("s"))


def ascending_totals(purchases: DataFrame) -> DataFrame:
    """Customer, unrounded double sum ``s`` and ``total`` rounded half to even to cents."""
    return sum_by_customer(purchases).select("customer_id", "s", half_even_cents(F.col("s")).alias("total"))


def spend_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per customer from doubles, rounded half to even, smallest unrounded total first."""
    totals = ascending_totals(_purchases(spark, tables_dir))
    return totals.orderBy(F.col("s").asc_nulls_first(), "customer_id").select("customer_id", "total")


def spend_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per customer from 32-bit floats, rounded half up, largest rounded total first."""
    sums = sum_by_customer(_purchases(spark, tables_dir), F.col("amount").cast("float").cast("double"))
    return sums.select("customer_id", half_up_2(F.col("s")).alias("total")).orderBy(
        F.col("total").desc_nulls_last(), "customer_id"
    )


def spend_one_customer(spark: SparkSession, tables_dir: str, customer_id: int = ONE_CUSTOMER) -> DataFrame:
    """Unrounded total of one customer; no row when the customer has no purchases."""
    mine = _purchases(spark, tables_dir).where(F.col("customer_id") == customer_id)
    return sum_by_customer(mine).select("customer_id", F.col("s").alias("total"))


def decimal_totals(purchases: DataFrame) -> DataFrame:
    """Exact total per customer in 3-place decimal arithmetic, largest first."""
    sums = sum_by_customer(purchases, F.col("amount").cast(MONEY))
    return sums.select("customer_id", F.col("s").cast(MONEY_TOTAL).alias("total")).orderBy(
        F.col("total").desc_nulls_last(), "customer_id"
    )


def spend_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total per customer in 3-place decimal arithmetic, largest first."""
    return decimal_totals(_purchases(spark, tables_dir))


def spend_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Customer <id> spent <total>' per customer with a total, smallest unrounded total first."""
    # Written once: a total summed again could differ in its last bit and change its place.
    path = fresh_dir(spark, "spend_totals")
    ascending_totals(_purchases(spark, tables_dir)).where(F.col("total").isNotNull()).write.parquet(path)
    totals = spark.read.parquet(path)
    numbered = dense_positions(totals, ["s", "customer_id"], pos_col="pos")
    return numbered.select(
        (F.col("pos") + 1).alias("rank"),
        F.concat(
            F.lit("Customer "), F.col("customer_id").cast("string"), F.lit(" spent "), plain_double(F.col("total"))
        ).alias("line"),
    ).orderBy("rank")


SPEND_ASCENDING_SQL = """
SELECT customer_id, round_even(sum(amount) * 100, 0) / 100 AS total
FROM purchases WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY sum(amount) NULLS FIRST, customer_id
"""

SPEND_DESCENDING_SQL = """
WITH s AS (
  SELECT customer_id, sum(CAST(CAST(amount AS FLOAT) AS DOUBLE)) AS s
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(round(CAST(CAST(s AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total
FROM s ORDER BY total DESC NULLS LAST, customer_id
"""

SPEND_ONE_CUSTOMER_SQL = """
SELECT customer_id, sum(amount) AS total FROM purchases WHERE customer_id = 44 GROUP BY customer_id
"""

SPEND_DECIMAL_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18, 3))) AS DECIMAL(22, 3)) AS total
FROM purchases WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY total DESC NULLS LAST, customer_id
"""

SPEND_REPORT_LINES_SQL = """
WITH t AS (
  SELECT customer_id, sum(amount) AS s, round_even(sum(amount) * 100, 0) / 100 AS total
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY s, customer_id) AS rank,
       'Customer ' || customer_id || ' spent ' || CAST(total AS VARCHAR) AS line
FROM t WHERE total IS NOT NULL ORDER BY rank
"""
