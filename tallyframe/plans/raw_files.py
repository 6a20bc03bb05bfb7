"""Reports straight from raw text files, before any table is loaded.

Each report parses the files with the readers of ``tallyframe.sources`` and
hands the typed rows to the same plan that serves the stored tables, so both
give the same result. Fields that don't parse become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.plans import graph, ratings, spend, weather
from tallyframe.sources.files import read_delimited
from tallyframe.sources.records import parse_records, read_lookup
from tallyframe.sources.tables import PURCHASES, RATINGS, READINGS


def _fields(schema: T.StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema.fields]


def customer_totals(spark: SparkSession, path: str) -> DataFrame:
    """Exact total per customer, largest first, from lines ``customer,item,amount``."""
    return spend.decimal_totals(parse_records(spark.read.text(path), _fields(PURCHASES), strict=False))


def top_films(spark: SparkSession, ratings_path: str, titles_path: str) -> DataFrame:
    """The ten most rated films with their titles.

    Rating lines are tab-separated in the order of the ratings table. The title
    file is Latin-1, ``id|title``; the last line of a film wins.
    """
    top = ratings.most_active(read_delimited(spark, ratings_path, RATINGS), "item_id", ratings.TOP_FILMS)
    titles = read_lookup(spark, titles_path).select(F.col("id").alias("item_id"), F.col("name").alias("title"))
    named = top.join(titles, "item_id", "left")
    return named.select("item_id", "count", "title").orderBy(F.col("count").desc(), "item_id")


def lowest_temperatures(spark: SparkSession, path: str) -> DataFrame:
    """Lowest reading per station in tenths, from comma-separated observations."""
    readings = read_delimited(spark, path, READINGS, sep=",")
    return weather.min_reading(readings, weather.MIN_TEMP_KIND, "equals", None, "min_value")


def most_connected(spark: SparkSession, adjacency_path: str, names_path: str) -> DataFrame:
    """The node of highest degree with its name, from adjacency lines and a space-separated name file."""
    lines = spark.read.text(adjacency_path).select(F.lit(None).cast("long").alias("line_id"), "value")
    return graph.most_connected_node(lines, read_delimited(spark, names_path, "id long, name string", sep=" "))


TOP_FILMS_SQL = f"""
WITH top AS ({ratings.TOP_FILMS_SQL}),
latest AS (
  SELECT item_id, arg_max(coalesce(title, ''), title_pos) AS title
  FROM film_titles WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT top.item_id, top.count, latest.title
FROM top LEFT JOIN latest USING (item_id) ORDER BY count DESC, item_id
"""
