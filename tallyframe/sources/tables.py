"""Declared schemas of the raw tables and a reader that applies them.

Every job reads its input with a declared schema instead of trusting whatever
a file says about itself: a column stored with another type fails fast at
the scan, and no job pays for schema inference. Reading a table is lazy;
Catalyst prunes the columns a job does not use and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("rating_pos", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]
)

FILM_TITLES = T.StructType(
    [
        T.StructField("title_pos", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("released", T.StringType()),
        T.StructField("genre_flags", T.ArrayType(T.IntegerType())),
    ]
)

GENRE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("friends", T.IntegerType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.FloatType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

BOOK_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

ADJACENCY = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

NODE_NAMES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "film_titles": FILM_TITLES,
    "genre_lines": GENRE_LINES,
    "people": PEOPLE,
    "purchases": PURCHASES,
    "readings": READINGS,
    "book_lines": BOOK_LINES,
    "adjacency": ADJACENCY,
    "node_names": NODE_NAMES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one raw table inside a data set folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data set folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
