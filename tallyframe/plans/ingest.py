"""Loading raw files into clean tables, with a quarantine for rows that fail checks.

Every loader reads with a declared schema (or, for the people CSV, with a
header and inferred types, then casts to the declared types), tags each row
with the checks it fails, and writes valid and quarantined rows in one pass
(``tallyframe.operators.quarantine``). Valid plus quarantined rows always
equal the input rows; a small table beside the output holds the counts.
Output folders are new for every run: they come from ``fresh_dir`` unless the
caller names one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.quarantine import Ingested, failed_checks, write_with_quarantine
from tallyframe.plans.graph import as_long
from tallyframe.session import fresh_dir
from tallyframe.sources.files import read_inferred
from tallyframe.sources.tables import PEOPLE, read_table
from tallyframe.sources.text import read_text_lines

log = logging.getLogger(__name__)

MISSING_VALUE = -9999.0


def write_counts(spark: SparkSession, path: str, counts: dict[str, int]) -> None:
    """Write a load's counts as a table beside its output: ``outcome``, ``n_rows`` at ``<path>-counts``."""
    log.info("%s: %s", path, counts)
    spark.createDataFrame(list(counts.items()), "outcome string, n_rows long").coalesce(1).write.parquet(f"{path}-counts")


def _report(ingested: Ingested) -> Ingested:
    write_counts(ingested.valid.sparkSession, ingested.path, ingested.counts())
    return ingested


def load_ratings(ratings: DataFrame, path: str) -> Ingested:
    """Keep rating lines with user, film, score 1-5 and time; quarantine the rest with the failed checks."""
    reason = failed_checks(
        [
            (F.col("user_id").isNull(), "user_id is null"),
            (F.col("item_id").isNull(), "item_id is null"),
            (F.col("rating").isNull(), "rating is null"),
            (F.col("ts").isNull(), "ts is null"),
            (~F.col("rating").between(1, 5), "rating outside 1..5"),
        ]
    )
    return write_with_quarantine(ratings, reason, path)


def load_purchases(purchases: DataFrame, path: str) -> Ingested:
    """Keep purchase lines with a customer and an amount; quarantine the rest."""
    reason = failed_checks(
        [(F.col("customer_id").isNull(), "customer_id is null"), (F.col("amount").isNull(), "amount is null")]
    )
    return write_with_quarantine(purchases, reason, path)


def load_readings(readings: DataFrame, path: str) -> Ingested:
    """Keep observations with a day and a real value (not the -9999 marker); quarantine the rest."""
    reason = failed_checks(
        [
            (F.col("day").isNull(), "day is null"),
            (F.col("value").isNull(), "value is null"),
            (F.col("value") == MISSING_VALUE, "value is the missing marker -9999"),
        ]
    )
    return write_with_quarantine(readings, reason, path)


def people_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """People read with a header and inferred types, then cast to the declared types.

    A field that did not parse (or was inferred as text) becomes null. Names
    may hold line breaks.
    """
    raw = read_inferred(spark, csv_path, multi_line=True)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in PEOPLE.fields])


def load_people(people: DataFrame, path: str) -> Ingested:
    """Keep people with an id, an age and a friend count; quarantine the rest."""
    reason = failed_checks(
        [
            (F.col("person_id").isNull(), "person_id is null"),
            (F.col("age").isNull(), "age is null"),
            (F.col("friends").isNull(), "friends is null"),
        ]
    )
    return write_with_quarantine(people, reason, path)


def ingest_people_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> Ingested:
    """Load a people CSV (header, inferred types) into a people table and a quarantine."""
    return _report(load_people(people_from_csv(spark, csv_path), out_dir or fresh_dir(spark, "people")))


def ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings table: valid rows unchanged, invalid rows quarantined with a reason."""
    ingested = load_ratings(read_table(spark, tables_dir, "ratings"), fresh_dir(spark, "ratings"))
    return _report(ingested).valid


def ingest_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchases table: rows with customer and amount, repeats kept."""
    ingested = load_purchases(read_table(spark, tables_dir, "purchases"), fresh_dir(spark, "purchases"))
    return _report(ingested).valid


def ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean weather observations: rows with a day and a real value, all eight columns."""
    ingested = load_readings(read_table(spark, tables_dir, "readings"), fresh_dir(spark, "readings"))
    return _report(ingested).valid


# --- adjacency ----------------------------------------------------------------


def load_adjacency(spark: SparkSession, adjacency: DataFrame, path: str) -> tuple[DataFrame, DataFrame, int]:
    """Parse adjacency lines into an edge table under ``path``.

    Writes ``path/quarantine`` (non-blank lines whose node id is not a 64-bit
    decimal integer, whole, with a reason) and ``path/fields`` (one row per
    neighbour field, ``status=edge`` or ``status=rejected`` for empty and
    non-numeric fields). Returns the edges (line_id, pos, node_id,
    neighbor_id), the quarantined lines and the number of rejected fields.
    """
    lines = _lines_with_text(adjacency)
    bad = lines.where(F.col("id").isNull()).select(
        "line_id", "value", F.lit("node id is not a 64-bit decimal integer").alias("reason")
    )
    bad.write.parquet(f"{path}/quarantine")
    fields = lines.where(F.col("id").isNotNull()).select(
        "line_id", F.col("id").alias("node_id"), F.posexplode("fields").alias("pos", "text")
    ).where(F.col("pos") >= 1)
    fields = fields.select(
        "line_id", "pos", "node_id", as_long(F.col("text")).alias("neighbor_id")
    ).withColumn("status", F.when(F.col("neighbor_id").isNotNull(), "edge").otherwise("rejected"))
    fields.write.partitionBy("status").parquet(f"{path}/fields")
    stored = spark.read.schema(fields.schema).parquet(f"{path}/fields")
    edges = stored.where(F.col("status") == "edge").drop("status")
    rejected = stored.where(F.col("status") == "rejected").count()
    quarantined = spark.read.schema(bad.schema).parquet(f"{path}/quarantine")
    return edges, quarantined, rejected


def _lines_with_text(adjacency: DataFrame) -> DataFrame:
    """Non-blank lines with their text, fields (split on single spaces after trimming spaces) and node id."""
    trimmed = F.trim(F.col("value"))
    fields = F.split(trimmed, " ")
    return adjacency.where(trimmed != "").select(
        "line_id", "value", fields.alias("fields"), as_long(fields[0]).alias("id")
    )


def ingest_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge table of the adjacency lines; bad node ids quarantined, rejected fields counted."""
    path = fresh_dir(spark, "adjacency")
    edges, quarantined, rejected = load_adjacency(spark, read_table(spark, tables_dir, "adjacency"), path)
    counts = {"edges": edges.count(), "quarantined lines": quarantined.count(), "rejected fields": rejected}
    write_counts(spark, path, counts)
    return edges


INGEST_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 1 AND 5
"""

INGEST_PURCHASES_SQL = "SELECT * FROM purchases WHERE customer_id IS NOT NULL AND amount IS NOT NULL"

INGEST_READINGS_SQL = "SELECT * FROM readings WHERE day IS NOT NULL AND value IS NOT NULL AND value <> -9999"

INGEST_ADJACENCY_SQL = """
WITH l AS (
  SELECT line_id, string_split(trim(value, ' '), ' ') AS fields FROM adjacency WHERE trim(value, ' ') <> ''),
i AS (
  SELECT line_id, fields,
         CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS node_id
  FROM l),
f AS (SELECT line_id, node_id, unnest(range(1, len(fields))) AS pos, fields FROM i WHERE node_id IS NOT NULL)
SELECT line_id, CAST(pos AS INTEGER) AS pos, node_id,
       CASE WHEN regexp_full_match(fields[pos + 1], '[+-]?[0-9]+') THEN TRY_CAST(fields[pos + 1] AS BIGINT) END AS neighbor_id
FROM f
WHERE regexp_full_match(fields[pos + 1], '[+-]?[0-9]+') AND TRY_CAST(fields[pos + 1] AS BIGINT) IS NOT NULL
"""


# --- text files ---------------------------------------------------------------


def ingest_text_files(
    spark: SparkSession, path: str, out_dir: str | None = None, source_folders: bool = False
) -> DataFrame:
    """Read every text file under ``path`` line by line into a table of (source, line_no, value).

    The table is written to ``out_dir`` (a new folder when not given) and
    returned as read back from there. ``source_folders``: see ``read_text_lines``.
    """
    target = out_dir or fresh_dir(spark, "book_lines")
    read_text_lines(spark, path, source_folders).write.parquet(target)
    return spark.read.parquet(target)
