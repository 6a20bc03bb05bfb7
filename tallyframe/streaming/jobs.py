"""Streaming versions of the running reports, and a restartable ratings ingest.

Each ``*_aggregate`` function turns a streaming frame of raw rows into the
streaming aggregation; the jobs of ``(spark, tables_dir)`` read a table's
file as a stream, run it to completion into a fresh update-log table and
return the final result, which equals the batch report.

Per-key state lives in Spark's checkpointed state store, partitioned by key;
the hot keys of the data (film 50, customer 44, the hot stations and words)
are single state rows, updated once per micro-batch after a map-side partial
aggregate, so they cost no more than any other key. The number of state
partitions is fixed when a checkpoint is first used; these jobs set it to the
cluster's core count for their own stream, leaving the caller's settings alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.tokens import whitespace_tokens
from tallyframe.plans.graph import as_long
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import SCHEMAS
from tallyframe.streaming.running import read_file_stream, run_to_completion

SECONDS_PER_DAY = 86_400
WINDOW = "1 day"
WATERMARK_DELAY = "1 day"
FILES_PER_BATCH = 1_000  # files that one micro-batch reads; the others wait for the next


# --- aggregations over streaming frames --------------------------------------


def word_count_aggregate(lines: DataFrame) -> DataFrame:
    """Running count per exact whitespace token."""
    return lines.select(F.explode(whitespace_tokens(F.col("value"))).alias("word")).groupBy("word").count()


def rating_histogram_aggregate(ratings: DataFrame) -> DataFrame:
    """Running count per score as written (a string; null scores form one row)."""
    return ratings.select(F.col("rating").cast("string").alias("rating")).groupBy("rating").count()


def film_count_aggregate(ratings: DataFrame) -> DataFrame:
    """Running count of rating lines per non-null film."""
    return ratings.where(F.col("item_id").isNotNull()).groupBy("item_id").count()


def utc_day(seconds) -> F.Column:
    """The UTC calendar day of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def daily_film_count_aggregate(ratings: DataFrame) -> DataFrame:
    """Running count per (UTC day of ``ts``, film); late rows are always counted."""
    dated = ratings.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
    return dated.groupBy(utc_day(F.col("ts")).alias("day"), "item_id").count()


def windowed_film_count_aggregate(ratings: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per-film counts in one-day event-time windows; rows older than the watermark are dropped.

    The watermark trails the largest event time seen by ``delay``; Spark
    drops rows for windows already behind it and purges their state, so the
    state stays bounded however long the stream runs.
    """
    timed = ratings.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds("ts")
    )
    counted = timed.withWatermark("event_time", delay).groupBy(F.window("event_time", WINDOW), "item_id").count()
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "item_id", "count"
    )


def spend_totals_aggregate(purchases: DataFrame) -> DataFrame:
    """Running total of non-null amounts and row count per non-null customer."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n_rows"))
    )


def min_temp_aggregate(readings: DataFrame) -> DataFrame:
    """Running lowest exact-TMIN reading per station."""
    return readings.where(F.col("kind") == "TMIN").groupBy("station").agg(F.min("value").alias("min_value"))


def node_degree_aggregate(adjacency: DataFrame) -> DataFrame:
    """Running degree per node over adjacency lines (same parsing as the batch report)."""
    trimmed = F.trim(F.col("value"))
    fields = F.split(trimmed, " ")
    lines = adjacency.where(trimmed != "").select(as_long(fields[0]).alias("id"), (F.size(fields) - 1).alias("d"))
    return lines.where(F.col("id").isNotNull()).groupBy("id").agg(F.sum("d").cast("long").alias("degree"))


# --- jobs over a data set folder ----------------------------------------------


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: one per core the cluster offers."""
    return max(1, spark.sparkContext.defaultParallelism)


def _run(spark: SparkSession, tables_dir: str, table: str, aggregate, keys: list[str], label: str) -> DataFrame:
    source = read_file_stream(
        spark,
        tables_dir,
        SCHEMAS[table],
        file_glob=f"{table}.parquet",
        max_files_per_trigger=FILES_PER_BATCH,
        state_partitions=default_state_partitions(spark),
    )
    work = fresh_dir(spark, label)
    return run_to_completion(spark, aggregate(source), f"{work}/table", f"{work}/checkpoint", keys)


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running whitespace-token counts over book lines read as a stream."""
    return _run(spark, tables_dir, "book_lines", word_count_aggregate, ["word"], "stream_word_count")


def stream_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of rating lines per score over ratings read as a stream."""
    return _run(spark, tables_dir, "ratings", rating_histogram_aggregate, ["rating"], "stream_rating_histogram")


def stream_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running number of rating lines per film over ratings read as a stream."""
    return _run(spark, tables_dir, "ratings", film_count_aggregate, ["item_id"], "stream_film_counts")


def stream_daily_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per film and UTC day over ratings read as a stream, late rows included."""
    return _run(spark, tables_dir, "ratings", daily_film_count_aggregate, ["day", "item_id"], "stream_daily_film_counts")


def stream_windowed_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-film counts in one-day event-time windows with a one-day watermark."""
    return _run(
        spark,
        tables_dir,
        "ratings",
        windowed_film_count_aggregate,
        ["window_start", "window_end", "item_id"],
        "stream_windowed_film_counts",
    )


def stream_spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running spend totals and row counts per customer over purchases read as a stream."""
    return _run(spark, tables_dir, "purchases", spend_totals_aggregate, ["customer_id"], "stream_spend_totals")


def stream_min_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running lowest exact-TMIN reading per station over readings read as a stream."""
    return _run(spark, tables_dir, "readings", min_temp_aggregate, ["station"], "stream_min_temp")


def stream_node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running node degrees over adjacency lines read as a stream."""
    return _run(spark, tables_dir, "adjacency", node_degree_aggregate, ["id"], "stream_node_degrees")


# --- restartable ingest -------------------------------------------------------


def start_ratings_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append new rating files from ``landing`` to the Parquet table ``target``, exactly once.

    The file sink records every committed batch in ``target/_spark_metadata``
    and the source records consumed files in the checkpoint, so stopping and
    restarting from ``checkpoint`` neither loses nor duplicates a row.
    """
    source = read_file_stream(spark, landing, SCHEMAS["ratings"], file_glob, max_files_per_trigger)
    writer = source.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start()


def ratings_restart_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the ratings file as a stream into a target table and return the table."""
    work = fresh_dir(spark, "ratings_restart_ingest")
    query = start_ratings_ingest(spark, tables_dir, f"{work}/table", f"{work}/checkpoint", file_glob="ratings.parquet")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(SCHEMAS["ratings"]).parquet(f"{work}/table")


# Result SQL (DuckDB): the final result of each stream equals these batch answers.
STREAM_FILM_COUNTS_SQL = "SELECT item_id, count(*) AS count FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id"

STREAM_DAILY_FILM_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, item_id, count(*) AS count
FROM ratings WHERE ts IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2
"""

STREAM_SPEND_TOTALS_SQL = """
SELECT customer_id, sum(amount) AS total, count(*) AS n_rows
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RATINGS_RESTART_INGEST_SQL = "SELECT rating_pos, user_id, item_id, rating, ts FROM ratings"
