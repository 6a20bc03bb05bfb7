"""Run every family's reports over one data set and write each to its own folder.

``run_reports`` is the batch entry point a scheduler calls once per data
set: it writes ``<out_dir>/<report>/`` as Parquet for every report below and
returns a manifest (report, family, path, n_rows) read back from the written
files. Each report is its own Spark job over the raw tables; the jobs share
nothing but the input files, so a failure names the report that failed.

Reports are submitted from a few driver threads at once. Spark runs jobs
from different threads concurrently, so the small final stages of one report
(top-k, a few hundred groups) overlap with the scans of the next instead of
leaving most executor slots idle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.plans import evaluation, graph, people, ratings, splits, spend, text, weather
from tallyframe.session import fresh_dir

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, tuple[str, Report]] = {
    "line_count": ("text", text.line_count),
    "token_preview": ("text", text.token_preview),
    "word_count_case_sensitive": ("text", text.word_count_case_sensitive),
    "word_count_frequent": ("text", text.word_count_frequent),
    "word_count_sorted": ("text", text.word_count_sorted),
    "top_words": ("text", text.top_words),
    "word_count_by_source": ("text", text.word_count_by_source),
    "rating_histogram": ("ratings", ratings.rating_histogram),
    "top_raters_report": ("ratings", ratings.top_raters_report),
    "top_films_named_lenient": ("ratings", ratings.top_films_named_lenient),
    "film_mean_rating": ("ratings", ratings.film_mean_rating),
    "top_films_by_mean": ("ratings", ratings.top_films_by_mean),
    "genre_rating_counts": ("ratings", ratings.genre_rating_counts),
    "user_activity_histogram": ("ratings", ratings.user_activity_histogram),
    "film_rating_span": ("ratings", ratings.film_rating_span),
    "friends_mean_rounded": ("people", people.friends_mean_rounded),
    "age_histogram": ("people", people.age_histogram),
    "teen_cohort_sql": ("people", people.teen_cohort_sql),
    "spend_ascending": ("spend", spend.spend_ascending),
    "spend_decimal": ("spend", spend.spend_decimal),
    "spend_report_lines": ("spend", spend.spend_report_lines),
    "min_temp_scaled": ("weather", weather.min_temp_scaled),
    "reading_counts": ("weather", weather.reading_counts),
    "station_daily_range": ("weather", weather.station_daily_range),
    "node_degrees": ("graph", graph.node_degrees),
    "least_connected": ("graph", graph.least_connected),
    "kfold_fold_sizes": ("splits", splits.kfold_fold_sizes),
    "fold_item_mean_rmse": ("evaluation", evaluation.fold_item_mean_rmse),
    "holdout_user_mean_rmse": ("evaluation", evaluation.holdout_user_mean_rmse),
}

MANIFEST = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def write_report(spark: SparkSession, tables_dir: str, out_dir: str, name: str) -> tuple[str, str, str, int]:
    """Write one report to ``out_dir/<name>`` and return its manifest row."""
    family, report = REPORTS[name]
    path = f"{out_dir.rstrip('/')}/{name}"
    report(spark, tables_dir).write.parquet(path)
    n_rows = spark.read.parquet(path).count()
    log.info("report %s: %d rows at %s", name, n_rows, path)
    return name, family, path, n_rows


def run_reports(
    spark: SparkSession, tables_dir: str, out_dir: str, names: list[str] | None = None, parallelism: int = 4
) -> DataFrame:
    """Write each report over ``tables_dir`` to ``out_dir/<report>`` and return the manifest.

    Up to ``parallelism`` reports run at once; the first failure is raised
    after the running reports finish.
    """
    wanted = names or list(REPORTS)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        manifest = list(pool.map(lambda n: write_report(spark, tables_dir, out_dir, n), wanted))
    return spark.createDataFrame(manifest, MANIFEST)


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every family's reports over one data set, each written to its own folder; returns the manifest."""
    return run_reports(spark, tables_dir, fresh_dir(spark, "reports"))
