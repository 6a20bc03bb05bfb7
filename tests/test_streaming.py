"""Streaming reports: final results equal the batch answers, across stops and restarts."""

from __future__ import annotations

import shutil
import time

import pytest

from tallyframe.plans import ratings, text, weather
from tallyframe.sources.tables import SCHEMAS, read_table
from tallyframe.streaming import jobs as J
from tallyframe.streaming import sessions
from tallyframe.streaming.running import read_file_stream, read_update_log, start_update_log

from conftest import assert_rows_match, data_dir, duck_rows

QUERIES = {
    "stream_word_count": (J.stream_word_count, text.WORD_COUNT_CASE_SENSITIVE_SQL),
    "stream_rating_histogram": (J.stream_rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    "stream_film_counts": (J.stream_film_counts, J.STREAM_FILM_COUNTS_SQL),
    "stream_daily_film_counts": (J.stream_daily_film_counts, J.STREAM_DAILY_FILM_COUNTS_SQL),
    "stream_spend_totals": (J.stream_spend_totals, J.STREAM_SPEND_TOTALS_SQL),
    "stream_min_temp": (J.stream_min_temp, weather.MIN_TEMP_RAW_SQL),
    "stream_rating_sessions": (sessions.stream_rating_sessions, sessions.STREAM_RATING_SESSIONS_SQL),
    "ratings_restart_ingest": (J.ratings_restart_ingest, J.RATINGS_RESTART_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_stream_final_result_equals_batch(spark, name):
    job, sql = QUERIES[name]
    folder = data_dir("odd")
    assert_rows_match(job(spark, folder).collect(), duck_rows(folder, sql))


def _landing_files(spark, tmp_path, n_files=6):
    """Split the ratings table into files, in file order, to arrive one by one."""
    staged = tmp_path / "staged"
    read_table(spark, data_dir("sf0.01"), "ratings").repartitionByRange(n_files, "rating_pos").write.parquet(str(staged))
    return sorted(staged.glob("part-*.parquet"))


def test_running_counts_survive_stop_and_restart(spark, tmp_path):
    files = _landing_files(spark, tmp_path)
    landing = tmp_path / "landing"
    landing.mkdir()
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def start(available_now):
        source = read_file_stream(spark, str(landing), SCHEMAS["ratings"], max_files_per_trigger=1)
        return start_update_log(J.film_count_aggregate(source), table, checkpoint, available_now=available_now)

    for f in files[:2]:
        shutil.copy(f, landing)
    start(True).awaitTermination()
    # Keep running on a trigger loop while more files arrive, then stop it mid-way.
    for f in files[2:4]:
        shutil.copy(f, landing)
    query = start(False)
    deadline = time.time() + 60
    while (query.lastProgress is None or query.lastProgress["numInputRows"] == 0) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    for f in files[4:]:
        shutil.copy(f, landing)
    start(True).awaitTermination()
    schema = J.film_count_aggregate(read_file_stream(spark, str(landing), SCHEMAS["ratings"])).schema
    got = read_update_log(spark, table, schema, ["item_id"]).collect()
    assert_rows_match(got, duck_rows(data_dir("sf0.01"), J.STREAM_FILM_COUNTS_SQL))


def test_ratings_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    files = _landing_files(spark, tmp_path)
    landing = tmp_path / "landing"
    landing.mkdir()
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    for batch in (files[:3], files[3:5], files[5:]):
        for f in batch:
            shutil.copy(f, landing)
        J.start_ratings_ingest(spark, str(landing), target, checkpoint, max_files_per_trigger=1).awaitTermination()
    # A run with nothing new adds nothing.
    J.start_ratings_ingest(spark, str(landing), target, checkpoint).awaitTermination()
    got = spark.read.schema(SCHEMAS["ratings"]).parquet(target).collect()
    assert_rows_match(got, duck_rows(data_dir("sf0.01"), J.RATINGS_RESTART_INGEST_SQL))


def test_windowed_counts_drop_rows_behind_the_watermark(spark, tmp_path):
    day = 86_400
    schema = SCHEMAS["ratings"]
    landing = tmp_path / "landing"
    # Made-up arrival order: two on-time rows for day 10, then day 20 moves the
    # watermark past day 10, then a late row for day 10 arrives.
    batches = [[(0, 1, 7, 4, 10 * day + 5), (1, 2, 7, 3, 10 * day + 9)], [(2, 1, 7, 5, 20 * day)], [(3, 3, 7, 2, 10 * day + 60)]]
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landing / f"b{i}"))
        for part in (landing / f"b{i}").glob("part-*.parquet"):
            shutil.copy(part, landing / f"batch{i}.parquet")
        source = read_file_stream(spark, str(landing), schema, file_glob="batch*.parquet")
        start_update_log(J.windowed_film_count_aggregate(source), table, checkpoint).awaitTermination()
    out = read_update_log(spark, table, J.windowed_film_count_aggregate(source).schema, ["window_start", "window_end", "item_id"])
    counts = sorted((r.window_start.timestamp() // day, r["count"]) for r in out.collect())
    assert counts == [(10, 2), (20, 1)]


def test_stream_over_empty_input_gives_empty_result(spark, tmp_path):
    landing = tmp_path / "landing"
    spark.createDataFrame([], SCHEMAS["ratings"]).coalesce(1).write.parquet(str(landing))
    source = read_file_stream(spark, str(landing), SCHEMAS["ratings"])
    aggregated = J.film_count_aggregate(source)
    start_update_log(aggregated, str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    out = read_update_log(spark, str(tmp_path / "table"), aggregated.schema, ["item_id"])
    assert out.count() == 0 and out.columns == ["item_id", "count"]


def test_compaction_keeps_results_and_later_batches(spark, tmp_path):
    from tallyframe.streaming.running import compact_update_log

    files = _landing_files(spark, tmp_path)
    landing = tmp_path / "landing"
    landing.mkdir()
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def run():
        source = read_file_stream(spark, str(landing), SCHEMAS["ratings"], max_files_per_trigger=1)
        aggregated = J.film_count_aggregate(source)
        start_update_log(aggregated, table, checkpoint).awaitTermination()
        return aggregated.schema

    for f in files[:3]:
        shutil.copy(f, landing)
    schema = run()
    before = sorted(tuple(r) for r in read_update_log(spark, table, schema, ["item_id"]).collect())
    upto = compact_update_log(spark, table, schema, ["item_id"])
    assert upto is not None and upto >= 2
    assert sorted(tuple(r) for r in read_update_log(spark, table, schema, ["item_id"]).collect()) == before
    for f in files[3:]:
        shutil.copy(f, landing)
    run()
    assert compact_update_log(spark, table, schema, ["item_id"]) > upto
    got = read_update_log(spark, table, schema, ["item_id"]).collect()
    assert_rows_match(got, duck_rows(data_dir("sf0.01"), J.STREAM_FILM_COUNTS_SQL))


def test_late_ratings_join_sessions_across_restarts(spark, tmp_path):
    # Times made up for the test: every batch is one file, and later ones fill pauses of earlier ones.
    batches = [
        [(1, 0), (1, 3_000), (1, 10_000), (2, 50), (None, 5), (3, None)],
        [(1, 1_500), (2, 50), (2, 1_851)],
        [(1, -1_800), (1, 11_801), (2, 1_850), (4, 7)],
        [(1, 4_800), (1, 6_600), (1, 8_400)],
    ]
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    for rows in batches:
        made = spark.createDataFrame([(0, user, 1, 3, ts) for user, ts in rows], SCHEMAS["ratings"])
        made.coalesce(1).write.mode("append").parquet(landing)
        source = read_file_stream(spark, landing, SCHEMAS["ratings"])
        sessions.start_rating_sessions(source, table, checkpoint).awaitTermination()
    wanted = {(1, -1_800, 10_000, 8), (1, 11_801, 11_801, 1), (2, 50, 1_851, 4), (4, 7, 7, 1)}
    assert {tuple(row) for row in sessions.read_sessions(spark, table).collect()} == wanted
    before_last = {tuple(row) for row in sessions.read_sessions(spark, table, before=3).where("user_id = 1").collect()}
    assert before_last == {(1, -1_800, 3_000, 4), (1, 10_000, 10_000, 1), (1, 11_801, 11_801, 1)}
