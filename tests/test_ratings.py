"""Rating reports against DuckDB SQL stating their results, plus small hand-built cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import ratings as R
from tallyframe.sources.tables import RATINGS, read_table

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows

ORDERED = {
    "rating_histogram": (R.rating_histogram, R.RATING_HISTOGRAM_SQL),
    "rating_histogram_ranked": (R.rating_histogram_ranked, R.RATING_HISTOGRAM_RANKED_SQL),
    "top_raters": (R.top_raters, R.TOP_RATERS_SQL),
    "top_raters_report": (R.top_raters_report, R.TOP_RATERS_REPORT_SQL),
    "top_films": (R.top_films, R.TOP_FILMS_SQL),
    "top_films_named": (R.top_films_named, R.TOP_FILMS_NAMED_SQL),
    "top_films_named_lenient": (R.top_films_named_lenient, R.TOP_FILMS_NAMED_SQL),
    "top_films_by_mean": (R.top_films_by_mean, R.TOP_FILMS_BY_MEAN_SQL),
    "genre_rating_counts": (R.genre_rating_counts, R.GENRE_RATING_COUNTS_SQL),
    "user_activity_histogram": (R.user_activity_histogram, R.USER_ACTIVITY_HISTOGRAM_SQL),
}
UNORDERED = {
    "film_titles_latest": (R.film_titles_latest, R.FILM_TITLES_LATEST_SQL),
    "film_mean_rating": (R.film_mean_rating, R.FILM_MEAN_RATING_SQL),
    "repeated_rating_lines": (R.repeated_rating_lines, R.REPEATED_RATING_LINES_SQL),
    "film_rating_span": (R.film_rating_span, R.FILM_RATING_SPAN_SQL),
}


@pytest.mark.parametrize("data_set", ORACLE_SETS)
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_reports_match_sql(spark, name, data_set):
    job, sql = ORDERED[name]
    folder = data_dir(data_set)
    assert_rows_match(job(spark, folder).collect(), duck_rows(folder, sql), ordered=True)


@pytest.mark.parametrize("data_set", ORACLE_SETS)
@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_unordered_reports_match_sql(spark, name, data_set):
    job, sql = UNORDERED[name]
    folder = data_dir(data_set)
    assert_rows_match(job(spark, folder).collect(), duck_rows(folder, sql))


def _small_ratings(spark):
    # Ratings made up for the test (pos, user, item, score): ties on purpose.
    rows = [
        (0, 1, 10, 5), (1, 2, 10, 3), (2, 1, 20, 4), (3, 1, 30, 4), (4, 2, 20, 1),
        (5, 3, 10, 5), (6, 2, 30, 3), (7, 1, 40, 2), (8, 3, 20, 4), (9, 2, 50, 4),
        (10, None, 60, None), (11, 4, None, 9),
    ]
    return spark.createDataFrame([(p, u, i, s, 1000 + p) for p, u, i, s in rows], RATINGS)


def test_histogram_keeps_out_of_range_and_null_scores(spark):
    out = {r["rating"]: r["count"] for r in R.score_histogram(_small_ratings(spark)).collect()}
    assert out == {"1": 1, "2": 1, "3": 2, "4": 4, "5": 2, "9": 1, None: 1}


def test_most_active_breaks_ties_by_smaller_key(spark):
    top = R.most_active(_small_ratings(spark), "item_id", 1).collect()
    assert [(r.item_id, r["count"]) for r in top] == [(10, 3)]
    users = R.most_active(_small_ratings(spark), "user_id", 20).collect()
    assert [(r.user_id, r["count"]) for r in users] == [(1, 4), (2, 4), (3, 2), (4, 1)]


def test_missing_title_fails_only_in_strict_mode(spark, tmp_path):
    titles = spark.createDataFrame(
        [(0, 10, "Old", None, [0]), (1, 20, '"Q" z', None, [0]), (2, 10, "Café", None, [1])],
        "title_pos long, item_id long, title string, released string, genre_flags array<int>",
    )
    top2 = R.most_active(_small_ratings(spark), "item_id", 2)
    named = R.with_titles(top2, titles, on_missing="error").orderBy(F.col("count").desc(), "item_id")
    assert [(r.item_id, r["count"], r.title) for r in named.collect()] == [(10, 3, "Café"), (20, 3, '"Q" z')]
    top3 = R.most_active(_small_ratings(spark), "item_id", 3)
    with pytest.raises(Exception, match="no label row"):
        R.with_titles(top3, titles, on_missing="error").collect()
    lenient = R.with_titles(top3, titles, on_missing="null").collect()
    assert sorted((r.item_id, r.title) for r in lenient) == [(10, "Café"), (20, '"Q" z'), (30, None)]


def test_approx_top_films_within_bound(spark):
    folder = data_dir("sf0.01")
    exact = Counter(
        r.item_id for r in read_table(spark, folder, "ratings").where("item_id is not null").select("item_id").collect()
    )
    n = sum(exact.values())
    got = R.approx_top_films(spark, folder).collect()
    assert len(got) == 10 and len({r.item_id for r in got}) == 10
    assert all(abs(r.est_count - exact[r.item_id]) <= 0.001 * n for r in got)
    c10 = sorted(exact.values(), reverse=True)[9]
    must = {i for i, c in exact.items() if c >= c10 + 0.002 * n}
    assert must <= {r.item_id for r in got}
    ests = [r.est_count for r in got]
    assert ests == sorted(ests, reverse=True)


@pytest.mark.parametrize("data_set", ORACLE_SETS)
def test_approx_distinct_raters_within_bound(spark, data_set):
    folder = data_dir(data_set)
    exact = dict(
        duck_rows(
            folder,
            "SELECT item_id, count(DISTINCT user_id) FROM ratings "
            "WHERE item_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1",
        )
    )
    got = {r.item_id: r.est_raters for r in R.approx_distinct_raters(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[f] - u) <= max(2, 0.05 * u) for f, u in exact.items())


def test_activity_bins_are_exact_at_powers_of_two(spark):
    # Users made up for the test with 1, 2, 3, 4, 7 and 8 rating lines.
    sizes = {1: 1, 2: 2, 3: 3, 4: 4, 5: 7, 6: 8}
    users = [u for u, n in sizes.items() for _ in range(n)]
    df = spark.createDataFrame([(pos, u, 1, 3, 0) for pos, u in enumerate(users)], RATINGS)
    got = [tuple(r) for r in R.activity_histogram(df).collect()]
    assert got == [(1, 2, 1, 1), (2, 4, 2, 5), (4, 8, 2, 11), (8, 16, 1, 8)]
