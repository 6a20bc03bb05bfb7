"""Rating reports: histograms, most active raters, most rated and best rated films.

Each report has two layers: a function over DataFrames (``score_histogram``,
``most_rated`` ...) that holds the logic, and a job of ``(spark, tables_dir)``
that reads the raw tables and calls it. The ``*_SQL`` constants state each
job's result as DuckDB SQL over views named after the tables; the tests
compare the two.

Plan shapes, as ``explain()`` shows them:

* counts are a partial ``HashAggregate`` per input partition, one shuffle on
  the key and a final aggregate, so film 50 holding a tenth of all lines
  costs one partial row per partition;
* top-k reports are ``TakeOrderedAndProject``: no full sort;
* titles are looked up only for the ten winners: the ten-row top-k is
  broadcast (its size is bounded by k) into a semi join that cuts the title
  file down before the per-film "latest line" aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.aggregate import frequencies, ranked, top_k
from tallyframe.operators.lookup import attach_labels, latest_by_key
from tallyframe.operators.sketch import approx_distinct_by, approx_most_frequent
from tallyframe.sources.tables import read_table

TOP_FILMS = 10
TOP_RATERS = 20
MIN_RATINGS_FOR_MEAN_RANK = 100


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_titles")


# --- histograms ---------------------------------------------------------------


def score_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per score as written (a decimal string; null scores form one group)."""
    return frequencies(ratings.select(F.col("rating").cast("string").alias("rating")), "rating")


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per score, listed by score as strings, the null score last."""
    return score_histogram(_ratings(spark, tables_dir)).orderBy(F.col("rating").asc_nulls_last())


def rating_histogram_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per score, most frequent score first."""
    return score_histogram(_ratings(spark, tables_dir)).orderBy(
        F.col("count").desc(), F.col("rating").asc_nulls_last()
    )


RATING_HISTOGRAM_SQL = """
SELECT CAST(rating AS VARCHAR) AS rating, count(*) AS count
FROM ratings GROUP BY 1 ORDER BY 1 NULLS LAST
"""

RATING_HISTOGRAM_RANKED_SQL = """
SELECT CAST(rating AS VARCHAR) AS rating, count(*) AS count
FROM ratings GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


# --- most active raters -------------------------------------------------------


def most_active(ratings: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with the most rows, ties to the smaller key; null keys are not counted."""
    counts = frequencies(ratings.where(F.col(key).isNotNull()).select(key), key)
    return top_k(counts, k, [F.col("count").desc(), F.col(key).asc()])


def top_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 users with the most rating lines."""
    return most_active(_ratings(spark, tables_dir), "user_id", TOP_RATERS)


def top_raters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-20 users as printable lines 'User = <id> Voted <count> times'."""
    top = most_active(_ratings(spark, tables_dir), "user_id", TOP_RATERS)
    lines = ranked(top, [F.col("count").desc(), F.col("user_id").asc()])
    return lines.select(
        F.col("rank").cast("int").alias("rank"),
        F.format_string("User = %d Voted %d times", F.col("user_id"), F.col("count")).alias("line"),
    ).orderBy("rank")


TOP_RATERS_SQL = """
SELECT user_id, count(*) AS count FROM ratings WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY count DESC, user_id LIMIT 20
"""

TOP_RATERS_REPORT_SQL = """
WITH t AS (
  SELECT user_id, count(*) AS count FROM ratings WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY count DESC, user_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id) AS INTEGER) AS rank,
       'User = ' || user_id || ' Voted ' || count || ' times' AS line
FROM t ORDER BY rank
"""


# --- most rated films ---------------------------------------------------------


def latest_titles(titles: DataFrame) -> DataFrame:
    """One row per non-null film: the title of its line with the highest ``title_pos``."""
    return latest_by_key(titles, "item_id", "title_pos", ["title"])


def with_titles(films: DataFrame, titles: DataFrame, on_missing: str) -> DataFrame:
    """Attach each film's latest title to a small, bounded set of films (a top-k).

    The film set is broadcast into a semi join that restricts the title file
    to those films before de-duplicating it, and the resulting labels (at most
    one per film of the set) are broadcast back.
    """
    wanted = F.broadcast(films.select("item_id"))
    relevant = titles.join(wanted, on="item_id", how="left_semi")
    return attach_labels(
        films, latest_titles(relevant), "item_id", ["title"], on_missing=on_missing, broadcast_labels=True
    )


def top_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films with the most rating lines, whatever the score."""
    return most_active(_ratings(spark, tables_dir), "item_id", TOP_FILMS)


def top_films_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most rated films with their latest titles; a winner without a title line fails the job."""
    top = most_active(_ratings(spark, tables_dir), "item_id", TOP_FILMS)
    named = with_titles(top, _titles(spark, tables_dir), on_missing="error")
    return named.select("item_id", "count", "title").orderBy(F.col("count").desc(), "item_id")


def top_films_named_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most rated films with their latest titles, null where a film has no title line."""
    top = most_active(_ratings(spark, tables_dir), "item_id", TOP_FILMS)
    named = with_titles(top, _titles(spark, tables_dir), on_missing="null")
    return named.select("item_id", "count", "title").orderBy(F.col("count").desc(), "item_id")


def film_titles_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current title per film, the line with the highest position winning."""
    return latest_titles(_titles(spark, tables_dir)).select("item_id", "title", "title_pos")


TOP_FILMS_SQL = """
SELECT item_id, count(*) AS count FROM ratings WHERE item_id IS NOT NULL
GROUP BY item_id ORDER BY count DESC, item_id LIMIT 10
"""

FILM_TITLES_LATEST_SQL = """
SELECT item_id, arg_max(title, title_pos) AS title, max(title_pos) AS title_pos
FROM film_titles WHERE item_id IS NOT NULL GROUP BY item_id
"""

TOP_FILMS_NAMED_SQL = f"""
WITH top AS ({TOP_FILMS_SQL}),
latest AS ({FILM_TITLES_LATEST_SQL})
SELECT top.item_id, top.count, latest.title
FROM top LEFT JOIN latest USING (item_id)
ORDER BY count DESC, item_id
"""


# --- mean scores --------------------------------------------------------------


def valid_scores(ratings: DataFrame) -> DataFrame:
    """Ratings with a film and a score from 1 to 5."""
    return ratings.where(F.col("item_id").isNotNull() & F.col("rating").between(1, 5))


def mean_by_film(ratings: DataFrame) -> DataFrame:
    """Per film with a valid rating: the number of valid ratings and their mean score."""
    return (
        valid_scores(ratings)
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def film_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid ratings and mean score per film."""
    return mean_by_film(_ratings(spark, tables_dir))


def top_films_by_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated films among those with at least 100 valid ratings, with titles."""
    means = mean_by_film(_ratings(spark, tables_dir)).where(F.col("n_ratings") >= MIN_RATINGS_FOR_MEAN_RANK)
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()]
    best = top_k(means, TOP_FILMS, order)
    named = with_titles(best, _titles(spark, tables_dir), on_missing="null")
    return named.select("item_id", "n_ratings", "mean_rating", "title").orderBy(*order)


FILM_MEAN_RATING_SQL = """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ratings WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY item_id
"""

TOP_FILMS_BY_MEAN_SQL = f"""
WITH m AS ({FILM_MEAN_RATING_SQL}),
best AS (SELECT * FROM m WHERE n_ratings >= 100
         ORDER BY mean_rating DESC, n_ratings DESC, item_id LIMIT 10),
latest AS ({FILM_TITLES_LATEST_SQL})
SELECT best.item_id, best.n_ratings, best.mean_rating, latest.title
FROM best LEFT JOIN latest USING (item_id)
ORDER BY mean_rating DESC, n_ratings DESC, item_id
"""


# --- repeated lines -----------------------------------------------------------


def repeated_lines(ratings: DataFrame) -> DataFrame:
    """Groups of two or more lines equal in user, film, score and time (nulls equal)."""
    return (
        ratings.groupBy("user_id", "item_id", "rating", "ts")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("rating_pos").alias("first_pos"))
        .where(F.col("n_lines") >= 2)
        .select("first_pos", "user_id", "item_id", "rating", "ts", "n_lines")
    )


def repeated_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines that repeat an earlier line exactly, with the first position and the number of copies."""
    return repeated_lines(_ratings(spark, tables_dir))


REPEATED_RATING_LINES_SQL = """
SELECT min(rating_pos) AS first_pos, user_id, item_id, rating, ts, count(*) AS n_lines
FROM ratings GROUP BY user_id, item_id, rating, ts HAVING count(*) >= 2
"""


# --- approximate reports ------------------------------------------------------


def approx_top_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten most rated films with count estimates (frequent-items sketch)."""
    return approx_most_frequent(_ratings(spark, tables_dir), "item_id", TOP_FILMS, "est_count")


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct raters per film (HLL sketch per film)."""
    return approx_distinct_by(_ratings(spark, tables_dir), "item_id", "user_id", "est_raters")


# --- genres -------------------------------------------------------------------


def genre_counts(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per genre position of ``genre_flags``: films with a valid rating, valid rating lines, mean score.

    Ratings are reduced to one (count, sum) row per film before the join, so
    the join pairs two tables of film size, never the rating lines; each
    film's genres come from its latest title line.
    """
    per_film = valid_scores(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    flags = latest_by_key(titles, "item_id", "title_pos", ["genre_flags"])
    genres = flags.select("item_id", F.posexplode("genre_flags").alias("genre", "flag")).where(F.col("flag") == 1)
    return (
        per_film.join(genres, "item_id")
        .groupBy(F.col("genre").cast("int").alias("genre"))
        .agg(
            F.count(F.lit(1)).alias("n_films"),
            F.sum("n").alias("n_ratings"),
            (F.sum("s") / F.sum("n")).alias("mean_rating"),
        )
        .orderBy("genre")
    )


def genre_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating lines and mean score per genre, from each film's latest genre flags."""
    return genre_counts(_ratings(spark, tables_dir), _titles(spark, tables_dir))


GENRE_RATING_COUNTS_SQL = """
WITH f AS (
  SELECT item_id, count(*) AS n, sum(rating) AS s FROM ratings
  WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY item_id),
t AS (SELECT item_id, arg_max(genre_flags, title_pos) AS flags FROM film_titles WHERE item_id IS NOT NULL GROUP BY item_id),
g AS (SELECT item_id, unnest(range(len(flags))) AS genre, unnest(flags) AS flag FROM t)
SELECT CAST(genre AS INTEGER) AS genre, count(*) AS n_films, sum(n) AS n_ratings, sum(s) / sum(n) AS mean_rating
FROM f JOIN g USING (item_id) WHERE flag = 1 GROUP BY genre ORDER BY genre
"""


# --- activity -----------------------------------------------------------------


def activity_histogram(ratings: DataFrame) -> DataFrame:
    """Users per power-of-two bin of their rating-line count: bin_low <= count < bin_high.

    Two aggregates: lines per user (combined map-side, so a very active user
    costs one partial row per partition), then users per bin, a table of at
    most 64 rows. The bin is the bit length of the count, exact for every
    power of two.
    """
    per_user = ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    bits = F.length(F.bin(F.col("n")))
    binned = per_user.select(F.call_function("shiftleft", F.lit(1).cast("long"), bits - 1).alias("bin_low"), "n")
    return (
        binned.groupBy("bin_low")
        .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_lines"))
        .select("bin_low", (F.col("bin_low") * 2).alias("bin_high"), "n_users", "n_lines")
        .orderBy("bin_low")
    )


def user_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users per power-of-two bin of rating lines, for sizing per-user holdouts."""
    return activity_histogram(_ratings(spark, tables_dir))


def film_rating_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film with timed rating lines: first and last UTC rating day and the number of lines."""
    timed = _ratings(spark, tables_dir).where(F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86_400)).cast("int"))
    return timed.groupBy("item_id").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("n_lines")
    )


USER_ACTIVITY_HISTOGRAM_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT CAST(1 AS BIGINT) << (length(bin(n)) - 1) AS bin_low, n FROM u)
SELECT bin_low, bin_low * 2 AS bin_high, count(*) AS n_users, sum(n) AS n_lines
FROM b GROUP BY bin_low ORDER BY bin_low
"""

FILM_RATING_SPAN_SQL = """
SELECT item_id, min(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS first_day,
       max(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS last_day, count(*) AS n_lines
FROM ratings WHERE item_id IS NOT NULL AND ts IS NOT NULL GROUP BY item_id
"""
