"""People reports: friends by age, age histogram and age cohorts.

Averages are exact: the sum and count of the integer friend counts are
aggregated (map-side, then merged per age) and the mean is formed from them,
so truncation and half-up rounding never see a binary approximation. Ages
are few, so every report here shuffles one partial row per age and input
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import exact_mean_half_up_2, exact_mean_truncated
from tallyframe.operators.aggregate import frequencies
from tallyframe.sources.records import query
from tallyframe.sources.tables import read_table

COHORT_VIEW = "cohort_people"
UNDER_AGE = 21
TEEN_FROM, TEEN_TO = 13, 25

TEEN_COHORT_QUERY = f"""
SELECT person_id, name, age, friends
FROM {COHORT_VIEW}
WHERE age BETWEEN {TEEN_FROM} AND {TEEN_TO}
ORDER BY friends DESC NULLS LAST, person_id
"""


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def friend_sums_by_age(people: DataFrame) -> DataFrame:
    """Per non-null age: the sum and the number of non-null friend counts."""
    return (
        people.where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(F.sum("friends").alias("friends_sum"), F.count("friends").alias("friends_n"))
    )


def friends_mean_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average friends per age, fraction dropped toward zero, by age."""
    sums = friend_sums_by_age(_people(spark, tables_dir))
    return sums.select(
        "age", exact_mean_truncated(F.col("friends_sum"), F.col("friends_n")).cast("long").alias("mean_friends")
    ).orderBy("age")


def friends_mean_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average friends per age, rounded half up to two decimals, by age."""
    sums = friend_sums_by_age(_people(spark, tables_dir))
    return sums.select(
        "age", exact_mean_half_up_2(F.col("friends_sum"), F.col("friends_n")).alias("friends_avg")
    ).orderBy("age")


def friends_mean_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded average friends per age, by age."""
    people = _people(spark, tables_dir)
    return (
        people.where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(F.avg("friends").alias("friends_avg"))
        .orderBy("age")
    )


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per age, by age, the unknown age last."""
    return frequencies(_people(spark, tables_dir).select("age"), "age").orderBy(F.col("age").asc_nulls_last())


def cohort(people: DataFrame, below: int) -> DataFrame:
    """People whose age is known and below ``below``."""
    return people.where(F.col("age") < below)


def people_under_21(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People younger than 21, all columns."""
    return cohort(_people(spark, tables_dir), UNDER_AGE)


def people_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name column, one row per person, duplicates and nulls kept."""
    return _people(spark, tables_dir).select("name")


def cohort_by_sql(spark: SparkSession, people: DataFrame) -> DataFrame:
    """Register ``people`` as a temporary view and answer the teen cohort in SQL."""
    people.createOrReplaceTempView(COHORT_VIEW)
    return spark.sql(TEEN_COHORT_QUERY)


def teen_cohort_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People aged 13 to 25, most friends first, answered as SQL over a named view."""
    return cohort_by_sql(spark, _people(spark, tables_dir))


ABOVE_AGE_MEAN_QUERY = """
WITH means AS (SELECT age, avg(friends) AS age_mean FROM people_with_friends GROUP BY age)
SELECT person_id, name, p.age, friends, age_mean
FROM people_with_friends p JOIN means ON p.age = means.age
WHERE friends > age_mean
"""


def people_above_age_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with more friends than the average of their age, in SQL over one cached view that both of its scans share."""
    known = _people(spark, tables_dir).where("age IS NOT NULL AND friends IS NOT NULL")
    return query(spark, ABOVE_AGE_MEAN_QUERY, cache=True, people_with_friends=known)


PEOPLE_ABOVE_AGE_MEAN_SQL = """
SELECT person_id, name, age, friends, age_mean
FROM (SELECT *, avg(friends) OVER (PARTITION BY age) AS age_mean FROM people WHERE age IS NOT NULL AND friends IS NOT NULL)
WHERE friends > age_mean
"""

FRIENDS_MEAN_TRUNCATED_SQL = """
SELECT age, CAST(trunc(sum(friends)::DOUBLE / count(friends)) AS BIGINT) AS mean_friends
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""

FRIENDS_MEAN_ROUNDED_SQL = """
SELECT age, CASE WHEN count(friends) > 0
  THEN ((200 * sum(friends) + count(friends)) // (2 * count(friends)))::DOUBLE / 100 END AS friends_avg
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""

FRIENDS_MEAN_RAW_SQL = """
SELECT age, avg(friends) AS friends_avg
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""

AGE_HISTOGRAM_SQL = """
SELECT age, count(*) AS count FROM people GROUP BY age ORDER BY age NULLS LAST
"""

PEOPLE_UNDER_21_SQL = """
SELECT person_id, name, age, friends FROM people WHERE age < 21
"""

PEOPLE_NAMES_SQL = """
SELECT name FROM people
"""

TEEN_COHORT_SQL = """
SELECT person_id, name, age, friends FROM people WHERE age BETWEEN 13 AND 25
ORDER BY friends DESC NULLS LAST, person_id
"""
