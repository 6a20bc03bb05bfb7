"""People, spend and weather reports against DuckDB SQL stating their results, plus hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.formatting import plain_double
from tallyframe.plans import people as P
from tallyframe.plans import spend as S
from tallyframe.plans import weather as W
from tallyframe.sources.tables import PEOPLE, PURCHASES, READINGS

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows

ORDERED = {
    "friends_mean_truncated": (P.friends_mean_truncated, P.FRIENDS_MEAN_TRUNCATED_SQL),
    "friends_mean_rounded": (P.friends_mean_rounded, P.FRIENDS_MEAN_ROUNDED_SQL),
    "friends_mean_raw": (P.friends_mean_raw, P.FRIENDS_MEAN_RAW_SQL),
    "age_histogram": (P.age_histogram, P.AGE_HISTOGRAM_SQL),
    "teen_cohort_sql": (P.teen_cohort_sql, P.TEEN_COHORT_SQL),
    "spend_ascending": (S.spend_ascending, S.SPEND_ASCENDING_SQL),
    "spend_descending": (S.spend_descending, S.SPEND_DESCENDING_SQL),
    "spend_decimal": (S.spend_decimal, S.SPEND_DECIMAL_SQL),
    "spend_report_lines": (S.spend_report_lines, S.SPEND_REPORT_LINES_SQL),
}
UNORDERED = {
    "people_under_21": (P.people_under_21, P.PEOPLE_UNDER_21_SQL),
    "people_names": (P.people_names, P.PEOPLE_NAMES_SQL),
    "spend_one_customer": (S.spend_one_customer, S.SPEND_ONE_CUSTOMER_SQL),
    "min_temp_scaled": (W.min_temp_scaled, W.MIN_TEMP_SCALED_SQL),
    "min_temp_raw": (W.min_temp_raw, W.MIN_TEMP_RAW_SQL),
    "reading_counts": (W.reading_counts, W.READING_COUNTS_SQL),
    "station_daily_range": (W.station_daily_range, W.STATION_DAILY_RANGE_SQL),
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


def _write(spark, tmp_path, name, rows, schema):
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_friends_by_age_small(spark, tmp_path):
    # People made up for the test: names, ages and friend counts are invented.
    rows = [(0, "Ada", 13, 10), (1, "Bo", 13, 15), (2, "Cy", 21, 7), (3, "Di", 25, 9), (4, "Ed", 26, 4),
            (5, "Flo", 12, 1), (6, None, None, 3), (7, "Gus", 40, None), (8, "Hal", 41, 12), (9, "Ida", 41, 13),
            (10, "Jo", 41, 12), (11, "Kay", 41, 13), (12, "Lu", 41, 12), (13, "Mo", 41, 12), (14, "Ned", 41, 12),
            (15, "Oz", 41, 13)]
    folder = _write(spark, tmp_path, "people", rows, PEOPLE)
    trunc = {r.age: r.mean_friends for r in P.friends_mean_truncated(spark, folder).collect()}
    rounded = {r.age: r.friends_avg for r in P.friends_mean_rounded(spark, folder).collect()}
    assert trunc[13] == 12 and rounded[13] == 12.5
    assert trunc[40] is None and rounded[40] is None
    # 99 / 8 = 12.375 exactly: rounds half up to 12.38.
    assert rounded[41] == 12.38
    hist = [(r.age, r["count"]) for r in P.age_histogram(spark, folder).collect()]
    assert hist[-1] == (None, 1) and hist[0] == (12, 1)
    assert sorted(r.person_id for r in P.people_under_21(spark, folder).collect()) == [0, 1, 5]
    assert [r.person_id for r in P.teen_cohort_sql(spark, folder).collect()] == [1, 0, 3, 2]


def test_spend_small(spark, tmp_path):
    # Purchases made up for the test, with a rounding tie, a null customer and a null amount.
    rows = [(44, 1, 0.125), (7, 2, 10.10), (7, 3, 20.20), (9, 4, 473274.17), (None, 5, 3.0), (11, 6, None)]
    folder = _write(spark, tmp_path, "purchases", rows, PURCHASES)
    asc = [(r.customer_id, r.total) for r in S.spend_ascending(spark, folder).collect()]
    assert asc == [(11, None), (44, 0.12), (7, 30.3), (9, 473274.17)]
    desc = [(r.customer_id, r.total) for r in S.spend_descending(spark, folder).collect()]
    assert desc == [(9, 473274.16), (7, 30.3), (44, 0.13), (11, None)]
    assert [(r.customer_id, r.total) for r in S.spend_one_customer(spark, folder).collect()] == [(44, 0.125)]
    lines = [(r.rank, r.line) for r in S.spend_report_lines(spark, folder).collect()]
    assert lines == [(1, "Customer 44 spent 0.12"), (2, "Customer 7 spent 30.3"), (3, "Customer 9 spent 473274.17")]


def test_plain_double_has_no_exponent(spark):
    values = [5.0, 30.3, 1e7, 12345678.9, 1e-5, 0.002, -1.5e8, 1e22, 5.551115123125783e-17, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(plain_double(F.col("x")).alias("s")).collect()]
    assert got == ["5.0", "30.3", "10000000.0", "12345678.9", "0.00001", "0.002", "-150000000.0",
                   "10000000000000000000000.0", "0.00000000000000005551115123125783", None]
    assert all(float(g) == v for g, v in zip(got, values) if v is not None)


def test_min_temperature_small(spark, tmp_path):
    # Readings made up for the test, with look-alike kinds.
    rows = [("A", 18000101, "TMIN", -75.0), ("A", 18000102, "TMIN", -148.0), ("A", 18000102, "TMAX", -200.0),
            ("A", 18000103, "XTMIN", -300.0), ("B", 18000101, "PRCP", 0.0), ("C", 18000101, "tmin", -5.0),
            ("D", 18000101, "TMIN ", None)]
    rows = [r + (None, None, None, None) for r in rows]
    folder = _write(spark, tmp_path, "readings", rows, READINGS)
    scaled = {r.station: r.min_temp for r in W.min_temp_scaled(spark, folder).collect()}
    assert scaled == {"A": -30.0, "D": None}
    raw = {r.station: r.min_value for r in W.min_temp_raw(spark, folder).collect()}
    assert raw == {"A": -148.0}
    assert tuple(W.reading_counts(spark, folder).first()) == (7, 4)
