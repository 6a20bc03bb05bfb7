"""Gaps, cold spells and stored quantile summaries of weather series."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tallyframe.plans import weather_series as series
from tallyframe.sources.tables import READINGS, read_table

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows


@pytest.fixture
def readings(spark):
    def make(*rows):
        return spark.createDataFrame([(*row, None, None, None, None) for row in rows], READINGS)

    return make


@pytest.mark.parametrize("name", ORACLE_SETS)
def test_series_match_sql(spark, name):
    folder = data_dir(name)
    assert_rows_match(series.last_valid_reading(spark, folder).collect(), duck_rows(folder, series.LAST_VALID_READING_SQL))
    assert_rows_match(series.station_cold_spells(spark, folder).collect(), duck_rows(folder, series.STATION_COLD_SPELLS_SQL))


def test_gaps_take_the_lowest_value_of_the_latest_earlier_day(readings):
    found = series.last_valid_before_gaps(readings(
        ("A", 18000101, "TMIN", 5.0), ("A", 18000103, "TMIN", 9.0), ("A", 18000103, "TMIN", 7.0),
        ("A", 18000103, "TMIN", -9999.0), ("A", 18010201, "TMIN", None), ("A", 18010201, "TMIN", math.nan),
        ("A", 18010202, "TMIN ", math.inf), ("A", None, "TMIN", None), ("B", 18000101, "TMIN", None),
    ))
    assert {tuple(row) for row in found.collect()} == {
        ("A", "TMIN", 18000103, 18000101, 5.0), ("A", "TMIN", 18010201, 18000103, 7.0),
        ("A", "TMIN ", 18010202, None, None), ("B", "TMIN", 18000101, None, None),
    }


def test_cold_spells_cross_years_and_leap_days(readings):
    found = series.longest_cold_spells(readings(
        *[("A", day, "TMIN", -1.0) for day in (18001230, 18001231, 18010101, 18010101, 18010103, 18010230, 0, -5)],
        ("A", 18010102, "TMIN", 0.0), ("A", 18010104, "TMAX", -3.0), ("A", 18001229, "TMIN", -9999.0),
        *[("B", day, "TMIN", -1.0) for day in (18040228, 18040229, 18040301, 18000228, 18000301, 18000302)],
        *[("C", day, "TMIN", -1.0) for day in (18000105, 18000103)], ("D", 18000101, "TMIN", 1.0),
    ))
    assert {tuple(row) for row in found.collect()} == {
        ("A", 18001230, 18010101, 3), ("B", 18000228, 18000302, 3), ("C", 18000103, 18000103, 1),
    }


@pytest.mark.parametrize("name", ORACLE_SETS)
def test_quantiles_keep_their_error_bound(spark, name):
    values = defaultdict(list)
    rows = duck_rows(data_dir(name), f"""
        SELECT station, kind, day // 10000, value FROM (SELECT *, {series._DATE} AS date FROM readings)
        WHERE kind IN ('TMAX', 'TMIN') AND isfinite(value) AND value <> -9999 AND date IS NOT NULL""")
    for *key, value in rows:
        values[tuple(key)].append(value)
    found = series.station_temperature_quantiles(spark, data_dir(name)).collect()
    assert {(row.station, row.kind, row.year): row.n_readings for row in found} == {key: len(of) for key, of in values.items()}
    for row in found:
        of = values[row.station, row.kind, row.year]
        assert min(of) <= row.p05 <= row.p50 <= row.p95 <= max(of)
        check_ranks(of, row)


def check_ranks(values: list[float], row) -> None:
    slack = 1 + 0.01 * len(values)
    for name, share in series.QUANTILES.items():
        assert sum(v < row[name] for v in values) <= share * len(values) + slack
        assert sum(v <= row[name] for v in values) >= share * len(values) - slack


def test_summaries_larger_than_a_sketch_answer_other_periods(spark, readings):
    values = [float((i * 7919) % 20_011) for i in range(20_000)]
    rows = readings(("A", 18000101, "TMAX", values[0])).sparkSession.createDataFrame(
        [("A", 18000101 + 100 * (i % 12), "TMAX", value, None, None, None, None) for i, value in enumerate(values)], READINGS
    )
    summaries = series.monthly_summaries(rows, size=400)
    assert summaries.count() == 12
    (row,) = series.period_quantiles(summaries, (series.F.col("month") * 0).alias("all_time"), size=400).collect()
    assert (row.all_time, row.n_readings) == (0, 20_000)
    check_ranks(values, row)


def test_quantiles_read_only_summaries(spark):
    plan = series.station_temperature_quantiles(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "summary" in plan and "value#" not in plan
    assert read_table(spark, data_dir("sf0.001"), "readings").columns[3] == "value"
