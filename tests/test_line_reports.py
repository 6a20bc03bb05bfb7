"""Reports that read lines: distances in the graph, station climate, product classes and book keywords."""

from __future__ import annotations

import pytest

from tallyframe.plans import products, text, weather
from tallyframe.sources.tables import read_table

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows


@pytest.mark.parametrize("data_set", ORACLE_SETS)
def test_product_classes_and_keywords_match_sql(spark, data_set):
    folder = data_dir(data_set)
    got = products.revenue_classes(read_table(spark, folder, "purchases")).collect()
    assert_rows_match(got, duck_rows(folder, products.PRODUCT_REVENUE_CLASSES_SQL))
    got = text.keywords(read_table(spark, folder, "book_lines")).collect()
    assert_rows_match(got, duck_rows(folder, text.BOOK_KEYWORDS_SQL))


def test_product_classes_without_revenue(spark):
    rows = spark.createDataFrame([(1, 5, -2.0), (1, 6, 1.0), (1, 7, None)], "customer_id long, item_id long, amount double")
    got = [(r.item_id, r["rank"], r.cum_share, r.abc_class) for r in products.revenue_classes(rows).collect()]
    assert sorted(got) == [(5, 3, None, None), (6, 1, None, None), (7, 2, None, None)]
    assert products.revenue_classes(rows.limit(0)).count() == 0


def test_keywords_of_several_books(spark):
    rows = [("a", "Owl owl fox"), ("a", ""), ("b", "FOX, fox; hen"), ("c", "...")]
    got = [tuple(r)[:5] for r in text.keywords(spark.createDataFrame(rows, "source string, value string")).collect()]
    assert sorted(got) == [("a", 1, "owl", 2, 1), ("a", 2, "fox", 1, 2), ("b", 1, "hen", 1, 1), ("b", 2, "fox", 2, 2)]


def test_monthly_climate_sets_bad_lines_apart(spark, tmp_path):
    # Observations made up for the test.
    good = ["S,20240229,TMAX,105.0,,,E,", "S,20240229,TMAX,105.0,,,E,", "S,20240201,PRCP,20,,,E,", "S,20240202,TMIN,-5,,X,E,"]
    bad = ["S,20230229,TMAX,1,,,E,", "S,20240201,TMAX,-9999.0,,,E,", "S,20240201,TMAX,NaN,,,E,", "S,T,20240201,TMAX,1,,,E,",
           "S\nS,20240201,TMAX,1,,,E,", "", "S,20240201,TMAX,,,,E,"]
    lines = spark.createDataFrame([(line,) for line in good + bad], "value string")
    got = weather.monthly_climate(lines, str(tmp_path / "climate")).collect()
    assert [tuple(r) for r in got] == [("S", 202402, 10.5, None, 2.0, 2)]
    assert spark.read.parquet(str(tmp_path / "climate" / "status=quarantine")).count() == len(bad)
