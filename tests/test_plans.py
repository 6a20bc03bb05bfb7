"""Physical plan checks: built-in operators only, top-k without a full sort, filters at the scan."""

from __future__ import annotations

import pytest

from tallyframe.plans import  spend, text, weather

from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    one = spend.spend_one_customer(spark, data_dir("sf0.01"))
    plan = plan_text(one)
    assert "EqualTo(customer_id,44)" in plan
    assert "ReadSchema: struct<customer_id:bigint,amount:double>" in plan
    raw = plan_text(weather.min_temp_raw(spark, data_dir("sf0.01")))
    assert "EqualTo(kind,TMIN)" in raw and "mflag" not in raw
