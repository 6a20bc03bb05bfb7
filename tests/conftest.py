"""Shared fixtures: one local Spark session, data set folders, and a DuckDB oracle.

The folder holding the sf0.001, sf0.01, sf0.1 and odd data sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pytest

from tallyframe.session import CHECKPOINT_CONF, local_session
from tallyframe.sources.tables import SCHEMAS, table_path

DATA_ROOT = os.environ["TEST_DATA_DIR"]

# Data sets every oracle comparison runs on: regular data and the small copy
# with extra nulls, repeated rows and repeated keys.
ORACLE_SETS = ["sf0.01", "odd"]


def data_dir(name: str) -> str:
    return f"{DATA_ROOT.rstrip('/')}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores="4", shuffle_partitions=8, app_name="tallyframe-tests")
    if not session.conf.get(CHECKPOINT_CONF, None):
        checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL over views named after the raw tables of a data set folder."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_rows_match(actual, expected, ordered: bool = False, float_tol: float = 1e-9):
    """Compare Spark rows with expected tuples, cell by cell, floats within a relative tolerance."""
    got = [tuple(r) for r in actual]
    want = [tuple(r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
        want = sorted(want, key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {g} vs {w}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int, decimal.Decimal)) and b is not None:
                assert math.isclose(a, float(b), rel_tol=float_tol, abs_tol=1e-12), f"row {i}: {g} vs {w}"
            elif isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
                assert list(a) == list(b), f"row {i}: {g} vs {w}"
            else:
                assert a == b, f"row {i}: {g} vs {w}"
