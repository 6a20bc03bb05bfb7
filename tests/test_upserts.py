"""Keyed merges: order-independent title upserts and idempotent additive totals."""

from __future__ import annotations

import pytest

from tallyframe.plans import upserts as U
from tallyframe.sources.tables import FILM_TITLES, PURCHASES, read_table

from conftest import assert_rows_match, data_dir, duck_rows


def test_title_batches_in_any_order_keep_the_highest_position(spark, tmp_path):
    # Title lines made up for the test: a corrected title, a null film and a null title.
    rows = [
        (0, 10, "Old", "01-Jan-1990", [0, 1]),
        (1, 20, '"Q" z', None, [1, 0]),
        (2, 10, "Café", "", [1, 1]),
        (3, None, "orphan", None, [0, 0]),
        (4, 30, None, None, [0, 0]),
    ]
    later, earlier = rows[2:], rows[:2]
    table = U.titles_table(spark, str(tmp_path / "titles"))
    U.merge_title_batch(table, spark.createDataFrame(later, FILM_TITLES), "b")
    U.merge_title_batch(table, spark.createDataFrame(earlier, FILM_TITLES), "a")
    again = U.merge_title_batch(table, spark.createDataFrame(earlier, FILM_TITLES), "a-again")
    got = sorted(tuple(r) for r in again.collect())
    assert got == [(10, 2, "Café", "", [1, 1]), (20, 1, '"Q" z', None, [1, 0]), (30, 4, None, None, [0, 0])]


def test_totals_add_once_per_batch(spark, tmp_path):
    table = U.totals_table(spark, str(tmp_path / "totals"))
    # Purchase batches made up for the test, with a null customer and a null amount.
    first = spark.createDataFrame([(44, 1, 0.125), (7, 2, 10.1), (9, 3, None), (None, 4, 5.0)], PURCHASES)
    second = spark.createDataFrame([(7, 5, 20.2), (44, 6, 1.0), (44, 6, 1.0)], PURCHASES)
    U.merge_purchase_batch(table, first, "one")
    U.merge_purchase_batch(table, first, "one")
    out = U.merge_purchase_batch(table, second, "two")
    got = {r.customer_id: (r.total, r.n_rows) for r in out.collect()}
    assert got == {44: (2.125, 3), 7: (10.1 + 20.2, 2), 9: (None, 1)}
    assert table.applied_batches() == {"one", "two"}


def test_whole_table_in_batches_matches_sql(spark, tmp_path):
    folder = data_dir("odd")
    purchases = read_table(spark, folder, "purchases")
    table = U.totals_table(spark, str(tmp_path / "totals"))
    halves = purchases.randomSplit([0.5, 0.5], seed=3)
    for i, half in enumerate(halves):
        U.merge_purchase_batch(table, half, f"half-{i}")
    out = U.merge_purchase_batch(table, halves[0], "half-0")
    assert_rows_match(out.collect(), duck_rows(folder, U.SPEND_TOTALS_UPSERT_SQL))


def test_unreferenced_snapshot_is_ignored(spark, tmp_path):
    table = U.totals_table(spark, str(tmp_path / "totals"))
    # Purchases made up for the test.
    batch = spark.createDataFrame([(1, 1, 2.0), (2, 2, 3.0)], PURCHASES)
    U.merge_purchase_batch(table, batch, "one")
    # A merge that died after writing its snapshot but before its log row.
    orphan = tmp_path / "totals" / "snapshots" / "orphan"
    spark.createDataFrame([(1, 99.0, 9, 0)], "customer_id long, total double, n_rows long, key_bucket int") \
        .write.partitionBy("key_bucket").parquet(str(orphan))
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, 2.0, 1), (2, 3.0, 1)]
    out = U.merge_purchase_batch(table, batch, "two")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 4.0, 2), (2, 6.0, 2)]


def test_another_bucket_count_is_refused(spark, tmp_path):
    path = str(tmp_path / "totals")
    # A purchase made up for the test.
    batch = spark.createDataFrame([(1, 1, 2.0)], PURCHASES)
    U.merge_purchase_batch(U.totals_table(spark, path, buckets=4), batch, "one")
    with pytest.raises(ValueError, match="4 key buckets"):
        U.merge_purchase_batch(U.totals_table(spark, path, buckets=8), batch, "two")


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    from tallyframe.operators.merge import SnapshotTable

    table = SnapshotTable(spark, str(tmp_path / "t"), U.TOTALS_SCHEMA, key="customer_id", buckets=8)
    # Purchases made up for the test: many customers, then a batch for one of them.
    first = spark.createDataFrame([(c, 1, float(c)) for c in range(200)], PURCHASES)
    U.merge_purchase_batch(table, first, "all")
    second = spark.createDataFrame([(5, 2, 1.5)], PURCHASES)
    out = U.merge_purchase_batch(table, second, "one")
    log = spark.read.parquet(str(tmp_path / "t" / "log")).collect()
    assert len([r for r in log if r.batch_id == "one"]) == 1
    assert len([r for r in log if r.batch_id == "all"]) == 8
    got = {r.customer_id: (r.total, r.n_rows) for r in out.collect()}
    assert len(got) == 200 and got[5] == (6.5, 2) and got[6] == (6.0, 1)
