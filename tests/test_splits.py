"""Positions, k-fold and holdout splits against DuckDB SQL stating their results.

The multi-bucket code paths only switch on above two million rows, so the
tests also force small buckets to run them on small data.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.position import dense_positions, occurrences, running_sums
from tallyframe.plans import splits as K
from tallyframe.sources.tables import read_table

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows

QUERIES = {
    "rating_positions": (K.rating_positions, K.RATING_POSITIONS_SQL),
    "rating_occurrences": (K.rating_occurrences, K.RATING_OCCURRENCES_SQL),
    "kfold_split": (K.kfold_split, K.KFOLD_SPLIT_SQL),
    "kfold_fold_sizes": (K.kfold_fold_sizes, K.KFOLD_FOLD_SIZES_SQL),
    "holdout_split_ua": (K.holdout_split_ua, K.HOLDOUT_SPLIT_UA_SQL),
    "holdout_split_ub": (K.holdout_split_ub, K.HOLDOUT_SPLIT_UB_SQL),
    "holdout_split_uncapped": (K.holdout_split_uncapped, K.HOLDOUT_SPLIT_UNCAPPED_SQL),
    "write_kfold_files": (K.write_kfold_files, K.WRITE_KFOLD_FILES_SQL),
    "write_holdout_files": (K.write_holdout_files, K.WRITE_HOLDOUT_FILES_SQL),
}


@pytest.mark.parametrize("data_set", ORACLE_SETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_splits_match_sql(spark, name, data_set):
    job, sql = QUERIES[name]
    folder = data_dir(data_set)
    assert_rows_match(job(spark, folder).collect(), duck_rows(folder, sql))


SPARSE = "rating_pos % 7 = 3 OR rating_pos < 40"
SMALL = {"rows_per_bucket": 250}


def test_positions_with_many_buckets_on_sparse_ids(spark):
    folder = data_dir("sf0.01")
    ratings = read_table(spark, folder, "ratings").where(SPARSE)
    got = dense_positions(ratings, "rating_pos", **SMALL).select("rating_pos", "pos")
    want = duck_rows(folder, f"SELECT rating_pos, row_number() OVER (ORDER BY rating_pos) - 1 FROM ratings WHERE {SPARSE}")
    assert_rows_match(got.collect(), want)


def test_occurrences_with_many_buckets(spark):
    folder = data_dir("odd")
    ratings = read_table(spark, folder, "ratings")
    got = occurrences(ratings, "user_id", "rating_pos", **SMALL).select("rating_pos", "user_id", "occurrence")
    assert_rows_match(got.collect(), duck_rows(folder, K.RATING_OCCURRENCES_SQL))


def test_running_count_with_many_buckets_and_binding_cap(spark):
    folder = data_dir("sf0.01")
    ratings = read_table(spark, folder, "ratings")
    flag = (F.col("user_id") % 3 == 0).cast("int")
    got = running_sums(ratings, "rating_pos", {"r": F.coalesce(flag, F.lit(0))}, **SMALL).select("rating_pos", "r")
    want = duck_rows(
        folder,
        "SELECT rating_pos, sum(coalesce(CAST(user_id % 3 = 0 AS INTEGER), 0)) OVER (ORDER BY rating_pos) FROM ratings",
    )
    assert_rows_match(got.collect(), want)
    capped = K.holdout(ratings, 1, 10, max_test=500).select("rating_pos", "split")
    want_capped = duck_rows(folder, f"SELECT rating_pos, split FROM ({K._holdout_sql(1, 10, 500)})")
    assert_rows_match(capped.collect(), want_capped)
    assert sum(r.split == "test" for r in capped.collect()) == 500


def test_small_splits(spark):
    # pos, user, item: ten lines from three users.
    users = [1, 2, 1, 1, 2, 3, 2, 1, 3, 2]
    items = [10, 10, 20, 30, 20, 10, 30, 40, 20, 50]
    df = spark.createDataFrame([(p, u, i, 4, 100 + p) for p, (u, i) in enumerate(zip(users, items))],
                               "rating_pos long, user_id long, item_id long, rating int, ts long")
    folds = K.kfold(df).where("split = 'test'").collect()
    assert len(K.kfold(df).collect()) == 50
    assert sorted((r.fold, r.rating_pos) for r in folds) == [(i // 2 + 1, i) for i in range(10)]
    test = sorted(r.rating_pos for r in K.holdout(df, 2, 3, None).collect() if r.split == "test")
    assert test == [2, 3, 4, 6, 8]
    capped = sorted(r.rating_pos for r in K.holdout(df, 2, 3, 3).collect() if r.split == "test")
    assert capped == [2, 3, 4]


def test_split_files_are_sorted(spark):
    folder = data_dir("odd")
    K.write_kfold_files(spark, folder)  # warm-up: exercises the writer on dirty data
    path_root = spark.conf.get("spark.checkpoint.dir")
    import glob
    import os

    runs = sorted(glob.glob(f"{path_root}/tallyframe/kfold_files/*"), key=os.path.getmtime)
    test_dir = f"{runs[-1]}/fold=2/split=test"
    rows = []
    for part in sorted(glob.glob(f"{test_dir}/part-*")):
        with open(part, encoding="utf-8") as fh:
            rows.extend(line.rstrip("\n").split("\t") for line in fh)
    keys = [(u == "", int(u or 0), i == "", int(i or 0)) for u, i, *_ in rows]
    assert keys == sorted(keys) and len(rows) > 0


def test_hot_user_is_spread_over_buckets(spark):
    from tallyframe.operators.position import BUCKET, occurrences_in, order_buckets

    # Ratings made up for the test: user 7 owns a third of 3,000 lines.
    rows = [(pos, 7 if pos % 3 == 0 else pos % 50, pos % 90, 4, pos) for pos in range(3000)]
    df = spark.createDataFrame(rows, "rating_pos long, user_id long, item_id long, rating int, ts long")
    buckets = order_buckets(df, "rating_pos", rows_per_bucket=250)
    assert buckets.n_buckets >= 10
    biggest = buckets.frame.groupBy("user_id", BUCKET).count().agg(F.max("count")).first()[0]
    assert biggest <= 250 * 1.5
    got = {r.rating_pos: r.occurrence for r in occurrences_in(buckets, "user_id").frame.collect()}
    seen = {}
    for pos, user, *_ in rows:
        seen[user] = seen.get(user, 0) + 1
        assert got[pos] == seen[user]


def test_line_without_values_survives_the_split_files(spark, tmp_path):
    rows = spark.createDataFrame(
        [(0, 1, 5, 3, 10), (1, None, None, None, None), (2, 2, 6, 4, 11)],
        "rating_pos long, user_id long, item_id long, rating int, ts long",
    )
    K.write_kfold(rows, str(tmp_path / "folds"))
    back = K.read_split_files(spark, str(tmp_path / "folds"), "fold", "int")
    assert back.count() == 15 and back.where("user_id is null and ts is null").count() == 5


def test_fold_files_are_sorted_by_many_tasks(spark, tmp_path):
    # Ratings made up for the test.
    rows = spark.range(4000).selectExpr("id AS rating_pos", "id % 500 AS user_id", "id % 37 AS item_id", "3 AS rating", "id AS ts")
    K.write_kfold(rows, str(tmp_path / "folds"), rows_per_task=1000)
    written = spark.read.text(str(tmp_path / "folds")).groupBy(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).count()
    sizes = [row["count"] for row in written.collect()]
    assert sum(sizes) == 20_000 and len(sizes) >= 15 and max(sizes) <= 3000
