"""Evaluation jobs against DuckDB SQL stating their results and a plain-Python bias model."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tallyframe.plans import evaluation as E
from tallyframe.sources.tables import RATINGS, read_table

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows

QUERIES = {
    "fold_item_mean_rmse": (E.fold_item_mean_rmse, E.FOLD_ITEM_MEAN_RMSE_SQL),
    "holdout_user_mean_rmse": (E.holdout_user_mean_rmse, E.HOLDOUT_USER_MEAN_RMSE_SQL),
}


@pytest.mark.parametrize("data_set", ORACLE_SETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_evaluation_matches_sql(spark, name, data_set):
    job, sql = QUERIES[name]
    folder = data_dir(data_set)
    assert_rows_match(job(spark, folder).collect(), duck_rows(folder, sql))


def brute_force_bias_model(rows, k=5, film_damping=25.0, user_damping=10.0):
    """Five-fold bias model in plain Python over (pos, user, item, rating) rows."""
    n = len(rows)
    block = {pos: math.floor(i * k / n) + 1 for i, (pos, *_) in enumerate(sorted(rows))}
    usable = [r for r in rows if r[1] is not None and r[2] is not None and r[3] is not None and 1 <= r[3] <= 5]
    out = {}
    for fold in range(1, k + 1):
        train = [r for r in usable if block[r[0]] != fold]
        test = [r for r in usable if block[r[0]] == fold]
        mu = sum(r[3] for r in train) / len(train)
        film_sum, film_n = defaultdict(float), defaultdict(int)
        for _, _, i, s in train:
            film_sum[i] += s - mu
            film_n[i] += 1
        b_film = {i: film_sum[i] / (film_n[i] + film_damping) for i in film_sum}
        user_sum, user_n = defaultdict(float), defaultdict(int)
        for _, u, i, s in train:
            user_sum[u] += s - mu - b_film[i]
            user_n[u] += 1
        b_user = {u: user_sum[u] / (user_n[u] + user_damping) for u in user_sum}
        errs = [min(5.0, max(1.0, mu + b_film.get(i, 0.0) + b_user.get(u, 0.0))) - s for _, u, i, s in test]
        out[fold] = (len(test), math.sqrt(sum(e * e for e in errs) / len(errs)))
    return out


def test_bias_model_matches_brute_force(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for r in read_table(spark, folder, "ratings").select("rating_pos", "user_id", "item_id", "rating").collect()]
    want = brute_force_bias_model(rows)
    got = {r.fold: (r.n_test, r.rmse) for r in E.recommender_fold_eval(spark, folder).collect()}
    assert set(got) == set(want)
    for fold, (n, rmse) in want.items():
        assert got[fold][0] == n and math.isclose(got[fold][1], rmse, rel_tol=1e-9)


def test_bias_model_learns_planted_effects(spark):
    # Made-up ratings for the test: score = 3 + user effect + film effect + noise,
    # in file order, so held-out error shows whether the biases were learned.
    import random

    rng = random.Random(7)
    user_fx = {u: rng.uniform(-1, 1) for u in range(60)}
    film_fx = {i: rng.uniform(-1, 1) for i in range(40)}
    rows = []
    for pos in range(6000):
        u, i = rng.randrange(60), rng.randrange(40)
        score = round(3 + user_fx[u] + film_fx[i] + rng.gauss(0, 0.3))
        rows.append((pos, u, i, min(5, max(1, score)), pos))
    df = spark.createDataFrame(rows, RATINGS)
    result = E.bias_model_fold_errors(df).collect()
    assert len(result) == 5
    assert all(r.rmse < 0.8 * r.rmse_global and r.rmse < r.rmse_film for r in result)
