"""Offline evaluation of simple rating predictors on the k-fold and holdout splits.

A row is usable when it has a user, a film and a score from 1 to 5; other
rows take part in neither training nor testing.

``fold_item_mean_rmse`` never materializes the k training sets. A film's
training mean for fold i is (film total - its block-i part) / (film count -
its block-i count), so one aggregate per (film, block) serves all folds, and
every usable row is scored exactly once, in the fold that tests it.

``recommender_fold_eval`` trains a baseline predictor with film and user
biases, mu + b_film + b_user, shrunk toward zero by damping terms, for each
fold at once: every statistic of fold i is a total minus its block-i part,
so the usable rows are read, joined and scored once, not once per fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.splits import HOLDOUT_CAP, K_FOLDS, holdout, with_blocks
from tallyframe.sources.tables import read_table

# Damping of the bias model: a film's (user's) bias counts as if it had this
# many extra ratings at the global mean. Common choices in the literature.
FILM_DAMPING = 25.0
USER_DAMPING = 10.0


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def usable(ratings: DataFrame) -> Column:
    return F.col("item_id").isNotNull() & F.col("user_id").isNotNull() & F.col("rating").between(1, 5)


def _folds(spark: SparkSession, k: int) -> DataFrame:
    return spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))


def _score(scored: DataFrame, group: list[str]) -> DataFrame:
    """Test rows and RMSE per group, from rows that each stand for ``n`` equal rating lines."""
    err = (F.col("prediction") - F.col("rating")).cast("double")
    return scored.groupBy(*group).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_test"),
        F.sqrt(F.sum(err * err * F.col("n")) / F.sum(F.when(err.isNotNull(), F.col("n")))).alias("rmse"),
    )


def item_mean_fold_errors(ratings: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """Per fold: usable test rows and the RMSE of predicting each by its film's training mean."""
    # At most five scores per film and block: everything below works on these counts, not on rating lines.
    blocked = with_blocks(ratings, k).where(usable(ratings))
    counts = blocked.groupBy("item_id", "block", "rating").agg(F.count(F.lit(1)).alias("n"))
    per_block = counts.groupBy("item_id", "block").agg(
        F.sum(F.col("rating") * F.col("n")).alias("s_block"), F.sum("n").alias("c_block")
    )
    per_film = per_block.groupBy("item_id").agg(F.sum("s_block").alias("s_film"), F.sum("c_block").alias("c_film"))
    per_fold = per_block.groupBy("block").agg(F.sum("s_block").alias("s_fold"), F.sum("c_block").alias("c_fold"))
    # Training statistics of fold i = everything minus block i. per_fold has at
    # most k rows, so the unpartitioned window and the broadcast are bounded.
    everything = Window.partitionBy()
    fold_means = per_fold.select(
        F.col("block"),
        F.try_divide(
            F.sum("s_fold").over(everything) - F.col("s_fold"), F.sum("c_fold").over(everything) - F.col("c_fold")
        ).alias("global_mean"),
    )
    film_means = per_block.join(per_film, "item_id").select(
        "item_id",
        "block",
        F.when(
            F.col("c_film") > F.col("c_block"),
            (F.col("s_film") - F.col("s_block")) / (F.col("c_film") - F.col("c_block")),
        ).alias("film_mean"),
    )
    scored = (
        counts.join(film_means, ["item_id", "block"])
        .join(F.broadcast(fold_means), "block")
        .select(F.col("block").alias("fold"), "rating", "n", F.coalesce("film_mean", "global_mean").alias("prediction"))
    )
    errors = _score(scored, ["fold"])
    return (
        _folds(ratings.sparkSession, k)
        .join(errors, "fold", "left")
        .select("fold", F.coalesce("n_test", F.lit(0)).alias("n_test"), "rmse")
    )


def fold_item_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of a per-film mean-score predictor on each of the five folds."""
    return item_mean_fold_errors(_ratings(spark, tables_dir))


def user_mean_holdout_error(ratings: DataFrame, start: int = 1, stop: int = 10, cap: int | None = HOLDOUT_CAP) -> DataFrame:
    """One row: usable test rows of the holdout and the RMSE of predicting each by its user's training mean."""
    split = holdout(ratings, start, stop, cap).where(usable(ratings))
    # At most ten rows per user: the means and errors need no rating line again.
    counts = split.groupBy("user_id", "split", "rating").agg(F.count(F.lit(1)).alias("n"))
    train = counts.where(F.col("split") == "train")
    test = counts.where(F.col("split") == "test")
    mean = F.sum(F.col("rating") * F.col("n")) / F.sum("n")
    user_means = train.groupBy("user_id").agg(mean.alias("user_mean"))
    global_mean = train.agg(mean).scalar()
    scored = test.join(user_means, "user_id", "left").select(
        "rating", "n", F.coalesce(F.col("user_mean"), global_mean).alias("prediction")
    )
    return _score(scored, [])


def holdout_user_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of a per-user mean-score predictor on the first per-user holdout."""
    return user_mean_holdout_error(_ratings(spark, tables_dir))


def bias_model_fold_errors(
    ratings: DataFrame, k: int = K_FOLDS, film_damping: float = FILM_DAMPING, user_damping: float = USER_DAMPING
) -> DataFrame:
    """Per fold: RMSE of mu + b_film + b_user trained on the other folds, with the mean and per-film baselines.

    Columns: fold, n_test, rmse (bias model, clipped to 1..5), rmse_global
    (predicting the training mean), rmse_film (per-film training mean).

    Fold f trains on every block but f. Its statistics are totals minus the
    block-f part, so no training set is materialized: per-film sums per block
    give each film's k fold biases in one row; each usable row then picks up
    its film's k biases (one join), per-user conditional sums give the k user
    biases (one aggregate), and every row is scored once, in the fold that
    tests it.
    """
    folds = list(range(1, k + 1))
    blocked = with_blocks(ratings, k).where(usable(ratings)).select("user_id", "item_id", "rating", "block")
    per_block = blocked.groupBy("item_id", "block").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))
    # k rows reach the driver: the rating sum and count of each block.
    block_rows = {r.block: (r.s, r.c) for r in per_block.groupBy("block").agg(F.sum("s").alias("s"), F.sum("c").alias("c")).collect()}
    s_all = sum(v[0] for v in block_rows.values())
    c_all = sum(v[1] for v in block_rows.values())
    mu = {}
    for f in folds:
        s_f, c_f = block_rows.get(f, (0, 0))
        mu[f] = (s_all - s_f) / (c_all - c_f) if c_all > c_f else None

    def mu_of(f: int) -> Column:
        return F.lit(mu[f]).cast("double")

    film_sums = per_block.groupBy("item_id").agg(
        F.sum("s").alias("s_film"),
        F.sum("c").alias("c_film"),
        *[F.sum(F.when(F.col("block") == f, F.col("s"))).alias(f"s_{f}") for f in folds],
        *[F.sum(F.when(F.col("block") == f, F.col("c"))).alias(f"c_{f}") for f in folds],
    )
    film_cols = []
    for f in folds:
        s_train = F.col("s_film") - F.coalesce(F.col(f"s_{f}"), F.lit(0))
        n_train = F.col("c_film") - F.coalesce(F.col(f"c_{f}"), F.lit(0))
        film_cols.append(((s_train - mu_of(f) * n_train) / (n_train + F.lit(film_damping))).alias(f"bf_{f}"))
        film_cols.append(F.when(n_train > 0, s_train / n_train).alias(f"fm_{f}"))
    films = film_sums.select("item_id", *film_cols)

    rows = blocked.join(films, "item_id")
    users = rows.groupBy("user_id").agg(
        *[
            (
                F.coalesce(F.sum(F.when(F.col("block") != f, F.col("rating") - mu_of(f) - F.col(f"bf_{f}"))), F.lit(0.0))
                / (F.count(F.when(F.col("block") != f, F.lit(1))) + F.lit(user_damping))
            ).alias(f"bu_{f}")
            for f in folds
        ]
    )
    scored = rows.join(users, "user_id")

    def in_own_fold(prefix: str) -> Column:
        return F.element_at(F.array(*[F.col(f"{prefix}_{f}") for f in folds]), F.col("block"))

    mu_own = F.element_at(F.array(*[mu_of(f) for f in folds]), F.col("block"))
    bias = mu_own + in_own_fold("bf") + in_own_fold("bu")
    clipped = F.least(F.greatest(bias, F.lit(1.0)), F.lit(5.0))

    def rmse(pred: Column) -> Column:
        err = (pred - F.col("rating")).cast("double")
        return F.sqrt(F.avg(err * err))

    errors = scored.groupBy(F.col("block").alias("fold")).agg(
        F.count(F.lit(1)).alias("n_test"),
        rmse(clipped).alias("rmse"),
        rmse(mu_own).alias("rmse_global"),
        rmse(F.coalesce(in_own_fold("fm"), mu_own)).alias("rmse_film"),
    )
    return (
        _folds(ratings.sparkSession, k)
        .join(errors, "fold", "left")
        .select("fold", F.coalesce("n_test", F.lit(0)).alias("n_test"), "rmse", "rmse_global", "rmse_film")
        .orderBy("fold")
    )


def recommender_fold_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold: test error of a film-and-user bias predictor trained on that fold's train set."""
    return bias_model_fold_errors(_ratings(spark, tables_dir))


# Result SQL (DuckDB).
_USABLE = "item_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5"

FOLD_ITEM_MEAN_RMSE_SQL = f"""
WITH b AS (
  SELECT *, CAST(floor((row_number() OVER (ORDER BY rating_pos) - 1) * 5 / (SELECT count(*) FROM ratings)) + 1 AS INTEGER) AS block
  FROM ratings),
u AS (SELECT * FROM b WHERE {_USABLE}),
f AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS fold),
g AS (SELECT f.fold, avg(u.rating) AS gm FROM f JOIN u ON u.block <> f.fold GROUP BY f.fold),
m AS (SELECT f.fold, u.item_id, avg(u.rating) AS fm FROM f JOIN u ON u.block <> f.fold GROUP BY f.fold, u.item_id),
s AS (
  SELECT u.block AS fold, u.rating, coalesce(m.fm, g.gm) AS pred
  FROM u JOIN g ON g.fold = u.block LEFT JOIN m ON m.fold = u.block AND m.item_id = u.item_id)
SELECT f.fold, count(s.rating) AS n_test, sqrt(avg((s.pred - s.rating) * (s.pred - s.rating))) AS rmse
FROM f LEFT JOIN s USING (fold) GROUP BY f.fold
"""

HOLDOUT_USER_MEAN_RMSE_SQL = f"""
WITH o AS (SELECT *, CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY rating_pos) END AS occ FROM ratings),
e AS (SELECT *, coalesce(occ BETWEEN 1 AND 10, false) AS elig FROM o),
r AS (SELECT *, sum(CAST(elig AS INTEGER)) OVER (ORDER BY rating_pos) AS elig_rank FROM e),
s AS (SELECT *, elig AND elig_rank <= 100000 AS is_test FROM r WHERE {_USABLE}),
um AS (SELECT user_id, avg(rating) AS m FROM s WHERE NOT is_test GROUP BY user_id),
gm AS (SELECT avg(rating) AS m FROM s WHERE NOT is_test)
SELECT count(*) AS n_test, sqrt(avg((coalesce(um.m, gm.m) - s.rating) * (coalesce(um.m, gm.m) - s.rating))) AS rmse
FROM s LEFT JOIN um USING (user_id), gm WHERE s.is_test
"""
