"""Reproducible train/test splits of the ratings file.

* k-fold: the file, in ``rating_pos`` order, is cut into k contiguous blocks
  of near-equal size (block = floor(pos * k / n) + 1); fold i tests block i
  and trains on the rest. No randomness.
* per-user holdout: each user's occurrences ``start`` to ``stop`` (in file
  order) are test, until a global cap of test rows is reached in file order.

Both need positions in file order. They come from the bucketed helpers in
``tallyframe.operators.position``: row numbering happens per range of
``rating_pos`` (and per user and range for occurrences), so neither a whole
file nor a whole hot user ever lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.position import (
    BUCKET,
    dense_positions,
    occurrences,
    occurrences_in,
    order_buckets,
    running_sums_in,
)
from tallyframe.session import fresh_dir
from tallyframe.sources.files import write_sorted_delimited
from tallyframe.sources.tables import read_table

K_FOLDS = 5
HOLDOUT_CAP = 100_000
RATING_COLUMNS = ["rating_pos", "user_id", "item_id", "rating", "ts"]
ROWS_PER_TASK = 2_000_000  # rows of split files that one task sorts and writes
FILE_FIELDS = ["user_id", "item_id", "rating", "ts"]


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


# --- positions ----------------------------------------------------------------


def rating_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating line's dense 0-based position in file order."""
    return dense_positions(_ratings(spark, tables_dir).select("rating_pos"), "rating_pos").select("rating_pos", "pos")


def rating_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's rating lines numbered from 1 in file order; null users get null."""
    ratings = _ratings(spark, tables_dir).select("rating_pos", "user_id")
    return occurrences(ratings, "user_id", "rating_pos").select("rating_pos", "user_id", "occurrence")


# --- k-fold -------------------------------------------------------------------


def with_blocks(ratings: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """Add ``block``: floor(pos * k / n) + 1 for the row's file position ``pos`` among n rows."""
    positioned = dense_positions(ratings, "rating_pos", total_col="__n")
    block = (F.floor(F.col("pos") * F.lit(k) / F.col("__n")) + 1).cast("int")
    return positioned.withColumn("block", block).drop("pos", "__n")


def fold_rows(blocked: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """Every row once per fold 1..k, with ``split`` 'test' in its own block's fold and 'train' elsewhere."""
    folded = blocked.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    split = F.when(F.col("block") == F.col("fold"), F.lit("test")).otherwise(F.lit("train"))
    return folded.withColumn("split", split).drop("block")


def kfold(ratings: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """k-fold train/test rows: the input columns plus ``fold`` and ``split``; k * n rows."""
    return fold_rows(with_blocks(ratings, k), k)


def kfold_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold train/test sets over contiguous blocks of the ratings file."""
    return kfold(_ratings(spark, tables_dir)).select(*RATING_COLUMNS, "fold", "split")


def kfold_fold_sizes(spark: SparkSession, tables_dir: str, k: int = K_FOLDS) -> DataFrame:
    """Train and test row counts of each fold, from the blocks the split assigns.

    Counting blocks (k rows) instead of the k * n fold rows gives the same
    numbers: fold i tests block i and trains on every other row.
    """
    blocked = with_blocks(_ratings(spark, tables_dir).select("rating_pos"), k)
    sizes = blocked.groupBy("block").agg(F.count(F.lit(1)).alias("n_block"))
    folds = blocked.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    per_fold = folds.join(F.broadcast(sizes), folds.fold == sizes.block, "left").select(
        "fold", F.coalesce("n_block", F.lit(0)).alias("n_test")
    )
    total = sizes.agg(F.sum("n_block")).scalar()
    both = per_fold.select(
        "fold",
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), (F.coalesce(total, F.lit(0)) - F.col("n_test")).alias("n_rows")),
                F.struct(F.lit("test").alias("split"), F.col("n_test").alias("n_rows")),
            )
        ).alias("s"),
    )
    return both.select("fold", "s.split", F.col("s.n_rows").cast("long").alias("n_rows"))


# --- per-user holdout ---------------------------------------------------------


def holdout_splits(ratings: DataFrame, specs: Mapping[str, tuple[int, int, int | None]]) -> DataFrame:
    """Add a ``split_<name>`` column per holdout ``name: (start, stop, max_test)``.

    A user's occurrences ``start``..``stop`` are test until ``max_test`` test
    rows (eligible rows counted in file order); ``None`` or a value below 1
    means no cap. Rows with a null user are always train. All holdouts share
    one bucketing, one occurrence numbering and one running-count window.
    """
    occ = occurrences_in(order_buckets(ratings, "rating_pos"), "user_id", out_col="__occ")
    eligible = {n: F.coalesce(F.col("__occ").between(a, b), F.lit(False)) for n, (a, b, _) in specs.items()}
    capped = {n: cap for n, (_, _, cap) in specs.items() if cap is not None and cap >= 1}
    if capped:
        out = running_sums_in(occ, {f"__rank_{n}": eligible[n].cast("int") for n in capped}).frame
    else:
        out = occ.frame
    for n in specs:
        test = eligible[n] & (F.col(f"__rank_{n}") <= capped[n]) if n in capped else eligible[n]
        out = out.withColumn(f"split_{n}", F.when(test, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("__occ", BUCKET, *[f"__rank_{n}" for n in capped])


def holdout(
    ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int | None = HOLDOUT_CAP
) -> DataFrame:
    """Add ``split``: a user's occurrences ``start``..``stop`` are test until ``max_test`` test rows."""
    return holdout_splits(ratings, {"one": (start, stop, max_test)}).withColumnRenamed("split_one", "split")


def holdout_split_ua(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first ten rating lines are test, up to 100,000 test rows in all."""
    return holdout(_ratings(spark, tables_dir), 1, 10, HOLDOUT_CAP).select(*RATING_COLUMNS, "split")


def holdout_split_ub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 11th to 20th rating lines are test, up to 100,000 test rows in all."""
    return holdout(_ratings(spark, tables_dir), 11, 20, HOLDOUT_CAP).select(*RATING_COLUMNS, "split")


def holdout_split_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first ten rating lines are test, with no global cap."""
    return holdout(_ratings(spark, tables_dir), 1, 10, None).select(*RATING_COLUMNS, "split")


# --- split files --------------------------------------------------------------

def _write_tasks(ratings: DataFrame, copies: int, rows_per_task: int) -> int:
    """One task per core, or more where a task would sort over ``rows_per_task`` rows."""
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(ratings.count() * copies / rows_per_task))


def write_kfold(ratings: DataFrame, path: str, k: int = K_FOLDS, rows_per_task: int = ROWS_PER_TASK) -> None:
    """Write each fold's train and test rows as sorted, headerless TSV under ``fold=i/split=s``.

    The n rows (with their block) are range-shuffled once; the k copies are
    made inside each task.
    """
    write_sorted_delimited(
        with_blocks(ratings, k), path, ["fold", "split"], ["user_id", "item_id"], FILE_FIELDS,
        expand=lambda rows: fold_rows(rows, k), parts=_write_tasks(ratings, k, rows_per_task),
    )


HOLDOUTS = {"ua": (1, 10, HOLDOUT_CAP), "ub": (11, 20, HOLDOUT_CAP)}


def write_holdouts(ratings: DataFrame, path: str) -> None:
    """Write the 'ua' (occurrences 1-10) and 'ub' (11-20) holdouts under ``holdout=h/split=s``.

    Both splits are computed side by side on the n rows, which are
    range-shuffled once and written twice, once per holdout.
    """
    both = holdout_splits(ratings, HOLDOUTS)

    def per_holdout(rows: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("holdout"), F.col(f"split_{n}").alias("split")) for n in HOLDOUTS])
        return rows.withColumn("__h", F.explode(pairs)).select("*", "__h.holdout", "__h.split")

    write_sorted_delimited(
        both, path, ["holdout", "split"], ["user_id", "item_id"], FILE_FIELDS,
        expand=per_holdout, parts=_write_tasks(ratings, len(HOLDOUTS), ROWS_PER_TASK),
    )


def read_split_files(spark: SparkSession, path: str, set_col: str, set_type: str) -> DataFrame:
    """Rows of all split files with their set and side; a line of empty fields is a row of nulls.

    A table without rows leaves no folders, and so no columns for the set and the side.
    """
    lines = spark.read.text(path)
    for name in {set_col, "split"} - set(lines.columns):
        lines = lines.withColumn(name, F.lit(None).cast("string"))
    lines = lines.withColumn(set_col, F.col(set_col).cast(set_type))
    fields = F.split("value", "\t")
    types = ["long", "long", "int", "long"]
    values = [F.get(fields, i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(zip(FILE_FIELDS, types))]
    return lines.select(set_col, "split", *values)


def write_kfold_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five folds as sorted TSV files and return the rows read back from them."""
    path = fresh_dir(spark, "kfold_files")
    write_kfold(_ratings(spark, tables_dir), path)
    return read_split_files(spark, path, "fold", "int")


def write_holdout_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both per-user holdouts as sorted TSV files and return the rows read back from them."""
    path = fresh_dir(spark, "holdout_files")
    write_holdouts(_ratings(spark, tables_dir), path)
    return read_split_files(spark, path, "holdout", "string")


# Result SQL (DuckDB).
_POS = "(row_number() OVER (ORDER BY rating_pos) - 1)"
_OCC = "CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY rating_pos) END"

RATING_POSITIONS_SQL = f"SELECT rating_pos, {_POS} AS pos FROM ratings"

RATING_OCCURRENCES_SQL = f"SELECT rating_pos, user_id, {_OCC} AS occurrence FROM ratings"

_BLOCKS = f"""
  SELECT *, CAST(floor({_POS} * 5 / (SELECT count(*) FROM ratings)) + 1 AS INTEGER) AS block FROM ratings
"""

KFOLD_SPLIT_SQL = f"""
SELECT rating_pos, user_id, item_id, rating, ts, CAST(f.fold AS INTEGER) AS fold,
       CASE WHEN block = f.fold THEN 'test' ELSE 'train' END AS split
FROM ({_BLOCKS}) b, (SELECT unnest(range(1, 6)) AS fold) f
"""

KFOLD_FOLD_SIZES_SQL = f"""
SELECT fold, split, count(*) AS n_rows FROM ({KFOLD_SPLIT_SQL}) GROUP BY fold, split
"""


def _holdout_sql(start: int, stop: int, cap: int | None) -> str:
    capped = "" if cap is None else f" AND elig_rank <= {cap}"
    return f"""
WITH o AS (SELECT *, {_OCC} AS occ FROM ratings),
e AS (SELECT *, coalesce(occ BETWEEN {start} AND {stop}, false) AS elig FROM o),
r AS (SELECT *, sum(CAST(elig AS INTEGER)) OVER (ORDER BY rating_pos) AS elig_rank FROM e)
SELECT rating_pos, user_id, item_id, rating, ts,
       CASE WHEN elig{capped} THEN 'test' ELSE 'train' END AS split
FROM r
"""


HOLDOUT_SPLIT_UA_SQL = _holdout_sql(1, 10, HOLDOUT_CAP)
HOLDOUT_SPLIT_UB_SQL = _holdout_sql(11, 20, HOLDOUT_CAP)
HOLDOUT_SPLIT_UNCAPPED_SQL = _holdout_sql(1, 10, None)

WRITE_KFOLD_FILES_SQL = f"SELECT fold, split, user_id, item_id, rating, ts FROM ({KFOLD_SPLIT_SQL})"

WRITE_HOLDOUT_FILES_SQL = f"""
SELECT 'ua' AS holdout, split, user_id, item_id, rating, ts FROM ({HOLDOUT_SPLIT_UA_SQL})
UNION ALL
SELECT 'ub' AS holdout, split, user_id, item_id, rating, ts FROM ({HOLDOUT_SPLIT_UB_SQL})
"""
