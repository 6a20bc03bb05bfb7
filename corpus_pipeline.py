"""Prepare training data from the documents table in five steps.

Each step reads what the step before wrote. ``run`` applies all of them:
documents of poor quality go, one document of each group of near duplicates
stays, documents that hold benchmark items go, sources are mixed to their
weights by repeating or leaving out documents, and the result is written as token
files.

In every step null texts count as empty ones, equal rows are treated alike, an empty table
gives an empty table, and columns beyond those of the documents table are kept. Empty texts stay
unless the quality rules reject them. Ids must be unique until sources are mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import decontaminate, mixing, quality, queries, similarity_join, token_files
from tallyframe.llm.text import stored
from tallyframe.session import fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    scores = quality.score_quality(docs, queries.read(spark, sf_dir, "labels"))
    rejected = scores.where(F.col("score") < queries.ACCEPTED_SCORE).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = similarity_join.near_duplicates(docs)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a test item."""
    clean = decontaminate.without_test_items(docs, queries.read(spark, sf_dir, "benchmark"))
    return clean.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; copies are equal rows."""
    mixed = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MIXTURE_SIZE)
    times = "copies"
    while times.lower() in map(str.lower, docs.columns):  # a name that no column of the documents has
        times += "_"
    taken = mixed.where("copies > 0").select("doc_id", F.col("copies").cast("int").alias(times))
    repeated = docs.join(taken, "doc_id").withColumn(times, F.explode(F.array_repeat(F.lit(1), F.col(times))))
    return repeated.select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list their documents."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(docs, path, queries.tokenizer_path(), queries.END_ID)
    return token_files.read_token_files(spark, path, with_ids=False)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents table; every step's result is a written table."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), "pipeline")
    return docs
