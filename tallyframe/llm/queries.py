"""The corpus operators applied to whole tables, with the settings used in production.

Each function takes the session and the folder of the tables and returns one
result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    chunk_dedup,
    decontaminate,
    exact_dedup,
    fill_in_middle,
    language_id,
    line_dedup,
    mixing,
    quality,
    similarity_join,
    source_divergence,
    token_files,
    warc,
)
from tallyframe.session import fresh_dir

ACCEPTED_SCORE = 0.3
SOURCE_WEIGHTS = [3, 1, 2]
MIXTURE_SIZE = 1.5  # words of the mixture as a share of all words
END_ID = 1


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with a fifth of the labels held out to measure it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scores = quality.score_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels").where(~held_out))
    predicted = F.when(F.col("score") >= ACCEPTED_SCORE, 1).otherwise(0)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list what the archives hold."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read(spark, sf_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a test item of the benchmark."""
    return decontaminate.find_test_items(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without lines that ten or more documents share."""
    kept = line_dedup.drop_common_lines(read(spark, sf_dir, "documents"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document gives to a mixture with fixed weights per source."""
    mixed = mixing.mix_sources(read(spark, sf_dir, "documents"), SOURCE_WEIGHTS, MIXTURE_SIZE)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and list what the files hold."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(read(spark, sf_dir, "documents"), path, tokenizer_path(), END_ID)
    return token_files.read_token_files(spark, path, with_ids=False)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage that several documents share, with its place."""
    return chunk_dedup.repeated_passages(read(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicate texts that each document belongs to."""
    return similarity_join.near_duplicates(read(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts that each document belongs to; the newest document stays."""
    return exact_dedup.exact_copies(read(spark, sf_dir, "documents"), keep="largest")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by its text, with a quarter of the known languages held out to measure it."""
    docs = read(spark, sf_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words most typical of each."""
    return source_divergence.source_divergence(read(spark, sf_dir, "documents"))


def middle_out_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training and list digests of the results and of the texts rebuilt from them."""
    made = fill_in_middle.fill_in_middle(read(spark, sf_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
