"""Phrase search over the books, from an index of the places of all words.

The index has one row per word of the books with its place among the words of its book, so
phrases are found across line ends. It is stored in the order of the words: a search
reads only the files and row groups that hold its words.

A phrase is looked up by its rarest word. The other words are then checked at the
places where they would have to stand, so a frequent word costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.tokens import unicode_tokens
from tallyframe.operators.position import BUCKET, order_buckets
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table

PHRASES = ["the end", *[f"chapter {number}" for number in range(1, 40)]]
OPENING_WORDS = 3


def word_places(lines: DataFrame) -> DataFrame:
    """One row per word: ``word``, ``source``, ``place`` (from 1 within the source), ``line_id``, ``word_no`` (from 1 within the line).

    Words of earlier lines are counted per source and range of lines first, so a long book is spread over many tasks.
    """
    words = F.array_remove(unicode_tokens(F.col("value")), "")
    split = lines.select("source", "line_id", words.alias("words"))
    ranges = order_buckets(split, "line_id").frame.withColumn("n", F.size("words"))
    within = Window.partitionBy("source", BUCKET).orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("source", BUCKET).agg(F.sum("n").alias("total"))
    totals = totals.select("source", BUCKET, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    numbered = ranges.where("n > 0").withColumn("so_far", F.coalesce(F.sum("n").over(within), F.lit(0))).join(totals, ["source", BUCKET])
    each = numbered.select("source", "line_id", (F.col("earlier") + F.col("so_far")).alias("start"), F.posexplode("words").alias("at", "word"))
    return each.select("word", "source", (F.col("start") + F.col("at") + 1).alias("place"), "line_id", (F.col("at") + 1).alias("word_no"))


def write_index(lines: DataFrame, path: str) -> DataFrame:
    """Write the places of all words in the order of the words, and return the written table."""
    places = word_places(lines)
    places.repartitionByRange("word", "source", "place").sortWithinPartitions("word", "source", "place").write.parquet(path)
    return lines.sparkSession.read.schema(places.schema).parquet(path)


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every place where a phrase's words directly follow one another within a source.

    ``phrases`` has one column ``phrase``: lower-case words joined by single spaces.
    Repeated phrases count once, and phrases without a word are never found. Returns phrase, source, line_id and word_no of its first word.
    """
    parts = phrases.where("phrase != ''").distinct().select("phrase", F.posexplode(F.split("phrase", " ")).alias("at", "word"))
    frequency = index.join(parts.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = parts.join(frequency, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = counted.groupBy("phrase").agg(F.min(F.struct("n", "at", "word")).alias("rarest"), F.count(F.lit(1)).alias("size"))
    keys = rarest.select("phrase", "size", F.col("rarest.at").alias("key_at"), F.col("rarest.word").alias("word"))
    starts = index.join(keys, "word").select("phrase", "size", "source", (F.col("place") - F.col("key_at")).alias("start"))
    wanted = starts.join(parts, "phrase").select("phrase", "size", "source", "start", "at", "word", (F.col("start") + F.col("at")).alias("place"))
    matched = wanted.join(index, ["word", "source", "place"]).groupBy("phrase", "source", "start", "size")
    first = F.min(F.struct("at", "line_id", "word_no")).alias("first")
    complete = matched.agg(F.count(F.lit(1)).alias("found"), first).where("found = size")
    return complete.select("phrase", "source", "first.line_id", "first.word_no")


def opening_phrases(index: DataFrame, words: int = OPENING_WORDS) -> DataFrame:
    """The first words of every source that has enough of them, as phrases."""
    opening = index.where(F.col("place") <= words).groupBy("source").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    return opening.where(F.size("words") == words).select(F.array_join("words.word", " ").alias("phrase"))


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the books, then find 'the end', chapter headings and repetitions of every book's opening words."""
    index = write_index(read_table(spark, tables_dir, "book_lines"), fresh_dir(spark, "word_index"))
    fixed = spark.createDataFrame([(phrase,) for phrase in PHRASES], "phrase string")
    return find_phrases(index, fixed.unionByName(opening_phrases(index)))
