"""How far the sources of each language differ in their words, and which words set a source apart.

Every document becomes a sparse vector of word counts over a vocabulary that each
language has for itself: the words that enough of its documents hold. One count
vectorizer knows the words of all languages; each language's sums keep its own.
Summed vectors per source give each word a smoothed share, in billionths, of the
source's words. The distance of two sources adds up
``floor((p - q)^2 / (p + q))`` over all words of the vocabulary.

All sums are of integers, so results do not depend on the order of rows. Words that
neither of two sources has add the same amount each, and words that only one has
depend on their count alone; only words that both have are compared one by one.

The vectorizer keeps the vocabulary in the driver and in each executor; it holds the words
of ``min_docs`` documents or more, so memory must suffice for those.
"""

from __future__ import annotations

import string

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import stored, whole
from tallyframe.session import fresh_dir

NO_LETTERS = "".join(sorted({chr(code) for code in range(128)} - set(string.ascii_letters)))  # of ASCII
BILLION = 1_000_000_000
WHOLE_VOCABULARY = (1 << 31) - 1


def words_of(text: Column) -> Column:
    """The runs of ASCII letters and non-ASCII characters, with A-Z lower-cased.

    One pass lower-cases letters and turns all else in ASCII into spaces, so that the text is cut
    at a plain character; a regular expression takes longer.
    """
    spaced = F.translate(text, string.ascii_uppercase + NO_LETTERS, string.ascii_lowercase + " " * len(NO_LETTERS))
    return F.array_remove(F.split(spaced, " "), "")


def share(count: str, total: str, words: str) -> Column:
    """Smoothed share of a word in billionths: each of the vocabulary's ``words`` counts two more than it occurs."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * {BILLION}) div greatest({total} + 2 * {words}, 1)")


def distance(p: str, q: str) -> Column:
    """What one word adds to the distance of two sources in which its shares are ``p`` and ``q``."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def _word_counts(texts: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences of kept words: (lang, source, place, n), and the vocabularies: (lang, place, word)."""
    spark = texts.sparkSession
    rows = texts.select("lang", "source", words_of(F.col("text")).alias("words"))
    held = rows.select("lang", F.explode(F.array_distinct("words")).alias("word")).groupBy("lang", "word").count()
    kept = stored(held.where(F.col("count") >= min_docs).select("lang", "word"), "kept_words")
    # The vectorizer refuses an empty vocabulary, so the empty word, which no language has, is always in it.
    known = kept.select("word").unionByName(spark.range(1).select(F.lit("").alias("word")))
    vectorizer = CountVectorizer(inputCol="words", outputCol="counts", minDF=1.0, vocabSize=WHOLE_VOCABULARY)
    model = vectorizer.fit(known.select(F.array("word").alias("words")))
    path = fresh_dir(spark, "vocabulary")
    model.save(path)
    places = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("place", "word"))
    vocabulary = stored(kept.join(places, "word").select("lang", "place", "word"), "vocabulary_words")

    vector = F.unwrap_udt("counts")
    entries = model.transform(rows).select("lang", "source", vector["values"].alias("times"), F.posexplode(vector["indices"]).alias("at", "place"))
    summed = entries.groupBy("lang", "source", "place").agg(F.sum(F.get("times", F.col("at"))).cast("long").alias("n"))
    return summed.join(vocabulary.select("lang", "place"), ["lang", "place"]), vocabulary


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = 10,
    top: int = 10,
) -> DataFrame:
    """Compare the sources of every language by their words.

    Words are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased; a language keeps those that at least
    ``min_docs`` of its documents hold. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank`` (from 1, by value descending, then item):

    * part ``pair``: every other source of the language, with the distance between both;
    * part ``term``: the ``top`` words that are more frequent in the source than in the whole
      language, with what each adds to the distance between the two.

    Null texts, languages and sources are read as empty ones. A source without any kept word is
    compared like any other. An empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(*[whole(F.col(column)).alias(name) for column, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counts, vocabulary = _word_counts(texts, min_docs)
    counts = stored(counts, "source_words")

    # One row per source and language: its total, the size of the vocabulary, and the share of a word it lacks.
    sizes = vocabulary.groupBy("lang").agg(F.count("word").alias("words"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("words", F.lit(0)).alias("words"))
    groups = stored(groups.withColumn("none", share("0", "total", "words")), "sources")

    shares = stored(counts.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "words")), "word_shares")
    found = _pairs(groups, shares).unionByName(_terms(groups, shares, vocabulary, top))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = found.withColumn("rank", place)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Distance of every two sources of a language, once in each direction."""
    other = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))
    both = groups.join(other, "lang").where("source != other")
    base = both.select("lang", "source", "other", (F.col("words") * distance("none", "other_none")).alias("value"))
    # Words of one source, by their share: how much more each adds than a word that both lack.
    equal = shares.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("words"))
    more = F.col("words") * (distance("p", "other_none") - distance("none", "other_none"))
    alone = equal.join(other, "lang").where("source != other").select("lang", "source", "other", more.alias("value"))
    turned = alone.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    # Words of both sources: what was added above for each side alone is replaced.
    left = shares.select("lang", "place", "source", "p", "none")
    right = shares.select("lang", "place", F.col("source").alias("other"), F.col("p").alias("q"), F.col("none").alias("other_none"))
    shared = distance("p", "q") - distance("p", "other_none") - distance("none", "q") + distance("none", "other_none")
    joint = left.join(right, ["lang", "place"]).where("source < other").select("lang", "source", "other", shared.alias("value"))
    joint = joint.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    mirrored = joint.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    parts = base.unionByName(alone).unionByName(turned).unionByName(joint).unionByName(mirrored)
    summed = parts.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")


def _terms(groups: DataFrame, shares: DataFrame, vocabulary: DataFrame, top: int) -> DataFrame:
    """The ``top`` words of each source that are more frequent there than in the whole language."""
    whole_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_lang = shares.groupBy("lang", "place").agg(F.sum("n").alias("lang_n"), F.first("words").alias("lang_words"))
    in_lang = in_lang.join(whole_lang, "lang").select("lang", "place", share("lang_n", "lang_total", "lang_words").alias("q"))
    words = vocabulary.withColumnRenamed("word", "item")
    typical = shares.join(in_lang, ["lang", "place"]).where("p > q").join(words, ["lang", "place"])
    found = typical.select("lang", "source", F.lit("term").alias("part"), "item", distance("p", "q").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).drop("rank")
