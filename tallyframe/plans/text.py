"""Word counts over book lines under three tokenizers.

Every count is ``explode`` of a JVM-side tokenizer followed by a grouped
count. The count combines map-side, so the shuffle carries one row per
distinct token and input partition, and very common words never pile up in
one task. Labels (the token stripped to ASCII) are applied after counting and
rows are not merged afterwards: ``café`` and ``caf`` stay two rows labelled
``caf``.

Top-k reports end in ``TakeOrderedAndProject``. The token preview numbers
only the first twenty tokens: it keeps the first twenty lines that hold a
token (a per-task top-k on ``line_id``), so it never sorts the whole book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.tokens import (
    ascii_only,
    ascii_tokens,
    has_whitespace_token,
    unicode_tokens,
    whitespace_token_count,
    whitespace_tokens,
)
from tallyframe.operators.aggregate import frequencies, ranked, top_k
from tallyframe.operators.sketch import approx_most_frequent
from tallyframe.session import stored
from tallyframe.sources.tables import read_table

PREVIEW_TOKENS = 20
FREQUENT_MIN_COUNT = 11
TOP_WORDS = 10
APPROX_TOP_WORDS = 20


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def token_counts(lines: DataFrame, tokens: Column) -> DataFrame:
    """Occurrences of every distinct token: ``word``, ``count``."""
    return frequencies(lines.select(F.explode(tokens).alias("word")), "word")


def labelled(counts: DataFrame, drop_empty: bool) -> DataFrame:
    """Replace each counted token by its ASCII-only label, without merging rows."""
    out = counts.select(ascii_only(F.col("word")).alias("word"), "count")
    return out.where(F.col("word") != "") if drop_empty else out


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines, blank and repeated lines included."""
    return _lines(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def token_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 whitespace tokens in file order, and the total number of tokens."""
    lines = _lines(spark, tables_dir).select("line_id", "value")
    total = lines.agg(F.sum(whitespace_token_count(F.col("value"))).cast("long")).scalar()
    # The first 20 tokens lie in the first 20 lines that hold at least one
    # token, so only those 20 lines are ever split.
    head = top_k(lines.where(has_whitespace_token(F.col("value"))), PREVIEW_TOKENS, [F.col("line_id")])
    tokens = head.select("line_id", F.posexplode(whitespace_tokens(F.col("value"))).alias("place", "word"))
    first = top_k(tokens, PREVIEW_TOKENS, [F.col("line_id"), F.col("place")])
    numbered = ranked(first, [F.col("line_id"), F.col("place")], rank_col="pos")
    return numbered.select(
        F.col("pos").cast("long").alias("pos"), "word", F.coalesce(total, F.lit(0)).alias("n_tokens")
    ).orderBy("pos")


def word_count_case_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact whitespace-token counts, one row per distinct token."""
    return token_counts(_lines(spark, tables_dir), whitespace_tokens(F.col("value")))


def word_count_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive whitespace-token counts, labels stripped to ASCII, empty labels dropped."""
    counts = token_counts(_lines(spark, tables_dir), whitespace_tokens(F.col("value")))
    return labelled(counts, drop_empty=True)


def word_count_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens seen more than 10 times, most frequent first; empty labels kept."""
    counts = token_counts(_lines(spark, tables_dir), whitespace_tokens(F.col("value")))
    frequent = counts.where(F.col("count") >= FREQUENT_MIN_COUNT)
    return labelled(frequent, drop_empty=False).orderBy(F.col("count").desc(), F.col("word").asc())


def normalized_counts(lines: DataFrame) -> DataFrame:
    """Lowercased letter/digit token counts, labelled to ASCII, empty labels dropped."""
    return labelled(token_counts(lines, unicode_tokens(F.col("value"))), drop_empty=True)


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercased, punctuation-free word counts; unsorted."""
    return normalized_counts(_lines(spark, tables_dir))


def word_count_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized word counts, rarest first."""
    return normalized_counts(_lines(spark, tables_dir)).orderBy(F.col("count").asc(), F.col("word").asc())


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent ASCII word tokens, lowercased after splitting, the empty token counted."""
    counts = token_counts(_lines(spark, tables_dir), ascii_tokens(F.col("value"), keep_empty=True))
    return top_k(counts, TOP_WORDS, [F.col("count").desc(), F.col("word").asc()])


def top_words_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent ASCII word tokens, lowercased, the empty token dropped."""
    counts = token_counts(_lines(spark, tables_dir), ascii_tokens(F.col("value"), keep_empty=False))
    return top_k(counts, TOP_WORDS, [F.col("count").desc(), F.col("word").asc()])


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 20 most frequent whitespace tokens with count estimates (frequent-items sketch)."""
    tokens = _lines(spark, tables_dir).select(F.explode(whitespace_tokens(F.col("value"))).alias("word"))
    return approx_most_frequent(tokens, "word", APPROX_TOP_WORDS, "est_count")


# Result SQL (DuckDB). The whitespace class and the ASCII word class are spelled in
# RE2 syntax for DuckDB; the Java patterns above are the same sets.
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
_WS_TOKENS = f"""
  SELECT line_id, unnest(string_split_regex(value, '{_WS}')) AS word FROM book_lines
"""
_WS_COUNTS = f"SELECT word, count(*) AS count FROM ({_WS_TOKENS}) WHERE word <> '' GROUP BY word"
_ASCII_LABEL = "regexp_replace(word, '[^\\x00-\\x7F]', '', 'g')"

LINE_COUNT_SQL = "SELECT count(*) AS n_rows FROM book_lines"

TOKEN_PREVIEW_SQL = f"""
WITH lines AS (
  SELECT line_id, list_filter(string_split_regex(value, '{_WS}'), lambda x: x <> '') AS toks FROM book_lines),
toks AS (
  SELECT line_id, unnest(range(len(toks))) AS place, unnest(toks) AS word FROM lines)
SELECT row_number() OVER (ORDER BY line_id, place) AS pos, word, (SELECT count(*) FROM toks) AS n_tokens
FROM toks ORDER BY pos LIMIT 20
"""

WORD_COUNT_CASE_SENSITIVE_SQL = _WS_COUNTS

WORD_COUNT_RAW_SQL = f"""
SELECT {_ASCII_LABEL} AS word, count FROM ({_WS_COUNTS}) WHERE {_ASCII_LABEL} <> ''
"""

WORD_COUNT_FREQUENT_SQL = f"""
SELECT {_ASCII_LABEL} AS word, count FROM ({_WS_COUNTS}) WHERE count > 10
ORDER BY count DESC, word
"""

_ASCII_TOKENS = """
  SELECT lower(unnest(string_split_regex(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines
"""

TOP_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({_ASCII_TOKENS}) GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

TOP_WORDS_NONEMPTY_SQL = f"""
SELECT word, count(*) AS count FROM ({_ASCII_TOKENS}) WHERE word <> ''
GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

_NORMALIZED_COUNTS = """
  SELECT word, count(*) AS count
  FROM (SELECT unnest(string_split_regex(lower(value), '[^\\p{L}\\p{N}_]+')) AS word FROM book_lines)
  GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = f"""
SELECT {_ASCII_LABEL} AS word, count FROM ({_NORMALIZED_COUNTS}) WHERE {_ASCII_LABEL} <> ''
"""

WORD_COUNT_SORTED_SQL = f"""
SELECT {_ASCII_LABEL} AS word, count FROM ({_NORMALIZED_COUNTS}) WHERE {_ASCII_LABEL} <> ''
ORDER BY count, word
"""


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact whitespace-token counts per book file: source, word, count."""
    lines = _lines(spark, tables_dir)
    tokens = lines.select("source", F.explode(whitespace_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, word, count(*) AS count
FROM (SELECT source, unnest(string_split_regex(value, '{_WS}')) AS word FROM book_lines)
WHERE word <> '' GROUP BY source, word
"""


# --- keywords -----------------------------------------------------------------

KEYWORDS = 20


def keywords(lines: DataFrame) -> DataFrame:
    """The 20 words that best set each source apart: count * ln(sources / sources with the word)."""
    words = lines.select("source", F.explode(unicode_tokens(F.col("value"))).alias("word")).where("word != ''")
    counts = stored(words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count")), "book_words")
    books = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    n_sources = counts.agg(F.countDistinct("source")).scalar()
    scored = counts.join(books, "word").withColumn("n_sources", n_sources)
    scored = scored.withColumn("score", F.col("count") * F.ln(F.col("n_sources") / F.col("n_books")))
    best = Window.partitionBy("source").orderBy(F.round("score", 9).desc(), F.col("count").desc(), "word")
    ranked_words = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= KEYWORDS)
    return ranked_words.select("source", "rank", "word", "count", "n_books", "score")


def book_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords of the books whose text files lie in folders ``source=<name>``."""
    return keywords(spark.read.schema("value string, source string").text(folder))


BOOK_KEYWORDS_SQL = """
WITH w AS (SELECT source, unnest(regexp_split_to_array(lower(value), '[^\\p{L}\\p{N}_]+')) AS word FROM book_lines),
c AS (SELECT source, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
s AS (
  SELECT source, word, count, count(*) OVER (PARTITION BY word) AS n_books,
         count * ln((SELECT count(DISTINCT source) FROM c) / count(*) OVER (PARTITION BY word)) AS score FROM c)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY round(score, 9) DESC, count DESC, word) AS INTEGER) AS rank,
       word, count, n_books, score
FROM s QUALIFY rank <= 20
"""
