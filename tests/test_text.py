"""Word counts against DuckDB SQL stating their results and against a plain-Python brute force."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tallyframe.functions.tokens import ascii_tokens, unicode_tokens, whitespace_tokens
from tallyframe.plans import text as X
from tallyframe.sources.tables import table_path

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows

WS = re.compile("[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NON_WORD = regex.compile(r"[^\p{L}\p{N}_]+")
NON_ASCII_WORD = re.compile(r"[^A-Za-z0-9_]+")


def label(w):
    return re.sub(r"[^\x00-\x7f]", "", w)


def ws_tokens(v):
    return [t for t in WS.split(v) if t]


def lines_of(data_set):
    table = pq.read_table(table_path(data_dir(data_set), "book_lines")).to_pydict()
    return [v for _, v in sorted(zip(table["line_id"], table["value"]))]


ORDERED = {
    "token_preview": (X.token_preview, X.TOKEN_PREVIEW_SQL),
    "word_count_frequent": (X.word_count_frequent, X.WORD_COUNT_FREQUENT_SQL),
    "top_words": (X.top_words, X.TOP_WORDS_SQL),
    "top_words_nonempty": (X.top_words_nonempty, X.TOP_WORDS_NONEMPTY_SQL),
}
UNORDERED = {
    "line_count": (X.line_count, X.LINE_COUNT_SQL),
    "word_count_case_sensitive": (X.word_count_case_sensitive, X.WORD_COUNT_CASE_SENSITIVE_SQL),
    "word_count_raw": (X.word_count_raw, X.WORD_COUNT_RAW_SQL),
    "word_count_normalized": (X.word_count_normalized, X.WORD_COUNT_NORMALIZED_SQL),
    "word_count_by_source": (X.word_count_by_source, X.WORD_COUNT_BY_SOURCE_SQL),
}


@pytest.mark.parametrize("data_set", ORACLE_SETS)
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_counts_match_sql(spark, name, data_set):
    job, sql = ORDERED[name]
    folder = data_dir(data_set)
    assert_rows_match(job(spark, folder).collect(), duck_rows(folder, sql), ordered=True)


@pytest.mark.parametrize("data_set", ORACLE_SETS)
@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_unordered_counts_match_sql(spark, name, data_set):
    job, sql = UNORDERED[name]
    folder = data_dir(data_set)
    assert_rows_match(job(spark, folder).collect(), duck_rows(folder, sql))


@pytest.mark.parametrize("data_set", ORACLE_SETS)
def test_normalized_counts_match_brute_force(spark, data_set):
    counts = Counter(t for v in lines_of(data_set) for t in NON_WORD.split(v.lower()))
    want = Counter((label(w), c) for w, c in counts.items() if label(w))
    got = X.word_count_normalized(spark, data_dir(data_set)).collect()
    assert Counter((r.word, r["count"]) for r in got) == want
    ordered = [(r.word, r["count"]) for r in X.word_count_sorted(spark, data_dir(data_set)).collect()]
    assert ordered == sorted(want.elements(), key=lambda wc: (wc[1], wc[0].encode("utf-8")))


@pytest.mark.parametrize("data_set", ORACLE_SETS)
def test_whitespace_counts_match_brute_force(spark, data_set):
    counts = Counter(t for v in lines_of(data_set) for t in ws_tokens(v))
    got = {r.word: r["count"] for r in X.word_count_case_sensitive(spark, data_dir(data_set)).collect()}
    assert got == dict(counts)


def test_approx_top_words_within_bound(spark):
    counts = Counter(t for v in lines_of("sf0.01") for t in ws_tokens(v))
    total = sum(counts.values())
    got = X.approx_top_words(spark, data_dir("sf0.01")).collect()
    assert len(got) == 20 and len({r.word for r in got}) == 20
    assert all(abs(r.est_count - counts[r.word]) <= 0.001 * total for r in got)
    c20 = sorted(counts.values(), reverse=True)[19]
    assert {w for w, c in counts.items() if c >= c20 + 0.002 * total} <= {r.word for r in got}


def test_tokenizers_on_small_lines(spark):
    # Three lines: punctuation, a blank line, accents and CJK; plus odd spacing.
    rows = ["The cat, the hat.", "", "café caf 東京", "\u3000a b\x1cc  d\t", "Ünïcode_x1 ÉCOLE"]
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    out = df.select(
        whitespace_tokens(F.col("value")).alias("ws"),
        unicode_tokens(F.col("value")).alias("uni"),
        ascii_tokens(F.col("value")).alias("asc"),
    ).collect()
    for v, r in zip(rows, out):
        assert r.ws == ws_tokens(v)
        assert r.uni == NON_WORD.split(v.lower())
        assert r.asc == [t.lower() for t in NON_ASCII_WORD.split(v)]
    assert out[1].asc == [""]


def test_word_count_small_cases(spark, tmp_path):
    rows = ["The cat, the hat.", "", "café caf 東京"]
    folder = tmp_path / "t"
    spark.createDataFrame([(i, "book", i + 1, v) for i, v in enumerate(rows)],
                          "line_id long, source string, line_no int, value string") \
        .write.parquet(str(folder / "book_lines.parquet"))
    f = str(folder)
    raw = sorted((r.word, r["count"]) for r in X.word_count_raw(spark, f).collect())
    assert raw == sorted([("The", 1), ("cat,", 1), ("the", 1), ("hat.", 1), ("caf", 1), ("caf", 1)])
    top = [(r.word, r["count"]) for r in X.top_words(spark, f).collect()]
    assert top == [("", 3), ("caf", 2), ("the", 2), ("cat", 1), ("hat", 1)]
    preview = X.token_preview(spark, f).collect()
    assert [r.word for r in preview] == ["The", "cat,", "the", "hat.", "café", "caf", "東京"]
    assert {r.n_tokens for r in preview} == {7}


def test_token_count_agrees_with_split(spark):
    from tallyframe.functions.tokens import has_whitespace_token, whitespace_token_count

    # Odd spacing made up for the test: leading, trailing, mixed separators.
    rows = ["", " ", "a", " a  b ", "\u3000x\x1cy\u2028z\t", "\xa0\xa0", "\u00e9 \u00fc"]
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    got = df.select(whitespace_token_count(F.col("value")).alias("n"), has_whitespace_token(F.col("value")).alias("h")).collect()
    assert [r.n for r in got] == [len(ws_tokens(v)) for v in rows]
    assert [r.h for r in got] == [bool(ws_tokens(v)) for v in rows]


def _book(spark, tmp_path, rows, name):
    folder = tmp_path / name
    spark.createDataFrame([(i, "book", i + 1, v) for i, v in enumerate(rows)],
                          "line_id long, source string, line_no int, value string") \
        .write.parquet(str(folder / "book_lines.parquet"))
    return str(folder)


def test_frequent_threshold_is_strictly_more_than_ten(spark, tmp_path):
    lines = ["The cat, the hat.", "", "café caf 東京"]
    ten = X.word_count_frequent(spark, _book(spark, tmp_path, lines * 10, "ten")).collect()
    assert ten == []
    eleven = [(r.word, r["count"]) for r in X.word_count_frequent(spark, _book(spark, tmp_path, lines * 11, "eleven")).collect()]
    assert sorted(eleven) == sorted([("", 11), ("The", 11), ("caf", 11), ("caf", 11), ("cat,", 11), ("hat.", 11), ("the", 11)])


def test_normalized_counts_small(spark, tmp_path):
    f = _book(spark, tmp_path, ["The cat, the hat.", "", "café caf 東京"], "small")
    got = sorted((r.word, r["count"]) for r in X.word_count_normalized(spark, f).collect())
    assert got == [("caf", 1), ("caf", 1), ("cat", 1), ("hat", 1), ("the", 2)]
    ordered = [(r.word, r["count"]) for r in X.word_count_sorted(spark, f).collect()]
    assert ordered[-1] == ("the", 2) and sorted(ordered) == got
