"""Property tests: tokenizers against Python's regex, folds partition the input, repartitioning changes nothing."""

from __future__ import annotations

import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.tokens import ascii_tokens, unicode_tokens, whitespace_tokens
from tallyframe.plans import splits as K
from tallyframe.sources.tables import RATINGS

WS = re.compile("[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NON_WORD = regex.compile(r"[^\p{L}\p{N}_]+")

# Text drawn from letters of several scripts, digits, punctuation and every
# kind of whitespace the tokenizers treat specially.
ALPHABET = st.sampled_from(
    list("aZ\u00e9\u6771\u03a9\u0436" + "9_,.'-!") + ["\u0301", "\t", " ", "\xa0", "\u3000", "\x1c", "\u2009", "\u200b", "\n"]
)
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokenizers_agree_with_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = df.select(
        whitespace_tokens(F.col("value")).alias("ws"),
        unicode_tokens(F.col("value")).alias("uni"),
        ascii_tokens(F.col("value")).alias("asc"),
    ).collect()
    for v, r in zip(lines, rows):
        assert r.ws == [t for t in WS.split(v) if t]
        assert r.uni == NON_WORD.split(v.lower())
        assert r.asc == [t.lower() for t in re.split(r"[^A-Za-z0-9_]+", v)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    positions=st.sets(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
)
def test_folds_partition_the_rows_under_any_partitioning(spark, positions, parts):
    rows = [(p, p % 5, p % 11, 3, p) for p in sorted(positions)]
    df = spark.createDataFrame(rows, RATINGS).repartition(parts)
    folded = K.kfold(df).select("rating_pos", "fold", "split").collect()
    n = len(rows)
    assert len(folded) == 5 * n
    tests = sorted((r.rating_pos, r.fold) for r in folded if r.split == "test")
    assert sorted(p for p, _ in tests) == sorted(positions)
    order = {p: i for i, p in enumerate(sorted(positions))}
    assert all(fold == i * 5 // n + 1 for p, fold in tests for i in [order[p]])
