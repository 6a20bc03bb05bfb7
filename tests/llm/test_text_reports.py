"""Rearranged texts, languages and source vocabularies against plain Python, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import fill_in_middle, language_id, source_divergence

# The last columns clash with names that the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, id int, n string, form int, label string, total int, word string"
EXTRA = (1, "x", 2, "y", 3, "z")
LETTERS = {"aa": "abcdeé", "bb": "abxyzß", "cc": "жзиклм"}


def _text(rng: random.Random, lang: str, words: int) -> str:
    made = ["".join(rng.choices(LETTERS[lang], k=rng.randint(1, 3))) for _ in range(words)]
    return "".join(word + rng.choice(["\n", " ", " ", ". "]) for word in made)


@pytest.fixture(scope="module")
def texts() -> dict[int, tuple]:
    """(text, lang, source) by id: three languages, with copies, odd texts, nulls and a very long text."""
    rng = random.Random(11)
    found = [(_text(rng, lang := rng.choice("aab") * 2, rng.randint(1, 60)), lang, rng.choice("sstu")) for _ in range(300)]
    found += [(_text(rng, "cc", 30), "cc", "s") for _ in range(30)]
    found += [(None, "aa", "s"), ("", "aa", None), ("\n\n", None, "s"), ("12 %\n", "bb", "empty"), ("a <P> b\nc", "aa", "t")]
    found += [(found[0][0].upper(), "aa", "s"), found[0], found[0], ("no end of line", "dd", "only")]
    found += [(_text(rng, "aa", 1_500_000), "aa", "u")]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, *row, *EXTRA) for i, row in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_cut_texts(docs, texts):
    made = fill_in_middle.fill_in_middle(docs, percent=90)
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    found = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256), F.sha2(restored, 256))
    wanted = set()
    for i, (text, _, _) in texts.items():
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = _sha(f"7:{i}")
        draws = [int(digest[8 * place : 8 * place + 8], 16) for place in range(4)]
        first, last = sorted(draw % (len(lines) + 1) for draw in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:last], lines[last:]))
        if not text or "<P>" in text or draws[2] % 100 >= 90:
            row = "plain", None, None, _sha(text)
        elif draws[3] % 100 < 50:
            row = "spm", len(prefix), len(middle), _sha(f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            row = "psm", len(prefix), len(middle), _sha(f"<P>{prefix}<S>{suffix}<M>{middle}")
        wanted.add((i, len(lines), *row, _sha(text)))
    assert {tuple(row) for row in found.collect()} == wanted
    assert {row[2] for row in wanted} == {"plain", "psm", "spm"}


def test_chunk_counts_forget_old_chunks_but_stay_right():
    counts = fill_in_middle.ChunkCounts(limit=10)
    for _ in range(2):
        for chunk in (b"a\n\nb", "é\n".encode(), b"123456789", b""):
            assert counts.of(chunk) == (chunk.count(b"\n"), len(chunk.decode()))
        assert counts.held <= 10


def test_languages(docs, texts):
    model = language_id.fit_languages(docs.where("doc_id % 3 > 0"))
    assert model.languages == ["aa", "bb", "cc", "dd"]
    found = {row.doc_id: row for row in language_id.predict_languages(docs, model).collect()}
    assert set(found) == set(texts)
    for i, (text, _, _) in texts.items():
        unknown = not text or not any(c.isalpha() for c in text)
        assert (found[i].lang_pred == "und") == unknown
        assert 0 <= found[i].score <= 1
    held_out = [i for i, (text, lang, _) in texts.items() if i % 3 == 0 and lang and text and len(text) > 60]
    right = [found[i].lang_pred == texts[i][1] for i in held_out]
    assert sum(right) / len(right) > 0.97
    assert abs(sum(found[i].score for i in held_out) / len(held_out) - sum(right) / len(right)) < 0.1
    copies = [i for i, row in texts.items() if row == texts[0]]
    assert len(copies) == 3 and len({(found[i].lang_pred, found[i].score) for i in copies}) == 1


def test_grams_and_frequencies_are_those_of_each_text_alone(docs, texts):
    few = {i: text for i, (text, _, _) in texts.items() if text and i % 20 == 0}
    alone = {}
    for i, text in few.items():
        codes = language_id._LOWER[[ord(c) for c in text]]
        alone[i] = set()
        for start in range(len(codes)):
            for gram in language_id.gram_buckets(codes[start : start + 3], [0, min(3, len(codes) - start)]):
                alone[i].add(int(gram[0]))
    frequencies, count = language_id._document_frequencies(docs.where(F.col("doc_id").isin(list(few))))
    wanted = Counter(bucket for buckets in alone.values() for bucket in buckets)
    assert count == len(few)
    assert {i: int(n) for i, n in enumerate(frequencies) if n} == wanted


@pytest.mark.parametrize("min_docs", [2, 10])
def test_source_divergence(docs, texts, min_docs):
    in_group, held_by = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in texts.values():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        in_group[lang or "", source or ""].update(words)
        held_by[lang or ""].update(set(words))
    wanted = set()
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    ranked = lambda found: enumerate(sorted((-value, item.encode(), item) for item, value in found.items()), 1)
    for lang, held in held_by.items():
        kept = [word for word, number in held.items() if number >= min_docs]

        def shares(counts):
            total = sum(counts[word] for word in kept)
            return {word: 1 + 10**9 * (counts[word] + 2) // (total + 2 * len(kept)) for word in kept}

        counts = {source: in_group[lang, source] for of, source in in_group if of == lang}
        p = {source: shares(found) for source, found in counts.items()}
        q = shares(sum(counts.values(), Counter()))
        for source in counts:
            apart = {other: sum(distance(p[source][w], p[other][w]) for w in kept) for other in counts if other != source}
            wanted |= {(lang, source, "pair", item, -value, place) for place, (value, _, item) in ranked(apart)}
            typical = {w: distance(p[source][w], q[w]) for w in kept if counts[source][w] and p[source][w] > q[w]}
            wanted |= {(lang, source, "term", item, -value, place) for place, (value, _, item) in ranked(typical) if place <= 10}
    found = source_divergence.source_divergence(docs, min_docs=min_docs)
    assert [kind for _, kind in found.dtypes] == ["string"] * 4 + ["bigint", "int"]
    assert {tuple(row) for row in found.collect()} == wanted


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert fill_in_middle.fill_in_middle(none).collect() == []
    assert source_divergence.source_divergence(none).collect() == []
    assert language_id.fit_languages(none) is None
    assert language_id.predict_languages(none, None).collect() == []
    assert {row.lang_pred for row in language_id.predict_languages(docs.limit(5), None).collect()} == {"und"}
