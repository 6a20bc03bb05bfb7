"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import (
    chunk_dedup,
    decontaminate,
    exact_dedup,
    licences,
    line_dedup,
    mixing,
    quality,
    range_coder,
    similarity_join,
    source_divergence,
    token_files,
    warc,
)

TEXTS = "doc_id long, text string, source string, id int, n long, size string"  # the last three clash with inner names


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts with copies, near copies, shared lines, a very long text, and null and empty ones."""
    rng = random.Random(5)
    base = _sentence(rng, 120).split(" ")
    found: list[str | None] = [None, None, "", " \n ", "Hi", "hI", _sentence(rng, 20_000)]
    found += [" ".join(base[:at] + ["other"] + base[at + 1 :]) for at in range(0, 120, 2)]
    found += [_sentence(rng, 60) + "\nShared line \n" + _sentence(rng, 5) for _ in range(40)]
    found += [found[-1].upper(), found[-1]]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, [None, "a", "b", "c"][i % 4], 1, 2, "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, TEXTS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def _lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _shingles(text: str | None) -> frozenset:
    words = _lower(text).split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("buckets", [1, 3, 40])
def test_exact_copies(docs, texts, buckets):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[_lower(text)].append(i)
    wanted = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(row) for row in exact_dedup.exact_copies(docs, buckets=buckets).collect()} == wanted


def test_common_lines(docs, texts):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    counts = Counter(k for text in texts.values() for k in {key(line) for line in (text or "").split("\n")})
    wanted = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        wanted[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert {row[0]: tuple(row)[1:] for row in line_dedup.drop_common_lines(docs, batches=5).collect()} == wanted
    assert any(dropped for _, _, dropped in wanted.values())


def test_near_duplicates(docs, texts):
    sets = {i: _shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for i, x in sets.items():
            for j, y in sets.items():
                if i < j and x and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    groups = similarity_join.near_duplicates(docs)
    assert groups.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint")]
    found = {row[0]: (row[1], row[2]) for row in groups.collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_benchmark_items(spark, docs, texts):
    long_text = texts[6].split(" ")
    items = {1: " ".join(long_text[500:530]), 2: "no such words here at all", 3: None, 4: "too short", 5: texts[7]}
    found = decontaminate.find_test_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    wanted = {
        (i, k)
        for i, text in texts.items()
        for k, item in items.items()
        if len((item or "").split()) >= 5 and len(_shingles(text) & _shingles(item)) >= 0.8 * len(_shingles(item))
    }
    assert {(row.doc_id, row.item_id) for row in found.collect()} == wanted and (6, 1) in wanted


def test_items_too_short_to_search_are_listed(spark):
    items = [(1, "a leak of five words"), (2, " only\tfour words here "), (3, None), (4, "  ")]
    found = decontaminate.too_short_items(spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(2, 4), (3, 0), (4, 0)]


def test_mixture_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs, [3, 1, 2], 1.5).toPandas()
    assert dict(zip(rows["doc_id"], rows["size"])) == {i: len((text or "").split()) for i, text in texts.items()}
    assert (rows["taken"] <= 2 * rows["size"]).all() and rows["copies"].between(0, 2).all()
    per_source = rows.groupby("target").taken.sum()
    # Whole copies miss a target by half the source's longest document at most.
    longest = rows.groupby("target")["size"].max()
    assert ((per_source - per_source.index).abs() <= longest / 2).all()
    assert (per_source - per_source.index).abs().sort_values().iloc[:3].max() <= 2
    assert rows.groupby("source_size").target.first().sum() == pytest.approx(1.5 * rows["size"].sum())


def test_quality_rules_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, _sentence(rng, 30) if i % 3 else _sentence(rng, 30).upper() + "!!!") for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    scores = {row.doc_id: row.score for row in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 602 and all(0 <= score <= 1 for score in scores.values())
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(400, 600))
    unlabelled = quality.score_quality(docs, labels.where("doc_id < 0")).where("score = 0.5")
    assert unlabelled.count() == 602


def test_repeated_passage_is_found_wherever_it_stands(spark):
    rng = random.Random(9)
    passage = _sentence(rng, 70)
    rows = [(i, _sentence(rng, 40 + i) + " " + passage + " " + _sentence(rng, 10)) for i in range(4)]
    rows += [(i, _sentence(rng, 80)) for i in range(4, 12)] + [(12, None), (13, "")]
    found = chunk_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id for row in found} == {0, 1, 2, 3}
    assert {row.doc_id for row in found if not row.is_copy} == {0}
    for row in found:
        assert rows[row.doc_id][1].encode()[row.start : row.stop].decode().strip() in passage


def test_common_phrases_in_earlier_texts_do_not_split_a_first_passage(spark):
    rng = random.Random(11)
    passage = _sentence(rng, 64).split(" ")
    phrases = [" ".join(passage[at : at + 10]) for at in range(4, 60, 16)]
    rows = [(i, f"{_sentence(rng, 9)} {phrase} {_sentence(rng, 9)}") for i, phrase in enumerate(phrases)]
    rows += [(i, f"{_sentence(rng, 30)} {' '.join(passage)} {_sentence(rng, 30)}") for i in (10, 11)]
    found = chunk_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.first_id, row.is_copy) for row in found} == {(10, 10, False), (11, 10, True)}
    assert len(found) == 2 and all(row.words > 40 for row in found)


def test_phrases_of_different_texts_are_no_passage(spark):
    rng = random.Random(12)
    text = _sentence(rng, 72).split(" ")
    phrases = [" ".join(text[at : at + 18]) for at in range(0, 60, 6)]
    rows = [(i, f"{_sentence(rng, 9)} {phrase} {_sentence(rng, 9)}") for i, phrase in enumerate(phrases)]
    rows.append((50, " ".join(text)))
    assert chunk_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []


def test_licences_are_inherited_from_the_nearest_folder(spark):
    # Paths and texts are made up for the test.
    rows = [
        (1, "a/LICENSE", "Project\nReleased under the MIT License."),
        (2, "a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        (3, "a/b/c/x.py", "code"),
        (4, "a/y.py", None),
        (5, "a/b/z.py", "x\nThis work is licensed under the GNU General Public License, version 3."),
        (6, "other/x.py", "the version of this work"),
        (7, None, "code"),
    ]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {row.doc_id: (row.licence, row.inherited_from) for row in found} == {
        1: ("MIT", None), 2: ("Apache-2.0", None), 3: ("Apache-2.0", "a/b"), 4: ("MIT", "a"),
        5: ("GPL-3.0", None), 6: (None, None), 7: (None, None),
    }


def test_reserved_rights_inherit_no_licence(spark):
    # Paths and texts are made up for the test.
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/x.py", "code\nAll rights reserved."),
        (3, "a/y.py", "All rights reserved.\nLicensed under the Apache License, Version 2.0."),
    ]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {row.doc_id: (row.licence, row.inherited_from) for row in found} == {
        1: ("MIT", None), 2: (licences.RESERVED, None), 3: ("Apache-2.0", None)
    }


def test_ordinary_words_in_a_notice_weigh_little(spark):
    # Paths and texts are made up for the test.
    rows = [(i, f"{i}.txt", "This file is the one of many") for i in range(300)]
    rows += [(i, f"{i}.txt", "Released under the MIT License.") for i in range(300, 310)]
    rows.append((400, "x.py", "This file is released under the MIT License."))
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {row.doc_id for row in found.where("licence = 'MIT'").collect()} == {*range(300, 310), 400}


def test_full_licence_texts_and_headers_are_known(spark):
    # Paths, holders and programs are made up for the test.
    full = dict(licences.known_notices()[len(licences.NOTICES) :])
    header = dict(licences.NOTICES[:11])["Apache-2.0"]
    lines = "\n".join("# " + " ".join(header.split(" ")[at : at + 9]) for at in range(0, 99, 9))
    rows = [(i, f"{name}/LICENSE", f"Copyright (c) 2020 Ann Onym\n\n{text}") for i, (name, text) in enumerate(full.items())]
    rows += [(100 + i, f"{name}/x.py", "code") for i, name in enumerate(full)]
    rows.append((200, "y.py", f"# Copyright 2020 Ann Onym\n{lines}\n\nimport os\n" + "print(os.name)\n" * 50))
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {row.path: row.licence for row in found} == {
        **{f"{name}/{file}": name for name in full for file in ("LICENSE", "x.py")}, "y.py": "Apache-2.0"
    }


@pytest.mark.parametrize("count", [1, 255, 256, 257, 9000])
def test_range_coder_round_trip(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.2, count), 49_000)
    words, lanes = range_coder.encode(ids, 49_408)
    assert (range_coder.decode(words, lanes, count, 49_408) == ids).all()


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "tokens"), path, end_id=1)
    found = {row.doc_id: row for row in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()}
    tokenizer, start = token_files.WordTokenizer(path).tokenizer, 0
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        start += len(ids)


def test_every_letter_before_punctuation_gets_the_ids_of_the_tokenizer():
    encoder = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = [chr(code) for code in range(0x20000) if chr(code).isalpha()]
    words = [f"a{letter}{mark}" for letter, mark in zip(letters, itertools.cycle([".", ",", "!)", "'s", "-a"]))]
    words += [f"{letter}." for letter in letters if ord(letter) < 0x3000]
    wanted = [found.ids for found in encoder.tokenizer.encode_batch(words, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(words))] == wanted


def test_workers_remember_words_from_one_task_to_the_next(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame([(i, "quillwort") for i in range(100)], "doc_id long, text string")
    token_files.write_token_files(rows, str(tmp_path / "tokens"), path, end_id=1)

    def known(batches):
        for batch in batches:
            tokenizer = token_files._TOKENIZERS.get(path)
            yield pa.record_batch([pa.array([tokenizer is not None and "quillwort" in tokenizer.known] * len(batch))], ["known"])

    assert spark.range(0, 16, 1, 16).mapInArrow(known, "known boolean").where("known").count() > 0


def test_vocabulary_words_are_cut_at_every_ascii_character_but_letters(spark):
    # Texts made up for the test.
    texts = [f"Ab{chr(code)}\u00c9cD{chr(code)}" for code in range(128)] + ["", " ", "\u0130I\u2028\U0001f600 x", "\\d.^$|"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = {row.text: row.words for row in rows.select("text", source_divergence.words_of(rows.text).alias("words")).collect()}
    lower = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
    assert found == {t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(lower)) for t in texts}


def test_damaged_token_block_is_refused():
    block = bytearray(token_files.pack_block([1], [np.arange(50)], 100))
    block[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.unpack_blocks(bytes(block)))


def test_archives_round_trip(spark, tmp_path):
    long_page = "é\r\n\r\nWARC/1.1\r\n" * 9000  # looks like records and needs several segments
    rows = [(1, "http://a/ü\n", long_page), (2, None, None), (3, "u", ""), (4, "u", "<p>"), (5, "u", long_page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "warc"))
    found = {row.record_id: row for row in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    pick = lambda i: found[f"<urn:page:{i}>"]
    assert len(found) == 5 and pick(1).payload.decode() == long_page and pick(4).payload == b"<p>"
    assert pick(5).refers_to == "<urn:page:1>" and pick(5).payload_bytes == len(long_page.encode())
    assert pick(3).refers_to == "<urn:page:2>" and pick(5).payload_digest == pick(1).payload_digest


def test_missing_segment_is_refused(spark):
    rows = [("o", 1, "response", None, b"ab"), ("o", 3, "continuation", 6, b"ef")]
    schema = "origin string, segment int, type string, total long, block binary"
    parts = spark.createDataFrame(rows, schema).selectExpr("*", "'u' uri", "'d' digest", "null refers_to")
    with pytest.raises(Exception, match="incomplete segments"):
        warc.reassembled(parts).collect()


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_dedup.exact_copies(no_docs),
        line_dedup.drop_common_lines(no_docs, batches=2),
        similarity_join.near_duplicates(no_docs),
        decontaminate.find_test_items(no_docs, items),
        mixing.mix_sources(no_docs, [3, 1, 2], 1.5),
        quality.score_quality(no_docs, labels),
        chunk_dedup.repeated_passages(no_docs),
    ]
    assert [result.count() for result in results] == [0] * 7


def test_signature_trees_lose_no_link_of_a_frequent_shingle(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "LEVELS", (6, 4, 2))
    monkeypatch.setattr(similarity_join, "TREE", 50)
    rng = random.Random(8)
    texts = [_sentence(rng, rng.randint(30, 200)) for _ in range(120)]
    texts += [text.rsplit(" ", 1)[0] + " end" for text in texts[:60]]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rename = similarity_join.FrequentFirst(np.zeros(1 << 17, np.uint8))
    signed = similarity_join._signatures(rows, rename, 80)
    # Texts 0 to 9 are connected with their near copies already.
    members = signed.selectExpr("0L shingle", "id", "n", "0 at", "bits", "if(id BETWEEN 120 AND 129, id - 120, id) component")
    found = {tuple(pair) for pair in similarity_join._open_node_pairs(members, 80).collect()}
    sets = [_shingles(text) for text in texts]
    linked = {
        (i, j)
        for (i, x), (j, y) in itertools.combinations(enumerate(sets), 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    }
    assert len(linked) == 60
    assert {(i, j) for i, j in linked if i >= 10} <= found and not {(i, i + 120) for i in range(10)} & found
    assert len(found) < 1000  # of 16,110 pairs
