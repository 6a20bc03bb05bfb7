"""Every step of the corpus pipeline on small tables made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copy string, copies int, Copies_ string, score int, item long"
ITEM = "which of these seven words are part of the secret test item"


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Good prose, near copies of one text, a text with a test item, junk, null and empty texts, and repeated texts."""
    rng = random.Random(8)
    found: list[str | None] = [_prose(rng, 80) for _ in range(60)]
    found += [found[0] + f" {word}" for word in ("one", "two", "three")]
    found += [found[5] + " " + ITEM, None, "", found[7], found[7]]
    found += ["#$ 123 %%% " * rng.randint(5, 30) for _ in range(60)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(not (text or "#").startswith("#"))) for i, text in texts.items() if i % 3 and text is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None, [None, "a", "b"][i % 3], None, "kept", 7, "x", 1, i) for i, text in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def test_steps_keep_all_columns_and_accept_empty_tables(spark, folder, docs):
    for name, step in pipeline.STAGES[:-1]:
        assert step(spark, docs, folder).dtypes == docs.dtypes, name
        assert step(spark, docs.where("false"), folder).collect() == [], name
    assert pipeline.write_tokens(spark, docs.where("false"), folder).collect() == []


def test_junk_goes_and_prose_stays(spark, folder, docs, texts):
    kept = {row.doc_id for row in pipeline.keep_good_texts(spark, docs, folder).collect()}
    assert {i for i, text in texts.items() if text and not text.startswith("#")} <= kept
    assert not {i for i, text in texts.items() if text and text.startswith("#")} & kept


def test_one_of_each_group_stays(spark, folder, docs, texts):
    kept = {row.doc_id for row in pipeline.keep_one_of_near_duplicates(spark, docs, folder).collect()}
    prose = {i for i, text in texts.items() if not text or not text.startswith("#")}
    assert prose - kept == {60, 61, 62, 63, 66, 67}


def test_texts_with_test_items_go(spark, folder, docs, texts):
    assert {row.doc_id for row in pipeline.drop_benchmark_leaks(spark, docs, folder).collect()} == set(texts) - {63}


def test_mixture_repeats_whole_rows(spark, folder, docs):
    rows = pipeline.mix_sources(spark, docs, folder).collect()
    given = {row.doc_id: row for row in docs.collect()}
    assert all(row == given[row.doc_id] for row in rows)
    times = Counter(row.doc_id for row in rows)
    assert set(times.values()) == {1, 2}
    size = lambda row: len((row.text or "").split())
    assert abs(sum(map(size, rows)) / sum(map(size, given.values())) - 1.5) < 0.1


def test_token_files_hold_every_row(spark, folder, docs, texts):
    rows = pipeline.write_tokens(spark, docs.unionByName(docs), folder).collect()
    assert Counter(row.doc_id for row in rows) == dict.fromkeys(texts, 2)
    assert {row.doc_id for row in rows if row.n_tokens == 1} == {i for i, text in texts.items() if not text}
