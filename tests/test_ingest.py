"""Loaders with quarantine: clean rows match DuckDB, and nothing is lost or doubled."""

from __future__ import annotations

import pytest

from tallyframe.operators.quarantine import QUARANTINE, VALID
from tallyframe.plans import ingest as I
from tallyframe.sources.tables import PEOPLE, read_table
from tallyframe.sources.text import read_text_lines

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows

LOADERS = {
    "ratings": (I.load_ratings, I.INGEST_RATINGS_SQL),
    "purchases": (I.load_purchases, I.INGEST_PURCHASES_SQL),
    "readings": (I.load_readings, I.INGEST_READINGS_SQL),
}


@pytest.mark.parametrize("data_set", ORACLE_SETS)
@pytest.mark.parametrize("table", sorted(LOADERS))
def test_loaders_keep_valid_rows_and_quarantine_the_rest(spark, tmp_path, table, data_set):
    load, sql = LOADERS[table]
    folder = data_dir(data_set)
    raw = read_table(spark, folder, table)
    ingested = load(raw, str(tmp_path / table))
    assert_rows_match(ingested.valid.collect(), duck_rows(folder, sql))
    counts = ingested.counts()
    assert counts[VALID] + counts[QUARANTINE] == raw.count()
    assert ingested.quarantine.where("reason IS NULL").count() == 0
    assert ingested.quarantine.count() == counts[QUARANTINE]


@pytest.mark.parametrize("data_set", ORACLE_SETS)
def test_ingest_adjacency_matches_sql(spark, tmp_path, data_set):
    folder = data_dir(data_set)
    edges, quarantined, rejected = I.load_adjacency(spark, read_table(spark, folder, "adjacency"), str(tmp_path / "a"))
    assert_rows_match(edges.collect(), duck_rows(folder, I.INGEST_ADJACENCY_SQL))
    fields = duck_rows(
        folder,
        "WITH l AS (SELECT string_split(trim(value, ' '), ' ') f FROM adjacency WHERE trim(value, ' ') <> '') "
        "SELECT coalesce(sum(len(f) - 1), 0) FROM l WHERE regexp_full_match(f[1], '[+-]?[0-9]+') "
        "AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL",
    )[0][0]
    assert rejected == fields - edges.count()
    bad = duck_rows(
        folder,
        "SELECT count(*) FROM adjacency WHERE trim(value, ' ') <> '' AND NOT coalesce("
        "regexp_full_match(string_split(trim(value, ' '), ' ')[1], '[+-]?[0-9]+') "
        "AND TRY_CAST(string_split(trim(value, ' '), ' ')[1] AS BIGINT) IS NOT NULL, false)",
    )[0][0]
    assert quarantined.count() == bad


def test_people_csv_round_trip(spark, tmp_path):
    # Names with a comma, quotes, an apostrophe, spaces and non-ASCII; an empty
    # name, a null name and rows with missing numbers.
    rows = [
        (0, "Ada, Jr.", 33, 10),
        (1, 'Bo "B"', 13, 15),
        (2, "  Zoë  ", 21, 7),
        (3, "O'Neil", None, 9),
        (4, "", 26, None),
        (5, None, 12, 1),
        (6, "Émile-Jean", 150, 499),
        (7, "Two\nLines", 40, 3),
    ]
    people = spark.createDataFrame(rows, PEOPLE)
    csv = str(tmp_path / "people_csv")
    (people.coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(csv))
    ingested = I.ingest_people_csv(spark, csv, str(tmp_path / "people_out"))
    assert sorted(tuple(r) for r in ingested.valid.collect()) == sorted(
        r for r in rows if None not in (r[0], r[2], r[3]))
    assert sorted(r.person_id for r in ingested.quarantine.collect()) == [3, 4]
    assert ingested.counts() == {"valid": 6, "quarantine": 2}


def test_text_lines_keep_order_across_many_splits(spark, tmp_path):
    # A file large enough to be read as several splits, plus a small one.
    big = [f"line {i}" if i % 5 else "" for i in range(60_000)]
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "big.txt").write_text("\n".join(big) + "\n", encoding="utf-8")
    (tmp_path / "books" / "small.txt").write_text("é\n\n  x  \n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_text_lines(spark, str(tmp_path / "books"))
        got = sorted((r.source, r.line_no, r.value) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted([("big.txt", i + 1, v) for i, v in enumerate(big)]
                  + [("small.txt", 1, "é"), ("small.txt", 2, ""), ("small.txt", 3, "  x  ")])
    assert got == want


def test_counts_are_written_beside_the_table(spark, tmp_path):
    # People made up for the test.
    (tmp_path / "people.csv").write_text("person_id,name,age,friends\n1,Ada,30,4\n2,Bo,,5\n3,Cy,20,6\n")
    I.ingest_people_csv(spark, str(tmp_path / "people.csv"), str(tmp_path / "people"))
    counts = spark.read.parquet(str(tmp_path / "people-counts")).collect()
    assert {tuple(r) for r in counts} == {("valid", 2), ("quarantine", 1)}
