"""File readers and writers: round trips through text, delimited and lookup files."""

from __future__ import annotations

import pytest

from tallyframe.sources.files import read_delimited, write_sorted_delimited
from tallyframe.sources.records import parse_records, query, read_lookup
from tallyframe.sources.text import read_text_lines


def test_parse_records_strict_and_lenient(spark):
    # Lines made up for the test: one good, one bad number, one short.
    lines = spark.createDataFrame([("0,Ada,13,10",), ("1,Bo,x,15",), ("2,Cy",)], "value string")
    fields = [("id", "long"), ("name", "string"), ("age", "int"), ("friends", "int")]
    lenient = [tuple(r) for r in parse_records(lines, fields, strict=False).collect()]
    assert lenient == [(0, "Ada", 13, 10), (1, "Bo", None, 15), (2, "Cy", None, None)]
    with pytest.raises(Exception):
        parse_records(lines, fields, strict=True).collect()


def test_parse_records_on_whitespace(spark):
    # A rating line made up for the test, with uneven whitespace.
    lines = spark.createDataFrame([("  196\t242  3 881250949 ",)], "value string")
    fields = [("user_id", "long"), ("item_id", "long"), ("rating", "int"), ("ts", "long")]
    assert [tuple(r) for r in parse_records(lines, fields, sep=None).collect()] == [(196, 242, 3, 881250949)]


def test_read_lookup_latin1_last_duplicate_wins(spark, tmp_path):
    # Titles made up for the test, in Latin-1, with a quote and a repeated id.
    text = '10|Old|x\n20|"Q" z|x\n10|Caf\xe9|x\n30||x\nbad|Nope|x\n'
    (tmp_path / "items").mkdir()
    (tmp_path / "items" / "titles.item").write_bytes(text.encode("latin-1"))
    got = sorted(tuple(r) for r in read_lookup(spark, str(tmp_path / "items")).collect())
    assert got == [(10, "Café"), (20, '"Q" z'), (30, "")]


def test_query_over_named_views(spark):
    people = spark.createDataFrame([(0, 13, 10), (1, 13, 15), (2, 30, 1)], "id long, age int, friends int")
    out = query(spark, "SELECT id FROM people WHERE age BETWEEN 13 AND 25 ORDER BY friends DESC", cache=True, people=people)
    assert [r.id for r in out.collect()] == [1, 0]


def test_delimited_round_trip_sorted(spark, tmp_path):
    rows = [(2, 5, 1, None), (1, 7, 4, 9), (None, 1, 2, 3), (1, None, 5, 5), (1, 3, 3, 3)]
    df = spark.createDataFrame([("a",) + r for r in rows], "part string, user_id long, item_id long, rating int, ts long")
    path = str(tmp_path / "tsv")
    write_sorted_delimited(df, path, ["part"], ["user_id", "item_id"], ["user_id", "item_id", "rating", "ts"])
    back = read_delimited(spark, path, "user_id long, item_id long, rating int, ts long, part string")
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r[:4])
    assert sorted((tuple(r) for r in back.collect()), key=key) == sorted((r + ("a",) for r in rows), key=key)
    lines = []
    for part in sorted((tmp_path / "tsv" / "part=a").glob("part-*")):
        lines += part.read_text().splitlines()
    assert lines == ["1\t3\t3\t3", "1\t7\t4\t9", "1\t\t5\t5", "2\t5\t1\t", "\t1\t2\t3"]


def test_text_lines_blank_and_repeated(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "dups.txt").write_text("a\n\na\nb", encoding="utf-8")
    got = sorted(tuple(r) for r in read_text_lines(spark, str(tmp_path / "t")).collect())
    assert got == [("dups.txt", 1, "a"), ("dups.txt", 2, ""), ("dups.txt", 3, "a"), ("dups.txt", 4, "b")]


def test_line_numbers_run_on_through_the_parts_of_a_source(spark, tmp_path):
    # Lines made up for the test: one source in several part files, one in a single one.
    rows = [("a.txt", i, f"w{i}" if i % 3 else "") for i in range(1, 301)] + [("007", 1, "x")]
    lines = spark.createDataFrame(rows, "source string, line_no int, value string")
    ranged = lines.repartitionByRange(5, "source", "line_no").sortWithinPartitions("source", "line_no")
    ranged.select("source", "value").write.partitionBy("source").text(str(tmp_path / "t"))
    assert len(list((tmp_path / "t" / "source=a.txt").glob("part-*"))) > 2
    got = sorted(tuple(r) for r in read_text_lines(spark, str(tmp_path / "t"), source_folders=True).collect())
    assert got == sorted(rows)


def test_space_separated_names_keep_quoted_words(spark, tmp_path):
    # Node names made up for the test: quoted, unquoted multi-word, and a slash.
    (tmp_path / "names").mkdir()
    (tmp_path / "names" / "names.txt").write_text('1 "RED FOX"\n2 JAY BIRD\n3 OWL/2\n', encoding="utf-8")
    rows = read_delimited(spark, str(tmp_path / "names"), "id long, name string", sep=" ").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "RED FOX"), (2, "JAY"), (3, "OWL/2")]


def test_line_numbers_with_and_without_broadcast(spark, tmp_path):
    from tallyframe.sources.text import with_line_numbers

    # Lines made up for the test: numbered text, every seventh line blank.
    lines = [f"w{i}" if i % 7 else "" for i in range(30_000)]
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "a.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "t" / "b.txt").write_text("x\ny\n", encoding="utf-8")
    want = sorted([("a.txt", i + 1, v) for i, v in enumerate(lines)] + [("b.txt", 1, "x"), ("b.txt", 2, "y")])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        for limit in (0, 100_000):
            numbered = with_line_numbers(spark.read.text(str(tmp_path / "t")), broadcast_splits=limit)
            assert sorted(tuple(r) for r in numbered.collect()) == want
            plan = numbered._jdf.queryExecution().executedPlan().toString()
            if limit:
                assert "BroadcastHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
