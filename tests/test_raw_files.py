"""Reports from raw text files, on small files made up for the test."""

from __future__ import annotations

from decimal import Decimal

from tallyframe.plans import raw_files


def write(folder, name: str, text: str, encoding: str = "utf-8") -> str:
    (folder / name).mkdir()
    (folder / name / "part.txt").write_bytes(text.encode(encoding))
    return str(folder / name)


def test_customer_totals_skip_bad_fields(spark, tmp_path):
    path = write(tmp_path, "spend", "44,1,0.125\n7,2,10.1\n44,3,x\n,4,5.0\n44,5,1.0\n")
    assert [tuple(r) for r in raw_files.customer_totals(spark, path).collect()] == [(7, Decimal("10.100")), (44, Decimal("1.125"))]


def test_top_films_with_latin1_titles(spark, tmp_path):
    ratings = write(tmp_path, "ratings", "0\t1\t50\t5\t9\n1\t2\t50\t4\t9\n2\t1\t7\t3\t9\n3\t1\t\t3\t9\n")
    titles = write(tmp_path, "titles", "50|Old\n50|Caf\xe9 \"Q\"\n", "latin-1")
    got = [tuple(r) for r in raw_files.top_films(spark, ratings, titles).collect()]
    assert got == [(50, 2, 'Café "Q"'), (7, 1, None)]


def test_lowest_temperatures(spark, tmp_path):
    path = write(tmp_path, "readings", "S1,18000101,TMIN,-75,,,E,\nS1,18000102,TMIN,-148,,,E,\nS1,18000102,TMAX,-200,,,E,\n")
    assert [tuple(r) for r in raw_files.lowest_temperatures(spark, path).collect()] == [("S1", -148.0)]


def test_most_connected(spark, tmp_path):
    lines = write(tmp_path, "lines", "1 2 3\n2 1 \n1 4\nx 1 2 3 4 5\n")
    names = write(tmp_path, "names", '1 "RED FOX"\n2 OWL\n')
    assert [tuple(r) for r in raw_files.most_connected(spark, lines, names).collect()] == [(1, "RED FOX", 3)]
