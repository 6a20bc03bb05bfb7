"""Frequent product sets and phrase search against plain Python, and people above their age's mean."""

from __future__ import annotations

import re
from collections import defaultdict
from math import isclose, prod

import pytest

from tallyframe.plans import people, phrases
from tallyframe.sources.tables import BOOK_LINES

from conftest import ORACLE_SETS, assert_rows_match, data_dir, duck_rows


def frequent(rows, percent: int) -> dict[tuple, tuple[int, float]]:
    """All frequent sets, by growing them one product at a time."""
    held = defaultdict(set)
    for customer, item in rows:
        held[item].add(customer)
    n = len({customer for customer, _ in rows})
    enough = lambda customers: len(customers) >= 2 and 100 * len(customers) >= percent * n
    single = {item: customers for item, customers in held.items() if enough(customers)}
    level, found = {(item,): customers for item, customers in single.items()}, {}
    while level:
        larger = {}
        for items, customers in level.items():
            for item, others in single.items():
                if item > items[-1] and enough(customers & others):
                    larger[*items, item] = customers & others
        found |= {items: (len(c), len(c) / n / prod(len(single[i]) / n for i in items)) for items, c in larger.items()}
        level = larger
    return found


def same_sets(found, wanted) -> bool:
    rows = {tuple(row["items"]): (row.n_customers, row.lift) for row in found}
    return set(rows) == set(wanted) and all(rows[k][0] == n and isclose(rows[k][1], lift) for k, (n, lift) in wanted.items())


def places(lines, wanted: set[str]) -> set[tuple]:
    """Occurrences of the phrases, by walking through every source."""
    books = defaultdict(list)
    for line_id, source, _, value in sorted(lines):
        words = [word for word in re.split(r"\W+", value.lower()) if word]
        books[source] += [(word, line_id, number) for number, word in enumerate(words, 1)]
    found = set()
    for source, words in books.items():
        text = [word for word, _, _ in words]
        for phrase in wanted:
            parts = phrase.split(" ")
            for at in range(len(text) - len(parts) + 1):
                if text[at : at + len(parts)] == parts:
                    found.add((phrase, source, *words[at][1:]))
    return found


def test_phrases_cross_lines_and_overlap(spark, tmp_path):
    lines = [
        (1, "a", 1, "The end."), (2, "b", 1, "the"), (3, "a", 2, "--"), (4, "a", 3, "THE"), (5, "b", 2, ""), (6, "b", 3, "end the End"),
        (7, "a", 4, "end, the; end of chapter 12"), (8, "c", 1, "na na na na"), (9, "a", 5, "Chapter\t1"),
    ]
    index = phrases.write_index(spark.createDataFrame(lines, BOOK_LINES), str(tmp_path / "index"))
    wanted = ["the end", "chapter 1", "na na na", "end of chapter 12 chapter 1", "missing words", "the end", "na", ""]
    found = phrases.find_phrases(index, spark.createDataFrame([(p,) for p in wanted], "phrase string"))
    assert sorted(tuple(row) for row in found.collect()) == sorted(places(lines, set(wanted) - {""}))
    assert {row.phrase for row in phrases.opening_phrases(index).collect()} == {"the end the", "na na na"}


@pytest.mark.parametrize("name", ORACLE_SETS)
def test_every_book_holds_its_opening(spark, name):
    found = phrases.phrase_search(spark, data_dir(name)).collect()
    assert len({(row.phrase, row.line_id, row.word_no) for row in found}) == len(found)
    lines = duck_rows(data_dir(name), "SELECT line_id, source, line_no, value FROM book_lines")
    assert {tuple(row) for row in found} == places(lines, {row.phrase for row in found} | set(phrases.PHRASES))
    assert {row.source for row in found} >= {line[1] for line in lines if len(line[3].split()) > 6}


@pytest.mark.parametrize("name", ORACLE_SETS)
def test_people_above_age_mean(spark, name):
    folder = data_dir(name)
    assert_rows_match(people.people_above_age_mean(spark, folder).collect(), duck_rows(folder, people.PEOPLE_ABOVE_AGE_MEAN_SQL))
    assert spark.catalog.isCached("people_with_friends")
