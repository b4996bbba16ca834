"""Ranges that fit at least k people, against the laws they promise."""

import random
from collections import Counter
from itertools import combinations

import pytest

from lakeaudit.operators.generalise import generalised_rows, group_people, ranges

COLUMNS = ["a", "b"]


def key(value):
    return (value is not None, value if value is not None else 0)


def check_laws(rows, found, k):
    """``found`` has the members of each group: lists of (person, a, b)."""
    boxes = {}
    for group, members in found.items():
        assert len({m[0] for m in members}) >= k
        boxes[group] = [(min(key(m[i]) for m in members), max(key(m[i]) for m in members)) for i in (1, 2)]
        for i in (1, 2):
            for cut in {key(m[i]) for m in members}:
                sides = [{m[0] for m in members if (key(m[i]) <= cut) == below} for below in (True, False)]
                assert min(map(len, sides)) < k, "could be cut further"
    for one, other in combinations(boxes.values(), 2):
        assert any(x[1] < y[0] or y[1] < x[0] for x, y in zip(one, other))
    assert Counter(m for members in found.values() for m in members) == Counter(rows)


@pytest.mark.parametrize("small", [10_000, 60])
def test_groups_keep_the_laws(spark, small):
    """With ``small`` groups of 60 rows, larger ones are cut by all tasks together."""
    rng = random.Random(small)
    rows = [(f"p{rng.randint(0, 80)}", rng.choice([None, *range(12)]), rng.choice(["", "M", "é", "Z"])) for _ in range(400)]
    rows += [(f"q{i}", 5, "M") for i in range(100)] + rows[:30]
    table = spark.createDataFrame([*rows, (None, 1, "M")], "who string, a int, b string")
    groups = group_people(table, "who", COLUMNS, 5, small)
    found = {}
    for r in groups.collect():
        found.setdefault(r.group, []).extend([(r.person, r.a, r.b)] * r.copies)
    check_laws([(p, a, b) for p, a, b in rows], found, 5)
    boxes = ranges(groups, COLUMNS)
    assert {r.group: (r.row_count, r.person_count) for r in boxes.collect()} == {
        g: (len(m), len({p for p, *_ in m})) for g, m in found.items()}
    stored = generalised_rows(groups, boxes)
    assert stored.columns == ["a_from", "a_to", "b_from", "b_to"] and stored.count() == len(rows)


def test_too_few_people(spark):
    table = spark.createDataFrame([(f"p{i % 4}", i, "x") for i in range(20)], "who string, a int, b string")
    assert group_people(table, "who", COLUMNS, 5).count() == 0
    assert ranges(group_people(table.limit(0), "who", COLUMNS, 5), COLUMNS).count() == 0
