"""Likely misspellings against a comparison of every pair of names."""

import random
from collections import Counter

import pytest

from saleslens.plans import run
from saleslens.plans.spellings import NAME_COLUMNS, likely_misspellings
from tests.conftest import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def brute_force(rows, max_distance, min_ratio):
    found = set()
    for i, column in enumerate(NAME_COLUMNS):
        counts = Counter(r[i] for r in rows if r[i] is not None)
        for name, n in counts.items():
            near = [(d, -m, form) for form, m in counts.items() if m >= min_ratio * n and name != form and (d := distance(name, form)) <= max_distance]
            if near:
                d, m, form = min(near)
                found.add((column, name, form, d, n, -m))
    return found


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_misspellings_equal_all_pairs(spark, max_distance):
    rng = random.Random(max_distance)
    names = ["Café Town", "Lake View", "Lake  View", "A", "", "Hill", "Hilltop Gardens 😀"]
    rows = []
    for _ in range(1500):
        name = list(rng.choice(names))
        for _ in range(rng.choice([0] * 20 + [1, 2, 3])):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "é", "l", "😀"])
        rows.append(("".join(name), rng.choice([None, "Hill", "Hall", "Hills"] + ["Hill"] * 40)))
    t = spark.createDataFrame(rows, "Micro_Market string, Builder string")
    got = [tuple(r) for r in likely_misspellings(t, max_distance, 5).collect()]
    assert len(got) > 5 and len(got) == len(set(got))
    assert set(got) == brute_force(rows, max_distance, 5)


def test_misspellings_of_the_sales(spark):
    for folder in ("sf0.01", "odd"):
        rows = [tuple(r) for r in run.curated(spark, data_dir(folder), fills=()).select(*NAME_COLUMNS).collect()]
        got = {tuple(r) for r in run.likely_misspellings(spark, data_dir(folder)).collect()}
        assert got == brute_force(rows, 2, 10)
