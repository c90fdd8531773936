"""Relational building blocks against brute-force Python, with one hot group.

Inputs are made up for the tests: a third of the rows share one group key.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from supplyscope.operators.relational import not_in, rows_at_group_min, top_k_per_group, value_frequency


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    data = []
    for i in range(3000):
        g = 0 if i % 3 == 0 else rng.randint(1, 40)
        data.append((i, g, rng.randint(0, 200), None if i % 97 == 0 else rng.randint(0, 5)))
    return data, spark.createDataFrame(data, "id long, g int, v int, k int").repartition(7)


def test_top_k_per_group_matches_brute_force(skewed):
    data, df = skewed
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 5).collect()
    groups = defaultdict(list)
    for row in data:
        groups[row[1]].append(row)
    want = sorted(r for rows in groups.values() for r in sorted(rows, key=lambda r: (-r[2], r[0]))[:5])
    assert sorted(tuple(r) for r in got) == want


def test_rows_at_group_min_keeps_ties(skewed):
    data, df = skewed
    got = sorted(tuple(r) for r in rows_at_group_min(df, ["g"], "v").select("id", "g", "v", "k").collect())
    least = {}
    for _, g, v, _ in data:
        least[g] = min(v, least.get(g, v))
    want = sorted(r for r in data if r[2] == least[r[1]])
    assert got == want


def test_not_in_is_null_aware(spark, skewed):
    data, df = skewed
    values = spark.createDataFrame([(1,), (2,)], "k int")
    got = sorted(r.id for r in not_in(df, "k", values, "k").collect())
    assert got == sorted(r[0] for r in data if r[3] is not None and r[3] not in (1, 2))
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert not_in(df, "k", with_null, "k").count() == 0


def test_value_frequency_counts_null_as_zero(skewed):
    data, df = skewed
    got = {r.k: r["count"] for r in value_frequency(df, "k").collect()}
    want = Counter(r[3] for r in data if r[3] is not None)
    assert got.pop(None) == 0
    assert got == dict(want)
