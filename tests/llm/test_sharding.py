"""Shard placement by the permutation-filled table."""

from __future__ import annotations

from collections import Counter

import pytest

from supplyscope.llm import sharding


def test_shards_own_equal_shares_and_few_slots_move():
    shards = [f"s{i}" for i in range(10)]
    before = sharding.fill_slots(shards, 1009)
    assert set(Counter(before).values()) <= {100, 101}
    after = sharding.fill_slots(shards[:-1], 1009)
    moved = sum(a != b for a, b in zip(before, after) if b != 9 and a != 9)
    assert moved < 1009 * 0.25


def test_rejects_bad_tables():
    with pytest.raises(ValueError):
        sharding.fill_slots(["a", "b"], 10)
    with pytest.raises(ValueError):
        sharding.fill_slots(["a", "a"], 11)


def test_places_every_row_by_its_key(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (None, "x"), (None, "z")], "k long, shard string")
    placed = sharding.place(rows, "k", ["a", "b", "c"], 101)
    got = placed.collect()
    assert placed.columns == ["k", "slot", "shard"] and len(got) == 5
    owner = sharding.fill_slots(["a", "b", "c"], 101)
    for r in got:
        assert r.shard == "abc"[owner[r.slot]]
    assert len({(r.k, r.slot) for r in got}) == 3
    assert sharding.place(rows.limit(0), "k", ["a"], 101).count() == 0
