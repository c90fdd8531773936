"""Differences of table versions and the stored copy, with nulls, copies and a stopped update."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from supplyscope.operators.versions import changes, read_copy, sync_versions, update_copy

SCHEMA = "k int, s string, v int"
OLD = [(1, "a", 1), (1, "a", 1), (2, "a", None), (3, "A", 3), (None, None, 4), (5, "x", 5), (6, "y", 6)]
NEW = [(1, "a", 1), (2, "a", None), (3, "a", 3), (None, None, 7), (5, "x", 5), (7, "z", 7), (7, "z", 7)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changes_of_both_directions(spark):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    expected = [(1, "a", "recounted", 2, 1), (3, "A", "removed", 1, 0), (3, "a", "added", 0, 1), (6, "y", "removed", 1, 0), (7, "z", "added", 0, 2), (None, None, "changed", 1, 1)]
    assert _rows(changes(old, new, ["k", "s"])) == sorted(expected, key=repr)
    swapped = {"added": "removed", "removed": "added"}
    assert _rows(changes(new, old, ["k", "s"])) == sorted([(k, s, swapped.get(c, c), n, o) for k, s, c, o, n in expected], key=repr)
    assert changes(old, old.repartition(3), ["k", "s"]).isEmpty()
    assert _rows(changes(old.select("k"), new.select("k"), ["k"]))[0] == (1, "recounted", 2, 1)


def test_a_stopped_update_leaves_the_old_copy_and_a_rerun_finishes_it(spark, scratch_dir, monkeypatch):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    root = f"{scratch_dir}/copy"
    assert read_copy(spark, root, old.schema).isEmpty()
    update_copy(old, root, ["k", "s"])
    assert _rows(read_copy(spark, root, old.schema)) == _rows(old)

    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if "/versions/" in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(type(new.write), "parquet", stopping)
    with pytest.raises(RuntimeError):
        sync_versions(old, new, ["k", "s"], root)
    assert _rows(read_copy(spark, root, old.schema)) == _rows(old)
    monkeypatch.undo()
    for _ in range(2):
        assert sync_versions(old, new, ["k", "s"], root).count() == 6
        assert _rows(read_copy(spark, root, new.schema)) == _rows(new)
    update_copy(new.where("false"), root, ["k", "s"])
    assert read_copy(spark, root, new.schema).isEmpty()
