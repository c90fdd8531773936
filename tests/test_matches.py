"""Orders and lines matched as both arrive: the result does not depend on order, batches, copies or restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from supplyscope import jobs
from supplyscope.sources.schemas import PURCHASE, PURCHASE_LINE
from supplyscope.streaming import plain_sql
from supplyscope.streaming.matches import MatchStore, read_late_arrivals, read_order_line_match, start_order_line_match
from tests.support import assert_same_rows, dataset_dir, duck_for


def _arrive(folder: str, table: str, wave: int, waves: int = 2, files: int = 2) -> None:
    """Write one wave of a shuffled table, a tenth of it twice, as new files."""
    rows = pq.read_table(os.path.join(dataset_dir("sf0.001"), f"{table}.parquet"))
    random = np.random.default_rng(3)
    dealt = np.concatenate([random.permutation(rows.num_rows), random.choice(rows.num_rows, rows.num_rows // 10)])
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(np.array_split(np.array_split(dealt, waves)[wave], files)):
        pq.write_table(rows.take(part), os.path.join(folder, f"{wave}-{i}.parquet"))


@pytest.mark.parametrize("delay, files_per_batch", [(30, 1), (100_000, None)])
def test_result_is_that_of_the_whole_tables(spark, scratch_dir, delay, files_per_batch):
    orders, lines, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("orders", "lines", "out", "checkpoint"))
    for wave in range(2):
        # Lines of the first wave come before half of the orders.
        _arrive(orders, "purchase", wave)
        _arrive(lines, "purchase_line", wave)
        start_order_line_match(spark, orders, lines, out, checkpoint, delay, files_per_batch).awaitTermination()
    found = read_order_line_match(spark, out)
    expected = duck_for("sf0.001").execute(plain_sql("streaming_order_line_match"))
    assert_same_rows([tuple(r) for r in found.collect()], expected.fetchall())
    assert (read_late_arrivals(spark, out).count() > 0) == (delay == 30)


def _order(key: int, day: str) -> dict:
    return {"o_orderkey": key, "o_custkey": key * 10, "o_orderdate": dt.date.fromisoformat(day)}


def _line(key: int, number: int, day: str) -> dict:
    cost = {"l_extendedprice": Decimal(100), "l_discount": Decimal("0.10")}
    return {"l_orderkey": key, "l_linenumber": number, "l_shipdate": dt.date.fromisoformat(day), **cost}


def test_rows_wait_are_set_aside_and_still_count_when_late(spark, scratch_dir):
    """Hand-made arrivals, one batch each, with ten days allowed."""
    orders, lines, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("orders", "lines", "out", "checkpoint"))
    batches = [
        ([_order(1, "2000-01-01"), _order(2, "2000-01-01")], [_line(3, 1, "2000-01-05")]),
        ([_order(3, "2000-01-04")], [_line(1, 1, "2000-01-06"), _line(9, 1, "2000-01-06")]),
        ([], [_line(1, 2, "2000-03-01")]),  # everything older than 20 February is set aside
        ([], [_line(2, 1, "2000-01-02"), _line(1, 1, "2000-01-06")]),  # late, the second one a copy
    ]
    waiting = []
    for new_orders, new_lines in batches:
        for folder, rows, schema in ((orders, new_orders, PURCHASE), (lines, new_lines, PURCHASE_LINE)):
            full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
            spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)
        start_order_line_match(spark, orders, lines, out, checkpoint, 10).awaitTermination()
        store = MatchStore(out)
        now = store.rows(spark).where(f"outcome = 'waiting' and batch_id = {store.last_batch(spark)}")
        waiting.append({(r["is_line"], r["order_key"]) for r in now.collect()})
    assert waiting[1] == {(False, 1), (False, 2), (False, 3), (True, 9)}
    assert waiting[2] == waiting[3] == set()

    found = {(r["order_key"], r["line_number"]): (r["status"], r["o_custkey"]) for r in read_order_line_match(spark, out).collect()}
    assert found == {
        (1, 1): ("matched", 10),
        (1, 2): ("matched", 10),
        (2, 1): ("matched", 20),
        (3, 1): ("matched", 30),
        (9, 1): ("no order", None),
    }
    late = read_late_arrivals(spark, out).collect()
    assert {(r["order_key"], r["line_number"]) for r in late} == {(2, 1), (1, 1)}


def test_nothing_has_arrived(spark, scratch_dir):
    assert read_order_line_match(spark, os.path.join(scratch_dir, "none")).count() == 0
    assert read_late_arrivals(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_job_matches_the_tables_of_a_folder(spark):
    found = jobs.streaming_order_line_match(spark, dataset_dir("odd"))
    expected = duck_for("odd").execute(plain_sql("streaming_order_line_match"))
    assert_same_rows([tuple(r) for r in found.collect()], expected.fetchall())
