"""Streaming jobs: redelivered copies, restarts and batch sizes do not change results.

Arrivals are the order lines of the smallest data set, shuffled, with about a
tenth of them delivered a second time, written as separate files in two waves
with a restart in between.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from supplyscope.plans.fulfilment import late_receipt_counts
from supplyscope.sources.catalog import load_tables
from supplyscope.streaming import lines as streams
from supplyscope.streaming.lines import order_revenue_aggregate
from tests.support import dataset_dir


def _write_arrivals(folder: str, first_wave: bool, files: int = 6, seed: int = 7) -> None:
    table = pq.read_table(os.path.join(dataset_dir("sf0.001"), "purchase_line.parquet"))
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    copies = rng.choice(table.num_rows, size=table.num_rows // 10, replace=False)
    idx = np.concatenate([order, copies])
    chunks = np.array_split(idx, files)
    wave = chunks[: files // 2] if first_wave else chunks[files // 2 :]
    offset = 0 if first_wave else files // 2
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(wave):
        pq.write_table(table.take(chunk), os.path.join(folder, f"arrival-{offset + i:03d}.parquet"))


def _distinct_lines(spark):
    return spark.read.parquet(os.path.join(dataset_dir("sf0.001"), "purchase_line.parquet")).distinct()


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "files_per_batch, dedupe_on", [(None, streams.LINE_KEY), (1, streams.LINE_KEY), (2, None)]
)
def test_line_ingest_keeps_one_copy_across_restarts(spark, scratch_dir, files_per_batch, dedupe_on):
    incoming = os.path.join(scratch_dir, "incoming")
    table = os.path.join(scratch_dir, "lines")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for first in (True, False):
        _write_arrivals(incoming, first)
        streams.start_line_ingest(
            spark, incoming, table, checkpoint, dedupe_on=dedupe_on, max_files_per_trigger=files_per_batch
        ).awaitTermination()
    stored = streams.read_line_table(spark, table)
    assert stored.schema == streams.PURCHASE_LINE
    _same(stored, _distinct_lines(spark))
    # a third run with nothing new leaves the table as it is
    streams.start_line_ingest(spark, incoming, table, checkpoint, dedupe_on=dedupe_on).awaitTermination()
    _same(streams.read_line_table(spark, table), _distinct_lines(spark))


@pytest.mark.parametrize("files_per_batch, snapshot_every", [(None, 100), (1, 1), (1, 2)])
def test_order_revenue_independent_of_batches_and_restarts(spark, scratch_dir, files_per_batch, snapshot_every):
    incoming = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "orders")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for first in (True, False):
        _write_arrivals(incoming, first)
        streams.start_order_revenue(
            spark, incoming, out, checkpoint, max_files_per_trigger=files_per_batch, snapshot_every=snapshot_every
        ).awaitTermination()
    if snapshot_every == 1:
        assert os.path.exists(os.path.join(out, "_snapshots", "upto=5", "_SUCCESS"))
    got = streams.read_order_revenue(spark, out)
    want = order_revenue_aggregate(_distinct_lines(spark))
    assert got.columns == ["l_orderkey", "revenue", "line_count"]
    _same(got, want.select(*got.columns))


def test_late_line_counts_update_old_months(spark, scratch_dir):
    t = load_tables(spark, dataset_dir("sf0.001"))
    incoming = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "counts")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    months_after_first = None
    for first in (True, False):
        _write_arrivals(incoming, first)
        streams.start_late_line_counts(spark, t, incoming, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        if first:
            months_after_first = streams.read_late_line_counts(spark, out).collect()
    got = streams.read_late_line_counts(spark, out)
    want = late_receipt_counts(t, _distinct_lines(spark))
    _same(got, want.select(*got.columns))
    # the second wave reached months the first had already reported
    before = {(r.receipt_month, r.l_shipmode): r.high_line_count + r.low_line_count for r in months_after_first}
    after = {(r.receipt_month, r.l_shipmode): r.high_line_count + r.low_line_count for r in got.collect()}
    assert any(after[k] > v for k, v in before.items())


def test_empty_log_reads_as_empty_table(spark, scratch_dir):
    got = streams.read_order_revenue(spark, os.path.join(scratch_dir, "never-written"))
    assert got.count() == 0 and got.schema == streams.ORDER_REVENUE
    assert got.where(F.col("l_orderkey").isNull()).count() == 0
