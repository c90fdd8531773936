"""Plan shape: every report stays in JVM operators, pushes its bounds to the scan
and never pairs rows without a key."""

from __future__ import annotations

import re

import pytest

from supplyscope import jobs
from supplyscope.operators import relational
from supplyscope.plans import revenue
from supplyscope.sources.catalog import tables_from_frames
from tests.support import dataset_dir, tables_for

STORING = ("dedupe_order_tables", "report_suite", "report_requests", "load_order_tables", "order_line_mart", "quarantine_unlinked_orders")
BATCH_JOBS = sorted(name for name in jobs.JOBS if not name.startswith("streaming_") and name not in STORING)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata such as pushed filters in full."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pairing_without_keys_or_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, dataset_dir("sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("shipping_priority", "LessThan(o_orderdate,1995-03-15)"),
        ("shipping_priority", "GreaterThan(l_shipdate,1995-03-15)"),
        ("local_supplier_volume", "GreaterThanOrEqual(o_orderdate,1994-01-01)"),
        ("local_supplier_volume", "LessThan(o_orderdate,1995-01-01)"),
        ("ship_mode_lateness", "LessThan(l_receiptdate,1995-01-01)"),
        ("promo_revenue_share", "LessThan(l_shipdate,1995-10-01)"),
        ("late_order_priority", "LessThan(o_orderdate,1993-10-01)"),
        ("excess_stock_suppliers", "GreaterThanOrEqual(l_shipdate,1994-01-01)"),
        ("nation_trade_volume", "LessThanOrEqual(l_shipdate,1996-12-31)"),
    ],
)
def test_date_bounds_reach_the_scan(spark, name, pushed):
    plan = plan_text(getattr(jobs, name)(spark, dataset_dir("sf0.01")))
    assert pushed in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.shipping_priority(spark, dataset_dir("sf0.01")))
    assert "l_comment" not in plan and "o_comment" not in plan and "c_address" not in plan


@pytest.mark.parametrize("name", ["shipping_priority", "returned_item_losses", "top_part_revenue", "large_volume_orders_top100"])
def test_limits_become_top_k(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, dataset_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    plan = plan_text(revenue.shipping_priority_by_segment(tables_for(spark, "sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_results_do_not_depend_on_partitioning(spark):
    t = tables_for(spark, "sf0.01")
    base = revenue.nation_trade_matrix(t).collect()
    reshaped = tables_from_frames({name: df.repartition(13) for name, df in t.items()})
    assert sorted(map(tuple, revenue.nation_trade_matrix(reshaped).collect())) == sorted(map(tuple, base))


# Their windows run over one row per day, or per range of values, of a group.
DAILY_SUMS = ("last_delivery_before_order", "buyer_active_periods", "possible_double_orders", "provider_transit_load", "product_revenue_concentration")


@pytest.mark.parametrize("name", DAILY_SUMS)
def test_windows_over_days_come_after_a_sum(spark, name):
    """Rows of one buyer, product or provider fold in the map tasks before any window sees them."""
    plan = plan_text(jobs.JOBS[name](spark, dataset_dir("sf0.01")))
    below = plan[plan.index("Window") :]
    assert "HashAggregate" in below[: below.index("Scan parquet")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_windows_are_bounded_per_group(spark, name):
    """A window collects a whole group in one task; every one must sit under a per-group limit or run over sums per day or range."""
    if name in DAILY_SUMS:
        return
    plan = plan_text(getattr(jobs, name)(spark, dataset_dir("sf0.01")))
    if "Window" in plan.replace("WindowGroupLimit", ""):
        assert "WindowGroupLimit" in plan, f"{name} plans an unbounded window"


def planned_without_broadcasts(spark, name: str) -> list[str]:
    """The plan's lines, without column numbers, as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return re.sub(r"#\d+L?", "", plan_text(jobs.JOBS[name](spark, dataset_dir("sf0.01")))).split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


SUMMED_LINES = [
    ("small_quantity_revenue_per_part", "l_partkey, l_quantity"),
    ("excess_stock_suppliers", "l_partkey, l_suppkey"),
    ("excess_stock_suppliers_all_nations", "l_partkey, l_suppkey"),
]


@pytest.mark.parametrize("few", [True, False])
@pytest.mark.parametrize("name, keys", SUMMED_LINES)
def test_lines_are_summed_before_they_are_shuffled(spark, monkeypatch, name, keys, few):
    """Lines of other products go first if few products are wanted; then a partial sum folds a product on very many lines."""
    monkeypatch.setattr(relational, "has_few_rows", lambda df: few)
    lines = planned_without_broadcasts(spark, name)
    scan = next(i for i, text in enumerate(lines) if "Scan parquet" in text and "l_partkey" in text)
    above = [text for text in reversed(lines[:scan]) if "Join" in text or "Aggregate" in text]
    if few:
        assert "BroadcastHashJoin" in above[0] and "LeftSemi" in above[0]
        above = above[1:]
    assert f"HashAggregate(keys=[{keys}]" in above[0] and "partial_sum" in above[0]


@pytest.mark.parametrize("name", ["min_cost_supplier", "min_cost_supplier_top100", "min_cost_supplier_all_regions"])
def test_least_costs_fold_before_they_are_shuffled(spark, name):
    plan = "\n".join(planned_without_broadcasts(spark, name))
    assert "partial_min(ps_supplycost)" in plan and "collect_list" not in plan
