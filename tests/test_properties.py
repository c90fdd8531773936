"""Consistency between each all-at-once report and its one-slice report, and invariants."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from supplyscope.plans import customers, fulfilment, revenue, sourcing
from tests.support import tables_for

DATASETS = ["sf0.01", "odd"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(params=DATASETS)
def t(spark, request):
    return tables_for(spark, request.param)


def _some(df, column, n=3):
    values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
    return values[:: max(1, len(values) // n)][:n]


def test_order_count_distribution_covers_every_buyer_key(t):
    total = t.buyer.select("c_custkey").distinct().count()
    assert customers.order_count_distribution(t).agg(F.sum("custdist")).first()[0] == total


def test_market_shares_are_fractions_that_add_up(t):
    grid = revenue.market_share_all_nations(t).collect()
    assert grid
    sums: dict = {}
    for r in grid:
        if r.mkt_share is not None:
            assert -1e-12 <= r.mkt_share <= 1 + 1e-12
            sums[(r.r_name, r.o_year)] = sums.get((r.r_name, r.o_year), 0.0) + r.mkt_share
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.values())


def test_market_share_is_one_nation_of_the_grid(t):
    grid = revenue.market_share_all_nations(t)
    for region, nation in grid.select("r_name", "n_name").distinct().orderBy("r_name", "n_name").limit(3).collect():
        one = {r.o_year: r.mkt_share for r in revenue.market_share(t, nation=nation, region=region).collect()}
        part = {
            r.o_year: r.mkt_share
            for r in grid.where((F.col("r_name") == region) & (F.col("n_name") == nation)).collect()
        }
        assert one.keys() == part.keys()
        assert all(math.isclose(one[y], part[y], abs_tol=1e-12) for y in one)


def test_promo_share_is_a_percentage_and_matches_each_month(t):
    monthly = revenue.promo_revenue_share_monthly(t)
    assert all(0 <= r.promo_revenue <= 100 for r in monthly.collect() if r.promo_revenue is not None)
    for month in _some(monthly, "ship_month"):
        want = monthly.where(F.col("ship_month") == month).first().promo_revenue
        got = revenue.promo_revenue_share(t, start=month, months=1).first().promo_revenue
        assert math.isclose(got, want, rel_tol=1e-12)


def test_late_orders_by_quarter_match_each_quarter(t):
    by_quarter = fulfilment.late_order_priority_by_quarter(t)
    for quarter in _some(by_quarter, "quarter_start"):
        want = rows(by_quarter.where(F.col("quarter_start") == quarter).drop("quarter_start"))
        assert rows(fulfilment.late_order_priority(t, start=quarter, months=3)) == want


def test_lateness_by_year_matches_each_mode_and_year(t):
    by_year = fulfilment.ship_mode_lateness_by_year(t)
    for year, mode in by_year.select("l_year", "l_shipmode").orderBy("l_year", "l_shipmode").limit(3).collect():
        want = rows(by_year.where((F.col("l_year") == year) & (F.col("l_shipmode") == mode)).drop("l_year"))
        got = rows(fulfilment.ship_mode_lateness(t, modes=(mode,), start=dt.date(year, 1, 1), months=12))
        assert got == want


def test_domestic_volume_per_region_and_year(t):
    all_regions = revenue.local_supplier_volume_all_regions(t)
    for region, year in all_regions.select("r_name", "o_year").distinct().orderBy("r_name", "o_year").limit(3).collect():
        want = rows(
            all_regions.where((F.col("r_name") == region) & (F.col("o_year") == year)).select("n_name", "revenue")
        )
        assert rows(revenue.local_supplier_volume(t, region=region, start=dt.date(year, 1, 1), months=12)) == want


def test_trade_matrix_holds_each_pair(t):
    matrix = revenue.nation_trade_matrix(t)
    for supp, cust in matrix.select("supp_nation", "cust_nation").distinct().orderBy("supp_nation", "cust_nation").limit(3).collect():
        want = rows(matrix.where((F.col("supp_nation") == supp) & (F.col("cust_nation") == cust)))
        assert rows(revenue.nation_trade_volume(t, supp, cust)) == want
        both = set(rows(revenue.nation_trade_both_ways(t, supp, cust)))
        assert set(want) <= both


def test_shipping_priority_per_segment(t):
    by_segment = revenue.shipping_priority_by_segment(t)
    for segment in _some(by_segment, "c_mktsegment"):
        want = rows(by_segment.where(F.col("c_mktsegment") == segment).drop("c_mktsegment"))
        assert rows(revenue.shipping_priority(t, segment=segment)) == want


def test_returned_losses_top_of_each_quarter(t):
    by_quarter = customers.returned_item_losses_by_quarter(t)
    for quarter in _some(by_quarter, "quarter_start"):
        ranked = sorted(
            (r.revenue for r in by_quarter.where(F.col("quarter_start") == quarter).collect()),
            key=lambda v: (v is None, -(v or 0)),
        )
        top = [r.revenue for r in customers.returned_item_losses(t, start=quarter, months=3).collect()]
        assert top == ranked[:20]


@pytest.mark.parametrize(
    "all_at_once, one_slice, slice_column",
    [
        (sourcing.important_stock_all_nations, lambda t, n: sourcing.important_stock(t, nation=n), "n_name"),
        (fulfilment.sole_late_suppliers_all_nations, lambda t, n: fulfilment.sole_late_suppliers(t, nation=n), "n_name"),
        (sourcing.excess_stock_suppliers_all_nations, lambda t, n: sourcing.excess_stock_suppliers(t, nation=n), "n_name"),
        (sourcing.min_cost_supplier_all_regions, lambda t, r: sourcing.min_cost_supplier(t, region=r), "r_name"),
    ],
    ids=["important_stock", "sole_late_suppliers", "excess_stock", "min_cost_supplier"],
)
def test_all_at_once_reports_hold_each_slice(t, all_at_once, one_slice, slice_column):
    whole = all_at_once(t)
    slices = _some(whole, slice_column)
    assert slices
    for value in slices:
        want = rows(whole.where(F.col(slice_column) == value).drop(slice_column))
        assert rows(one_slice(t, value)) == want
