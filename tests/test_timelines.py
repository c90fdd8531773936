"""Reports over time and running totals with hand-made rows: one busy key, equal days and long spans."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from supplyscope.operators.relational import running_totals
from supplyscope.plans import revenue, timelines
from tests.builders import d, line, m, make_tables
from tests.support import tables_for


def _order(key, buyer, date, price=10):
    return {"o_orderkey": key, "o_custkey": buyer, "o_orderdate": date, "o_totalprice": m(price)}


def test_last_delivery_of_a_busy_buyer(spark):
    pick = random.Random(4)
    day = lambda: d("1995-01-01") + dt.timedelta(days=pick.randrange(60))
    orders = [_order(k, 1 if k % 3 == 0 else k % 40, day()) for k in range(300)]
    lines = [line(k, n, l_receiptdate=day() if n else None, l_commitdate=day()) for k in range(305) for n in range(3)]
    found = timelines.last_delivery_before_order(make_tables(spark, purchase=orders + orders[:9], purchase_line=lines + lines[:9])).collect()
    buyer = {o["o_orderkey"]: o["o_custkey"] for o in orders}
    expected = set()
    for o in orders:
        own = [x for x in lines if buyer.get(x["l_orderkey"]) == o["o_custkey"] and x["l_receiptdate"] and x["l_receiptdate"] < o["o_orderdate"]]
        last = max((x["l_receiptdate"] for x in own), default=None)
        then = [x for x in own if x["l_receiptdate"] == last]
        since = (o["o_orderdate"] - last).days if last else None
        expected.add((o["o_orderkey"], o["o_custkey"], o["o_orderdate"], last, since, len(then), sum(x["l_commitdate"] < last for x in then)))
    assert len(found) == len(orders) and set(map(tuple, found)) == expected


def test_periods_end_only_after_the_gap(spark):
    dates = ["1995-01-01", "1995-01-01", "1995-04-01", "1995-07-01", "1995-09-30"]  # 90, 91 and 91 days apart
    orders = [_order(i, 5, d(day), i) for i, day in enumerate(dates)]
    found = timelines.buyer_active_periods(make_tables(spark, purchase=orders + orders[:2])).orderBy("period_start").collect()
    assert [tuple(r)[1:] for r in found] == [
        (d("1995-01-01"), d("1995-04-01"), 3, m(3), None),
        (d("1995-07-01"), d("1995-07-01"), 1, m(3), 91),
        (d("1995-09-30"), d("1995-09-30"), 1, m(4), 91),
    ]


def test_long_shipments_overlap_short_ones(spark):
    spans = [("1995-01-01", "1997-12-31"), ("1995-02-01", "1995-02-01"), ("1995-02-01", "1995-02-03"), ("1995-02-04", "1995-02-05"), ("1996-01-02", "1996-01-01")]
    lines = [line(i, l_suppkey=7, l_shipdate=d(a), l_receiptdate=d(b)) for i, (a, b) in enumerate(spans)]
    lines += [line(90, l_suppkey=8), line(91, l_suppkey=None)]
    found = timelines.provider_transit_load(make_tables(spark, purchase_line=lines + lines[:3])).collect()
    assert {tuple(r) for r in found} == {(7, 4, 3, d("1995-02-01"), 4), (8, 1, 1, d("1995-06-01"), 0)}


def test_double_orders_count_both_ways_and_on_one_day(spark):
    orders = [_order(1, 5, d("1995-01-01")), _order(2, 5, d("1995-01-08")), _order(3, 5, d("1995-01-08")), _order(4, 5, d("1995-01-16")), _order(5, 6, d("1995-01-08"))]
    lines = [line(k, 1, l_partkey=9, l_quantity=m(q)) for k, q in ((1, 2), (2, 1), (3, 3), (4, 2), (5, 2))] + [line(2, 2, l_partkey=9, l_quantity=m(1))]
    found = timelines.possible_double_orders(make_tables(spark, purchase=orders, purchase_line=lines)).collect()
    assert {(r.o_orderkey, r.near_orders, r.same_quantity, r.nearest_days) for r in found} == {(1, 2, 1, 7), (2, 2, 1, 0), (3, 2, 0, 0)}


def test_running_totals_go_on_from_range_to_range(spark):
    pick = random.Random(1)
    values = [Decimal(pick.randrange(-50, 2000)) for _ in range(900)] + [Decimal(77)] * 400 + [None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v decimal(10,0)").repartition(7)
    for range_rows in (20, 10_000):
        found = running_totals(rows, "v", "total", "rank", range_rows).collect()
        known = [v for v in values if v is not None]
        assert len(found) == len(known)
        for r in found[::17]:
            assert (r.total, r["rank"]) == (sum(v for v in known if v >= r.v), 1 + sum(v > r.v for v in known))


def test_percentiles_are_prices_of_about_that_rank(spark):
    for name in ("sf0.01", "odd"):
        t = tables_for(spark, name)
        lines = t.purchase_line.join(t.product, t.purchase_line.l_partkey == t.product.p_partkey).select("p_brand", "l_extendedprice").collect()
        found = revenue.line_price_percentiles(t).collect()
        assert {r.p_brand for r in found} == {r.p_brand for r in lines}
        for r in found:
            own = [x.l_extendedprice for x in lines if x.p_brand == r.p_brand]
            assert r.line_count == len(own)
            for q, price in ((0.5, r.price_p50), (0.9, r.price_p90), (0.99, r.price_p99)):
                assert price in own
                assert sum(p < price for p in own) <= (q + 0.001) * len(own) and sum(p <= price for p in own) >= (q - 0.001) * len(own)


def test_a_buyer_counts_once_in_totals_over_years(spark):
    world = {
        "geo_region": [{"r_regionkey": 0, "r_name": "NORTH", "r_comment": ""}],
        "geo_nation": [{"n_nationkey": 0, "n_name": "ALPHA", "n_regionkey": 0, "n_comment": ""}],
        "buyer": [{"c_custkey": 5, "c_nationkey": 0}] * 2 + [{"c_custkey": 6, "c_nationkey": None}],
        "purchase": [_order(1, 5, d("1995-01-01")), _order(2, 5, d("1996-01-01")), _order(3, 6, d("1996-01-01"))],
        "purchase_line": [line(1), line(2), line(2, 2, l_discount=None), line(3)],
    }
    found = {tuple(r) for r in revenue.sales_totals_all_levels(make_tables(spark, **world)).collect()}
    by_year = [(year, m(200), lines, 1) for year, lines in ((1995, 2), (1996, 4))]
    assert found == {(*place, *row) for place in (("NORTH", "ALPHA"), ("NORTH", None), (None, None)) for row in [*by_year, (None, m(400), 6, 1)]}
