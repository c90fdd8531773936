"""Hand-made edge cases: bounds, nulls, ties and repeated rows.

Every input here is made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

from supplyscope.plans import customers, fulfilment, quality, revenue, sourcing, sql_features
from tests.builders import NATIONS, REGIONS, d, line, m, make_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_shipping_priority_bounds_are_strict(spark):
    t = make_tables(
        spark,
        buyer=[{"c_custkey": 1, "c_mktsegment": "BUILDING"}],
        purchase=[
            {"o_orderkey": 10, "o_custkey": 1, "o_orderdate": d("1995-03-15"), "o_shippriority": 0},
            {"o_orderkey": 11, "o_custkey": 1, "o_orderdate": d("1995-03-14"), "o_shippriority": 0},
        ],
        purchase_line=[
            line(10, l_shipdate=d("1995-03-20")),
            line(11, 1, l_shipdate=d("1995-03-15")),
            line(11, 2, l_shipdate=d("1995-03-16"), l_extendedprice=m(50)),
        ],
    )
    assert rows(revenue.shipping_priority(t)) == [(11, Decimal("50.0000"), d("1995-03-14"), 0)]


def test_shipping_priority_segment_is_exact(spark):
    t = make_tables(
        spark,
        buyer=[{"c_custkey": 1, "c_mktsegment": "building"}, {"c_custkey": 2, "c_mktsegment": "BUILDING "}],
        purchase=[{"o_orderkey": 10, "o_custkey": 1, "o_orderdate": d("1995-01-01")}],
        purchase_line=[line(10, l_shipdate=d("1995-04-01"))],
    )
    assert rows(revenue.shipping_priority(t)) == []
    by_segment = rows(revenue.shipping_priority_by_segment(t))
    assert [r[0] for r in by_segment] == ["building"]


def test_local_supplier_volume_period_and_shared_nation(spark):
    t = make_tables(
        spark,
        geo_region=REGIONS,
        geo_nation=NATIONS,
        buyer=[{"c_custkey": 1, "c_nationkey": 0}, {"c_custkey": 2, "c_nationkey": 1}],
        provider=[{"s_suppkey": 7, "s_nationkey": 0}],
        purchase=[
            {"o_orderkey": 10, "o_custkey": 1, "o_orderdate": d("1994-01-01")},
            {"o_orderkey": 11, "o_custkey": 1, "o_orderdate": d("1995-01-01")},
            {"o_orderkey": 12, "o_custkey": 2, "o_orderdate": d("1994-05-01")},
        ],
        purchase_line=[line(10, l_suppkey=7), line(11, l_suppkey=7), line(12, l_suppkey=7)],
    )
    assert rows(revenue.local_supplier_volume(t, region="NORTH")) == [("ALPHA", Decimal("100.0000"))]


def test_ship_mode_lateness_null_priority_counts_nowhere(spark):
    late = dict(l_shipmode="MAIL", l_shipdate=d("1994-03-01"), l_commitdate=d("1994-03-05"), l_receiptdate=d("1994-03-09"))
    t = make_tables(
        spark,
        purchase=[
            {"o_orderkey": 1, "o_orderpriority": None},
            {"o_orderkey": 2, "o_orderpriority": "1-URGENT"},
            {"o_orderkey": 3, "o_orderpriority": "5-LOW"},
        ],
        purchase_line=[line(1, **late), line(2, **late), line(3, **late)],
    )
    assert rows(fulfilment.ship_mode_lateness(t)) == [("MAIL", 1, 1)]


def test_bundle_revenue_without_match_is_one_null_row(spark):
    t = make_tables(spark, product=[{"p_partkey": 1, "p_brand": "Brand#99"}], purchase_line=[line(1, l_partkey=1)])
    assert rows(revenue.bundle_revenue(t)) == [(None,)]


def test_key_frequency_counts_repeats_and_nulls(spark):
    t = make_tables(
        spark,
        buyer=[{"c_custkey": 1}, {"c_custkey": 1}, {"c_custkey": 2}, {"c_custkey": None}, {"c_custkey": None}],
    )
    assert sorted(rows(quality.key_frequency(t)), key=str) == sorted([(1, 2), (2, 1), (None, 0)], key=str)


def test_top_part_revenue_merges_names(spark):
    t = make_tables(
        spark,
        product=[
            {"p_partkey": 1, "p_name": "blue bolt"},
            {"p_partkey": 2, "p_name": "blue bolt"},
            {"p_partkey": 3, "p_name": "red ring"},
        ],
        purchase_line=[
            line(1, l_partkey=1, l_extendedprice=m(60)),
            line(2, l_partkey=2, l_extendedprice=m(60)),
            line(3, l_partkey=3, l_extendedprice=m(100)),
        ],
    )
    assert rows(revenue.top_part_revenue(t)) == [("blue bolt", Decimal("120.0000"))]
    assert rows(revenue.most_sold_part_revenue(t)) == [("blue bolt", Decimal("60.0000"))]


def test_min_cost_keeps_ties_and_ignores_other_regions(spark):
    t = make_tables(
        spark,
        geo_region=REGIONS,
        geo_nation=NATIONS,
        product=[{"p_partkey": 1, "p_size": 20, "p_type": "SMALL PLATED BRASS", "p_mfgr": "M1"}],
        provider=[
            {"s_suppkey": 1, "s_name": "P1", "s_nationkey": 0, "s_acctbal": m(5)},
            {"s_suppkey": 2, "s_name": "P2", "s_nationkey": 1, "s_acctbal": m(9)},
            {"s_suppkey": 3, "s_name": "P3", "s_nationkey": 2, "s_acctbal": m(1)},
        ],
        offer=[
            {"ps_partkey": 1, "ps_suppkey": 1, "ps_supplycost": m(10)},
            {"ps_partkey": 1, "ps_suppkey": 2, "ps_supplycost": m(10)},
            {"ps_partkey": 1, "ps_suppkey": 3, "ps_supplycost": m(2)},
        ],
    )
    got = rows(sourcing.min_cost_supplier(t, region="NORTH"))
    assert [(r[1], r[2]) for r in got] == [("P2", "BETA"), ("P1", "ALPHA")]
    per_region = rows(sourcing.min_cost_supplier_all_regions(t))
    assert sorted((r[0], r[2]) for r in per_region) == [("NORTH", "P1"), ("NORTH", "P2"), ("SOUTH", "P3")]


def test_late_order_counted_once_but_repeated_order_twice(spark):
    late = dict(l_commitdate=d("1993-08-01"), l_receiptdate=d("1993-08-05"))
    t = make_tables(
        spark,
        purchase=[
            {"o_orderkey": 1, "o_orderdate": d("1993-07-02"), "o_orderpriority": "1-URGENT"},
            {"o_orderkey": 2, "o_orderdate": d("1993-07-03"), "o_orderpriority": "2-HIGH"},
            {"o_orderkey": 2, "o_orderdate": d("1993-07-03"), "o_orderpriority": "2-HIGH"},
            {"o_orderkey": 3, "o_orderdate": d("1993-07-03"), "o_orderpriority": None},
        ],
        purchase_line=[line(1, 1, **late), line(1, 2, **late), line(1, 3, **late), line(2, 1, **late), line(3, 1, **late)],
    )
    assert sorted(rows(fulfilment.late_order_priority(t)), key=str) == sorted(
        [("1-URGENT", 1), ("2-HIGH", 2), (None, 1)], key=str
    )


def test_nation_trade_one_direction_and_both_ways(spark):
    t = make_tables(
        spark,
        geo_nation=NATIONS,
        provider=[{"s_suppkey": 1, "s_nationkey": 0}, {"s_suppkey": 2, "s_nationkey": 1}],
        buyer=[{"c_custkey": 1, "c_nationkey": 0}, {"c_custkey": 2, "c_nationkey": 1}],
        purchase=[{"o_orderkey": 10, "o_custkey": 2}, {"o_orderkey": 11, "o_custkey": 1}],
        purchase_line=[
            line(10, l_suppkey=1, l_shipdate=d("1996-12-31")),
            line(11, l_suppkey=2, l_shipdate=d("1996-12-31")),
        ],
    )
    one = rows(revenue.nation_trade_volume(t, "ALPHA", "BETA"))
    assert one == [("ALPHA", "BETA", 1996, Decimal("100.0000"))]
    both = rows(revenue.nation_trade_both_ways(t, "ALPHA", "BETA"))
    assert [r[:2] for r in both] == [("ALPHA", "BETA"), ("BETA", "ALPHA")]
    assert set(one) <= set(both)


def test_market_share_year_without_nation_is_zero(spark):
    t = make_tables(
        spark,
        geo_region=REGIONS,
        geo_nation=NATIONS,
        product=[{"p_partkey": 1, "p_type": "ECONOMY ANODIZED STEEL"}],
        provider=[{"s_suppkey": 1, "s_nationkey": 0}, {"s_suppkey": 2, "s_nationkey": 1}],
        buyer=[{"c_custkey": 1, "c_nationkey": 0}],
        purchase=[
            {"o_orderkey": 10, "o_custkey": 1, "o_orderdate": d("1995-02-01")},
            {"o_orderkey": 11, "o_custkey": 1, "o_orderdate": d("1996-02-01")},
        ],
        purchase_line=[
            line(10, 1, l_partkey=1, l_suppkey=1, l_extendedprice=m(25)),
            line(10, 2, l_partkey=1, l_suppkey=2, l_extendedprice=m(75)),
            line(11, 1, l_partkey=1, l_suppkey=2),
        ],
    )
    assert rows(revenue.market_share(t, nation="ALPHA", region="NORTH")) == [(1995, 0.25), (1996, 0.0)]
    grid = rows(revenue.market_share_all_nations(t))
    assert len(grid) == 2 * len(NATIONS)
    assert ("NORTH", 1996, "GAMMA", 0.0) in grid


def test_important_stock_threshold_is_strict(spark):
    t = make_tables(
        spark,
        geo_nation=NATIONS,
        provider=[{"s_suppkey": 1, "s_nationkey": 0}],
        offer=[
            {"ps_partkey": 1, "ps_suppkey": 1, "ps_availqty": 1, "ps_supplycost": m(50)},
            {"ps_partkey": 2, "ps_suppkey": 1, "ps_availqty": 1, "ps_supplycost": m(30)},
            {"ps_partkey": 3, "ps_suppkey": 1, "ps_availqty": 1, "ps_supplycost": m(20)},
            {"ps_partkey": 4, "ps_suppkey": 1, "ps_availqty": None, "ps_supplycost": m(20)},
        ],
    )
    # total 100; part 3 sits exactly at 0.2 * 100 and is left out
    assert rows(sourcing.important_stock(t, nation="ALPHA", fraction="0.2")) == [
        (1, Decimal("50.00")),
        (2, Decimal("30.00")),
    ]


def test_order_count_distribution_zero_bucket(spark):
    t = make_tables(
        spark,
        buyer=[{"c_custkey": k} for k in (1, 2, 3, 4)] + [{"c_custkey": 4}],
        purchase=[
            {"o_orderkey": 1, "o_custkey": 2, "o_comment": "a special handling requests note"},
            {"o_orderkey": 2, "o_custkey": 3, "o_comment": None},
            {"o_orderkey": 3, "o_custkey": 4, "o_comment": "requests made, nothing special"},
        ],
    )
    # buyers 1, 2, 3 have no counted order; buyer 4 has two rows and one counted order
    assert sorted(rows(customers.order_count_distribution(t))) == [(0, 3), (2, 1)]


def test_supplier_coverage_null_complaint_key_empties_result(spark):
    base = dict(
        product=[{"p_partkey": 1, "p_brand": "Brand#11", "p_type": "SMALL TIN", "p_size": 49}],
        offer=[{"ps_partkey": 1, "ps_suppkey": 5}, {"ps_partkey": 1, "ps_suppkey": 6}],
    )
    clean = make_tables(
        spark, provider=[{"s_suppkey": 5, "s_comment": "Customer filed Complaints"}], **base
    )
    assert rows(sourcing.supplier_coverage(clean)) == [("Brand#11", "SMALL TIN", 49, 1)]
    with_null = make_tables(
        spark,
        provider=[
            {"s_suppkey": 5, "s_comment": "Customer filed Complaints"},
            {"s_suppkey": None, "s_comment": "Customer Complaints"},
        ],
        **base,
    )
    assert rows(sourcing.supplier_coverage(with_null)) == []


def test_small_quantity_global_and_per_part_differ(spark):
    parts = [
        {"p_partkey": 1, "p_brand": "Brand#23", "p_container": "MED BOX"},
        {"p_partkey": 2, "p_brand": "Brand#1", "p_container": "SM BOX"},
    ]
    lines = [line(1, k, l_partkey=1, l_quantity=m(q), l_extendedprice=m(7)) for k, q in enumerate([2, 40, 40], 1)]
    lines += [line(2, k, l_partkey=2, l_quantity=m(1)) for k in range(1, 21)]
    t = make_tables(spark, product=parts, purchase_line=lines)
    # global mean quantity is 102 / 23, so 0.2 of it is below 1: nothing qualifies
    assert rows(revenue.small_quantity_revenue(t)) == [(None,)]
    # part 1's own mean is 82 / 3; the line of quantity 2 is below 0.2 of it
    assert rows(revenue.small_quantity_revenue(t, baseline="part")) == [(1.0,)]


def test_large_volume_orders_threshold_is_strict(spark):
    t = make_tables(
        spark,
        buyer=[{"c_custkey": 1, "c_name": "B1"}],
        purchase=[
            {"o_orderkey": 10, "o_custkey": 1, "o_totalprice": m(5)},
            {"o_orderkey": 11, "o_custkey": 1, "o_totalprice": m(6)},
        ],
        purchase_line=[
            line(10, 1, l_quantity=m(150)),
            line(10, 2, l_quantity=m(150)),
            line(11, 1, l_quantity=m(150)),
            line(11, 2, l_quantity=m(151)),
        ],
    )
    got = rows(customers.large_volume_orders(t))
    assert [(r[2], r[5]) for r in got] == [(11, Decimal("301.00"))]


def test_excess_stock_requires_shipments(spark):
    t = make_tables(
        spark,
        geo_nation=NATIONS,
        provider=[
            {"s_suppkey": 1, "s_name": "P1", "s_address": "a1", "s_nationkey": 0},
            {"s_suppkey": 2, "s_name": "P2", "s_address": "a2", "s_nationkey": 0},
        ],
        product=[{"p_partkey": 1, "p_name": "forest green"}],
        offer=[
            {"ps_partkey": 1, "ps_suppkey": 1, "ps_availqty": 100},
            {"ps_partkey": 1, "ps_suppkey": 2, "ps_availqty": 100},
        ],
        purchase_line=[line(1, l_partkey=1, l_suppkey=1, l_quantity=m(10), l_shipdate=d("1994-05-01"))],
    )
    assert rows(sourcing.excess_stock_suppliers(t, nation="ALPHA")) == [("P1", "a1")]


def test_sole_late_supplier_counts_lines(spark):
    late = dict(l_commitdate=d("1995-01-01"), l_receiptdate=d("1995-01-05"))
    ok = dict(l_commitdate=d("1995-01-05"), l_receiptdate=d("1995-01-01"))
    t = make_tables(
        spark,
        geo_nation=NATIONS,
        provider=[
            {"s_suppkey": 1, "s_name": "P1", "s_nationkey": 0},
            {"s_suppkey": 2, "s_name": "P2", "s_nationkey": 2},
        ],
        purchase=[{"o_orderkey": k, "o_orderstatus": "F"} for k in (10, 11, 12)],
        purchase_line=[
            # order 10: P1 late twice, P2 on time -> 2 lines
            line(10, 1, l_suppkey=1, **late),
            line(10, 2, l_suppkey=1, **late),
            line(10, 3, l_suppkey=2, **ok),
            # order 11: single provider
            line(11, 1, l_suppkey=1, **late),
            # order 12: both providers late, the other abroad
            line(12, 1, l_suppkey=1, **late),
            line(12, 2, l_suppkey=2, **late),
        ],
    )
    assert rows(fulfilment.sole_late_suppliers(t, nation="ALPHA")) == [("P1", 2)]


def test_dormant_customers_average_rules(spark):
    t = make_tables(
        spark,
        buyer=[
            {"c_custkey": 1, "c_phone": "13-1", "c_acctbal": m(0)},
            {"c_custkey": 2, "c_phone": "13-2", "c_acctbal": m(-50)},
            {"c_custkey": 3, "c_phone": "13-3", "c_acctbal": m(100)},
            {"c_custkey": 4, "c_phone": "13-4", "c_acctbal": m(500)},
            {"c_custkey": 5, "c_phone": "31-5", "c_acctbal": m(400)},
            {"c_custkey": 6, "c_phone": None, "c_acctbal": m(900)},
        ],
        purchase=[{"o_orderkey": 1, "o_custkey": 4, "o_orderdate": d("1990-01-01")}],
    )
    # average of positive listed balances: (100 + 500 + 400) / 3; buyer 4 has an order
    assert rows(customers.dormant_customers(t)) == [("31", 1, Decimal("400.00"))]
    # counted from 1995 on, buyer 4's old order no longer makes it active
    since = rows(customers.dormant_customers(t, since="1995-01-01"))
    assert since == [("13", 1, Decimal("500.00")), ("31", 1, Decimal("400.00"))]


def test_key_profile_detects_repeats_and_nulls(spark):
    t = make_tables(
        spark,
        purchase_line=[line(1, 1), line(1, 1), line(1, 2), {"l_orderkey": None, "l_linenumber": 3}],
    )
    got = {r.table_name: r for r in quality.key_profile(t).collect()}
    lines = got["purchase_line"]
    assert (lines.row_count, lines.distinct_keys, lines.null_key_rows, lines.max_frequency, lines.is_unique) == (
        4,
        2,
        1,
        2,
        False,
    )
    assert got["buyer"].row_count == 0 and got["buyer"].max_frequency == 0 and got["buyer"].is_unique


def test_late_delivery_by_provider_month(spark):
    t = make_tables(
        spark,
        provider=[{"s_suppkey": 1, "s_name": "P1"}],
        purchase_line=[
            line(1, 1, l_suppkey=1, l_commitdate=d("1995-03-01"), l_receiptdate=d("1995-03-05")),
            line(1, 2, l_suppkey=1, l_commitdate=d("1995-03-01"), l_receiptdate=d("1995-03-11")),
            line(1, 3, l_suppkey=1, l_commitdate=d("1995-03-20"), l_receiptdate=d("1995-03-10")),
            line(1, 4, l_suppkey=1, l_commitdate=d("1995-03-20"), l_receiptdate=None),
        ],
    )
    # three received lines in March, two late by 4 and 10 days; the unreceived line counts nowhere
    assert rows(fulfilment.late_delivery_by_provider_month(t)) == [(1, "P1", d("1995-03-01"), 3, 2, 7.0)]


def test_bundles_take_matching_lines_and_no_near_misses(spark):
    """One line on each bound of each bundle, and lines that miss one bound each."""
    products, lines = [], []

    def sold(bundle, quantity, size, container=None, price=1, **other):
        key = len(products)
        products.append({"p_partkey": key, "p_brand": bundle.brand, "p_container": container or bundle.containers[0], "p_size": size})
        own = {"l_partkey": key, "l_quantity": m(quantity), "l_extendedprice": m(price), "l_shipmode": "AIR", "l_shipinstruct": "DELIVER IN PERSON"}
        lines.append(line(key, **(own | other)))

    for n, b in enumerate(revenue.DEFAULT_BUNDLES):
        sold(b, b.min_quantity, b.min_size, price=10**n)
        sold(b, b.max_quantity, b.max_size, b.containers[-1], price=10**n, l_shipmode="AIR REG")
        for quantity, size in ((b.min_quantity - 1, 1), (b.max_quantity + 1, 1), (b.min_quantity, 0), (b.min_quantity, b.max_size + 1)):
            sold(b, quantity, size, price=5000)
        sold(b, b.min_quantity, 1, "JUMBO JAR", price=5000)
        sold(b, b.min_quantity, 1, price=5000, l_shipmode="RAIL")
        sold(b, b.min_quantity, 1, price=5000, l_shipinstruct="NONE")
    t = make_tables(spark, product=products, purchase_line=lines)
    assert revenue.bundle_revenue(t).first().revenue == 222


def test_important_stock_threshold_is_not_rounded(spark):
    offers = [
        {"ps_partkey": 1, "ps_suppkey": 1, "ps_availqty": 1, "ps_supplycost": m(100)},
        {"ps_partkey": 2, "ps_suppkey": 1, "ps_availqty": 1, "ps_supplycost": m("999899.99")},
    ]
    t = make_tables(
        spark, offer=offers, provider=[{"s_suppkey": 1, "s_nationkey": 0}], geo_nation=NATIONS, geo_region=REGIONS
    )
    for report in (sourcing.important_stock, sourcing.important_stock_global):
        assert {r.ps_partkey for r in report(t, nation="ALPHA").collect()} == {1, 2}
        assert {r.ps_partkey for r in report(t, nation="ALPHA", fraction="0.00010000000101").collect()} == {2}
    assert {r.ps_partkey for r in sourcing.important_stock_all_nations(t).collect()} == {1, 2}


def test_profit_takes_the_cost_of_the_line_s_own_offer(spark):
    t = make_tables(
        spark,
        geo_nation=NATIONS,
        provider=[{"s_suppkey": 1, "s_nationkey": 0}, {"s_suppkey": 2, "s_nationkey": 1}],
        product=[{"p_partkey": 1, "p_name": "dark green sea"}, {"p_partkey": 2, "p_name": "red"}],
        offer=[{"ps_partkey": p, "ps_suppkey": s, "ps_supplycost": m(10 * s)} for p in (1, 2) for s in (1, 2)],
        purchase=[{"o_orderkey": 1, "o_orderdate": d("1995-03-01")}],
        purchase_line=[line(1, n, l_partkey=p, l_suppkey=s, l_quantity=m(2)) for n, (p, s) in enumerate([(1, 1), (1, 2), (2, 1)])],
    )
    assert [tuple(r) for r in revenue.product_profit(t).collect()] == [("ALPHA", 1995, 80), ("BETA", 1995, 60)]


def test_conditions_on_other_providers_and_on_a_global_value(spark):
    t = make_tables(
        spark,
        purchase_line=[
            line(1, 1, l_suppkey=1, l_shipmode="AIR"), line(1, 2, l_suppkey=2, l_shipmode="AIR"),
            line(2, 1, l_suppkey=1, l_shipmode="MAIL"), line(2, 2, l_suppkey=1, l_shipmode="MAIL"), line(1, 3, l_shipmode="RAIL"),
        ],
        product=[{"p_partkey": i, "p_brand": b, "p_retailprice": m(p)} for i, (b, p) in enumerate([("a", 1), ("a", 9), ("b", 4), ("c", 2)])],
    )
    assert [tuple(r) for r in sql_features.lines_on_shared_orders(t).collect()] == [("AIR", 2)]
    assert [tuple(r) for r in sql_features.lines_on_unshared_orders(t).collect()] == [("MAIL", 2), ("RAIL", 1)]
    assert [tuple(r) for r in sql_features.brands_above_average_price(t).collect()] == [("a", 5.0)]
