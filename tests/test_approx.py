"""Estimated provider coverage: same groups as the exact report, counts within bounds.

The large offer table here is made up for the test: group sizes from 1 to
3,000 providers, so that both the small-count and the relative bound are hit.
"""

from __future__ import annotations

from supplyscope.plans import sourcing
from tests.builders import make_tables
from tests.support import tables_for


def _check(exact, approx):
    want = {(r.p_brand, r.p_type, r.p_size): r.supplier_cnt for r in exact.collect()}
    got = {(r.p_brand, r.p_type, r.p_size): r.supplier_cnt for r in approx.collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        est = got[key]
        assert est >= 1
        if n < 20:
            assert abs(est - n) <= 1, (key, n, est)
        else:
            assert abs(est - n) <= 0.05 * n, (key, n, est)


def test_approx_coverage_on_test_tables(spark):
    for name in ("sf0.01", "odd"):
        t = tables_for(spark, name)
        _check(sourcing.supplier_coverage_brand_excluded(t), sourcing.supplier_coverage_approx(t, excluded_brand="Brand#45"))


def test_approx_coverage_on_large_groups(spark):
    sizes = [1, 2, 7, 19, 20, 150, 1000, 3000]
    products = [{"p_partkey": i, "p_brand": f"Brand#{i}", "p_type": "SMALL TIN", "p_size": 49} for i in range(len(sizes))]
    offers = [{"ps_partkey": i, "ps_suppkey": s} for i, n in enumerate(sizes) for s in range(n)]
    offers += [{"ps_partkey": 6, "ps_suppkey": s} for s in range(500)]
    providers = [{"s_suppkey": s, "s_comment": "no remarks"} for s in range(3000)]
    t = make_tables(spark, product=products, offer=offers, provider=providers)
    _check(sourcing.supplier_coverage(t), sourcing.supplier_coverage_approx(t))
