"""Sourcing and stock reports over offers: cheapest offers, important stock,
provider coverage and excess stock."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.expressions import (
    DateLike,
    decimal_lit,
    exceeds_share,
    has_words_in_order,
    in_period,
    name_matches,
)
from supplyscope.operators.relational import not_in, rows_at_group_min, rows_of_few_keys, top_k
from supplyscope.sources.catalog import Tables, broadcast_if_small, is_small

# --------------------------------------------------------------------------- cheapest offers

_MIN_COST_COLUMNS = ["s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment"]


def _min_cost_order() -> list:
    return [F.desc_nulls_last("s_acctbal"), F.asc("n_name"), F.asc("s_name"), F.asc("p_partkey")]


def _cheapest_offers(t: Tables, size: int | None, type_suffix: str, region: str | None, group: Sequence[str]) -> DataFrame:
    """The offers of matching products at the least cost of their ``group``, with product, provider and place.

    The minimum is found on keys and costs alone; the wide columns of providers
    are joined to the winners.
    """
    part_test = F.col("p_type").endswith(type_suffix)
    if size is not None:
        part_test = part_test & (F.col("p_size") == size)
    parts = t.product.where(part_test).select("p_partkey", "p_mfgr")
    regions = t.dimension("geo_region")
    if region is not None:
        regions = regions.where(F.col("r_name") == region)
    places = broadcast_if_small(
        t.dimension("geo_nation")
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
        .select("n_nationkey", "n_name", "r_name")
    )
    providers = t.provider.select("s_suppkey", "s_nationkey").join(places, F.col("s_nationkey") == F.col("n_nationkey"))
    offers = (
        t.offer.select("ps_partkey", "ps_suppkey", "ps_supplycost")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
        .join(providers.select("s_suppkey", "n_name", "r_name"), F.col("ps_suppkey") == F.col("s_suppkey"))
        .drop("s_suppkey")
    )
    # The least costs fold in the map tasks, so a product with very many offers is joined, never gathered.
    winners = rows_at_group_min(offers, group, "ps_supplycost")
    details = t.provider.select("s_suppkey", "s_acctbal", "s_name", "s_address", "s_phone", "s_comment")
    return winners.join(details, F.col("ps_suppkey") == F.col("s_suppkey"))


def min_cost_supplier(
    t: Tables,
    region: str = "EUROPE",
    size: int | None = 20,
    type_suffix: str = "BRASS",
    limit: int | None = None,
) -> DataFrame:
    """For each product of ``size`` whose type ends in ``type_suffix``, the offers in
    ``region`` at the product's least cost there.  Ties and repeated offers stay.

    The region filter comes before the minimum, so an offer elsewhere never
    sets it.  ``size=None`` drops the size test; ``limit`` keeps the first rows
    by balance descending, nation, provider and product.
    """
    cheapest = _cheapest_offers(t, size, type_suffix, region, ["p_partkey"])
    return top_k(cheapest, _min_cost_order(), limit).select(*_MIN_COST_COLUMNS)


def min_cost_supplier_top100(
    t: Tables, region: str = "EUROPE", size: int | None = 20, type_suffix: str = "BRASS"
) -> DataFrame:
    """The first 100 rows of ``min_cost_supplier``, as the question asks."""
    return min_cost_supplier(t, region, size, type_suffix, limit=100)


def min_cost_supplier_all_regions(t: Tables, size: int | None = 20, type_suffix: str = "BRASS") -> DataFrame:
    """``min_cost_supplier`` for every region at once, the minimum taken per region."""
    cheapest = _cheapest_offers(t, size, type_suffix, None, ["r_name", "p_partkey"])
    return cheapest.select("r_name", *_MIN_COST_COLUMNS).orderBy("r_name", *_min_cost_order())


# --------------------------------------------------------------------------- important stock


def _stock_values(t: Tables, nation: str | None) -> DataFrame:
    """Offer rows with their provider's nation name and stock value."""
    nations = t.dimension("geo_nation").select("n_nationkey", "n_name")
    if nation is not None:
        nations = nations.where(F.col("n_name") == nation)
    providers = t.provider.select("s_suppkey", "s_nationkey").join(
        broadcast_if_small(nations), F.col("s_nationkey") == F.col("n_nationkey")
    )
    return t.offer.join(providers, F.col("ps_suppkey") == F.col("s_suppkey")).select(
        "n_name", "ps_partkey", (F.col("ps_supplycost") * F.col("ps_availqty")).alias("stock_value")
    )


def important_stock(
    t: Tables, nation: str = "GERMANY", fraction: float | Decimal = Decimal("0.0001"), total: str = "nation"
) -> DataFrame:
    """Products whose stock value in ``nation`` is strictly above ``fraction`` of a total.

    ``total='nation'`` takes the nation's own stock value; ``'global'`` that of
    every offer, any nation or none.  The total is one scalar subquery, the
    comparison exact in decimals.  Sorted by value descending.
    """
    per_part = (
        _stock_values(t, nation).groupBy("ps_partkey").agg(F.sum("stock_value").alias("value"))
    )
    if total == "nation":
        grand = per_part.agg(F.sum("value")).scalar()
    elif total == "global":
        grand = t.offer.agg(F.sum(F.col("ps_supplycost") * F.col("ps_availqty"))).scalar()
    else:
        raise ValueError(f"total must be 'nation' or 'global', not {total!r}")
    return (
        per_part.where(exceeds_share(F.col("value"), fraction, grand))
        .orderBy(F.desc("value"), F.asc("ps_partkey"))
    )


def important_stock_global(t: Tables, nation: str = "GERMANY", fraction: float | Decimal = Decimal("0.0001")) -> DataFrame:
    """``important_stock`` against the stock value of all offers everywhere."""
    return important_stock(t, nation, fraction, total="global")


def important_stock_all_nations(t: Tables, fraction: float | Decimal = Decimal("0.0001")) -> DataFrame:
    """``important_stock`` for every nation at once.

    Values are summed per nation and product.  The totals come from that result;
    they have one row per nation, so they are broadcast if the nation table is small.
    """
    per_part = _stock_values(t, None).groupBy("n_name", "ps_partkey").agg(F.sum("stock_value").alias("value"))
    totals = per_part.groupBy(F.col("n_name").alias("tn")).agg(F.sum("value").alias("total"))
    if is_small(t.geo_nation):
        totals = F.broadcast(totals)
    return (
        per_part.join(totals, F.col("n_name") == F.col("tn"))
        .where(exceeds_share(F.col("value"), fraction, F.col("total")))
        .select("n_name", "ps_partkey", "value")
        .orderBy("n_name", F.desc("value"), "ps_partkey")
    )


# --------------------------------------------------------------------------- provider coverage

# Part sizes of the provider-coverage question.
COVERAGE_SIZES: tuple[int, ...] = (49, 14, 23, 45, 19, 3, 36, 9)


def _coverage_rows(
    t: Tables, excluded_brand: str, excluded_type_prefix: str, sizes: Sequence[int]
) -> DataFrame:
    parts = t.product.where(
        (F.col("p_brand") != excluded_brand)
        & ~F.col("p_type").startswith(excluded_type_prefix)
        & F.col("p_size").isin(*sizes)
    ).select("p_partkey", "p_brand", "p_type", "p_size")
    complained = t.provider.where(has_words_in_order("s_comment", ("Customer", "Complaints"))).select("s_suppkey")
    offers = t.offer.select("ps_partkey", "ps_suppkey").join(parts, F.col("ps_partkey") == F.col("p_partkey"))
    return not_in(offers, "ps_suppkey", complained, "s_suppkey")


def supplier_coverage(
    t: Tables,
    excluded_brand: str = "Brand#45.",
    excluded_type_prefix: str = "MEDIUM POLISHED",
    sizes: Sequence[int] = COVERAGE_SIZES,
) -> DataFrame:
    """Distinct providers per brand, type and size, leaving out one brand, one type
    family and providers whose comment holds ``Customer`` and later ``Complaints``.

    The exclusion is SQL's ``NOT IN``: one null provider key among the
    complained-about providers leaves no row.
    """
    rows = _coverage_rows(t, excluded_brand, excluded_type_prefix, sizes)
    return (
        rows.groupBy("p_brand", "p_type", "p_size")
        .agg(F.count_distinct("ps_suppkey").alias("supplier_cnt"))
        .orderBy(F.desc("supplier_cnt"), "p_brand", "p_type", "p_size")
    )


def supplier_coverage_brand_excluded(t: Tables) -> DataFrame:
    """``supplier_coverage`` excluding brand ``Brand#45`` itself."""
    return supplier_coverage(t, excluded_brand="Brand#45")


def supplier_coverage_approx(
    t: Tables,
    excluded_brand: str = "Brand#45.",
    excluded_type_prefix: str = "MEDIUM POLISHED",
    sizes: Sequence[int] = COVERAGE_SIZES,
    lg_config_k: int = 14,
) -> DataFrame:
    """``supplier_coverage`` with distinct counts estimated by HLL sketches.

    Same groups.  Each group keeps an Apache DataSketches HLL sketch with
    ``2**lg_config_k`` buckets (relative error about ``1.04 / 2**(lg_config_k / 2)``,
    0.8% at the default); small groups stay in the sketch's compact list and set
    modes, which count them almost exactly in a few bytes.  Sketches merge
    map-side, so no (group, provider) pair is shuffled.
    """
    rows = _coverage_rows(t, excluded_brand, excluded_type_prefix, sizes)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("ps_suppkey", lg_config_k))
    return (
        rows.groupBy("p_brand", "p_type", "p_size")
        .agg(F.greatest(F.lit(1), estimate).cast("bigint").alias("supplier_cnt"))
        .orderBy(F.desc("supplier_cnt"), "p_brand", "p_type", "p_size")
    )


# --------------------------------------------------------------------------- excess stock


def _excess_stock_keys(
    t: Tables, name: str, match: str, start: DateLike, months: int, ratio: float | Decimal
) -> DataFrame:
    """Provider keys with an offer of a matching product holding more than ``ratio``
    times what they shipped of it in the period.  No shipment means no."""
    parts = t.product.where(name_matches("p_name", name, match)).select("p_partkey")
    # Lines are summed per offer before the large join, so a hot product folds in the map tasks.
    shipped = (
        rows_of_few_keys(t.purchase_line.where(in_period("l_shipdate", start, months)), "l_partkey", parts, "p_partkey")
        .groupBy("l_partkey", "l_suppkey")
        .agg(F.sum("l_quantity").alias("shipped"))
    )
    offers = t.offer.select("ps_partkey", "ps_suppkey", "ps_availqty").join(
        parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi"
    )
    return (
        offers.join(
            shipped, (F.col("ps_partkey") == F.col("l_partkey")) & (F.col("ps_suppkey") == F.col("l_suppkey"))
        )
        .where(F.col("ps_availqty") > decimal_lit(ratio) * F.col("shipped"))
        .select(F.col("ps_suppkey").alias("excess_key"))
        .distinct()
    )


def excess_stock_suppliers(
    t: Tables,
    nation: str | None = "CANADA",
    name: str = "forest",
    match: str = "prefix",
    start: DateLike = "1994-01-01",
    months: int = 12,
    ratio: float | Decimal = Decimal("0.5"),
) -> DataFrame:
    """Providers of ``nation`` holding more of a named product than ``ratio`` times
    what they shipped of it in ``[start, start + months)``.

    ``match`` is ``'prefix'`` (the name starts with the word) or
    ``'contains'``.  One row per provider row, sorted by name.
    """
    nations = t.dimension("geo_nation").select("n_nationkey", "n_name")
    if nation is not None:
        nations = nations.where(F.col("n_name") == nation)
    providers = t.provider.select("s_suppkey", "s_name", "s_address", "s_nationkey").join(
        broadcast_if_small(nations), F.col("s_nationkey") == F.col("n_nationkey")
    )
    keys = _excess_stock_keys(t, name, match, start, months, ratio)
    kept = providers.join(keys, F.col("s_suppkey") == F.col("excess_key"), "left_semi")
    if nation is None:
        return kept.select("n_name", "s_name", "s_address").orderBy("n_name", "s_name", "s_address")
    return kept.select("s_name", "s_address").orderBy("s_name", "s_address")


def excess_stock_name_contains(t: Tables) -> DataFrame:
    """``excess_stock_suppliers`` with the word matched anywhere in the product name."""
    return excess_stock_suppliers(t, match="contains")


def excess_stock_suppliers_all_nations(t: Tables) -> DataFrame:
    """``excess_stock_suppliers`` for the providers of every known nation."""
    return excess_stock_suppliers(t, nation=None)
