"""Revenue, market-share and profit reports.

Revenue of a line is ``l_extendedprice * (1 - l_discount)``, an exact decimal
that is null when either term is null; null terms add nothing to a sum.  Every
report returns a lazy DataFrame; repeated input rows count each time they
appear, because the joins multiply them.

Where a report groups lines by a key of a small table (product, provider
nation), lines are first summed per join key.  Partial aggregation then folds
a hot product into one row per map task before any shuffle, and the join that
follows carries one row per key instead of one per line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.expressions import (
    DateLike,
    date_lit,
    decimal_lit,
    in_period,
    in_range,
    month_start,
    net_revenue,
    quarter_start,
    share,
)
from supplyscope.operators.relational import rows_of_few_keys, running_totals, top_k, top_k_per_group
from supplyscope.sources.catalog import Tables, broadcast_if_small


def _nation_names(t: Tables, key: str, name: str) -> DataFrame:
    return t.dimension("geo_nation").select(F.col("n_nationkey").alias(key), F.col("n_name").alias(name))


# --------------------------------------------------------------------------- shipping priority


def _unshipped_order_revenue(t: Tables, cutoff: DateLike, segment: str | None) -> DataFrame:
    """Revenue still to ship at ``cutoff`` per order, for one segment or all (with the segment)."""
    cut = date_lit(cutoff)
    buyers = t.buyer.select("c_custkey", "c_mktsegment")
    buyers = buyers.where(F.col("c_mktsegment") == segment) if segment is not None else buyers.where(
        F.col("c_mktsegment").isNotNull()
    )
    orders = t.purchase.where(F.col("o_orderdate") < cut).select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_shippriority"
    )
    lines = t.purchase_line.where(F.col("l_shipdate") > cut).select("l_orderkey", net_revenue().alias("rev"))
    joined = buyers.join(orders, F.col("c_custkey") == F.col("o_custkey")).join(
        lines, F.col("o_orderkey") == F.col("l_orderkey")
    )
    keys = ["l_orderkey", "o_orderdate", "o_shippriority"]
    if segment is None:
        keys = ["c_mktsegment"] + keys
    return joined.groupBy(*keys).agg(F.sum("rev").alias("revenue"))


def _shipping_order() -> list:
    return [F.desc_nulls_last("revenue"), F.asc("o_orderdate"), F.asc("l_orderkey")]


def shipping_priority(
    t: Tables, segment: str = "BUILDING", cutoff: DateLike = "1995-03-15", limit: int | None = 20
) -> DataFrame:
    """Orders with most revenue still to ship at ``cutoff`` for one market segment.

    Orders placed strictly before the cutoff, lines shipped strictly after it,
    buyers whose segment equals ``segment`` exactly.  The first ``limit``
    orders by revenue descending, then order date.
    """
    grouped = _unshipped_order_revenue(t, cutoff, segment)
    return top_k(grouped, _shipping_order(), limit).select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")


def shipping_priority_by_segment(t: Tables, cutoff: DateLike = "1995-03-15", limit: int = 20) -> DataFrame:
    """``shipping_priority`` for every non-null market segment, exactly as written."""
    grouped = _unshipped_order_revenue(t, cutoff, None)
    ranked = top_k_per_group(grouped, ["c_mktsegment"], _shipping_order(), limit)
    return ranked.select("c_mktsegment", "l_orderkey", "revenue", "o_orderdate", "o_shippriority").orderBy(
        "c_mktsegment", *_shipping_order()
    )


# --------------------------------------------------------------------------- local supplier volume


def _domestic_revenue(
    t: Tables, nations: DataFrame, start: DateLike | None, months: int | None, keys: Sequence[str]
) -> DataFrame:
    """Revenue per ``keys`` of lines whose buyer and provider share a nation in ``nations``.

    ``nations`` holds ``n_nationkey`` and the labels to carry (a slice of the
    nation dimension, broadcast).  Lines first meet the period's orders of
    those nations' buyers, a join on the evenly spread order key; they are then
    summed per provider, buyer nation and ``keys``, so the provider join sees
    one row per provider and group however many lines a hot provider has.
    """
    buyers = t.buyer.select("c_custkey", "c_nationkey").join(
        broadcast_if_small(nations), F.col("c_nationkey") == F.col("n_nationkey")
    )
    orders = t.purchase
    if start is not None:
        orders = orders.where(in_period("o_orderdate", start, months))
    buyer_orders = orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("o_year")).join(
        buyers, F.col("o_custkey") == F.col("c_custkey")
    )
    per_provider = (
        t.purchase_line.select("l_orderkey", "l_suppkey", net_revenue().alias("rev"))
        .join(buyer_orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_suppkey", "c_nationkey", *keys)
        .agg(F.sum("rev").alias("rev"))
    )
    providers = t.provider.select("s_suppkey", "s_nationkey")
    return (
        per_provider.join(
            providers, (F.col("l_suppkey") == F.col("s_suppkey")) & (F.col("c_nationkey") == F.col("s_nationkey"))
        )
        .groupBy(*keys)
        .agg(F.sum("rev").alias("revenue"))
    )


def local_supplier_volume(
    t: Tables, region: str = "ASIA", start: DateLike = "1994-01-01", months: int = 12
) -> DataFrame:
    """Revenue per nation of ``region`` from lines whose buyer and provider share that nation.

    Orders are those placed in ``[start, start + months)``.  Sorted by revenue descending.
    """
    nations = (
        t.dimension("geo_nation")
        .join(t.dimension("geo_region"), F.col("n_regionkey") == F.col("r_regionkey"))
        .where(F.col("r_name") == region)
        .select("n_nationkey", "n_name")
    )
    return _domestic_revenue(t, nations, start, months, ["n_name"]).orderBy(
        F.desc_nulls_last("revenue"), "n_name"
    )


def local_supplier_volume_all_regions(t: Tables) -> DataFrame:
    """Domestic trade revenue per region, nation and order year, in one pass."""
    nations = (
        t.dimension("geo_nation")
        .join(t.dimension("geo_region"), F.col("n_regionkey") == F.col("r_regionkey"))
        .select("n_nationkey", "n_name", "r_name")
    )
    return (
        _domestic_revenue(t, nations, None, None, ["r_name", "n_name", "o_year"])
        .select("r_name", "n_name", "o_year", "revenue")
        .orderBy("r_name", "n_name", "o_year")
    )


# --------------------------------------------------------------------------- bundle revenue


@dataclass(frozen=True)
class Bundle:
    """A brand with its containers and inclusive quantity and size ranges."""

    brand: str
    containers: tuple[str, ...]
    min_quantity: int
    max_quantity: int
    min_size: int
    max_size: int


# The three bundles of the discounted-revenue question, as its query writes them.
DEFAULT_BUNDLES: tuple[Bundle, ...] = (
    Bundle("Brand#12", ("SM CASE", "SM BOX", "SM PACK", "SM PKG"), 1, 11, 1, 5),
    Bundle("Brand#23", ("MED BAG", "MED BOX", "MED PKG", "MED PACK"), 10, 20, 1, 10),
    Bundle("Brand#34", ("LG CASE", "LG BOX", "LG PACK", "LG PKG"), 20, 30, 1, 15),
)

# The same bundles as the question states them: the second lists MED CASE instead of MED BAG.
MED_CASE_BUNDLES: tuple[Bundle, ...] = (
    DEFAULT_BUNDLES[0],
    Bundle("Brand#23", ("MED CASE", "MED BOX", "MED PKG", "MED PACK"), 10, 20, 1, 10),
    DEFAULT_BUNDLES[2],
)


def bundle_revenue(
    t: Tables,
    bundles: Sequence[Bundle] = DEFAULT_BUNDLES,
    modes: Sequence[str] = ("AIR", "AIR REG"),
    instruction: str = "DELIVER IN PERSON",
) -> DataFrame:
    """Total revenue of lines shipped by ``modes`` with ``instruction`` that match any bundle.

    One row; null when no line qualifies.  The per-table halves of the bundle
    test are applied before the join so that each scan is pruned on its own.
    Lines are summed per product and quantity before the join.
    """
    q = F.col("l_quantity")
    line_test = reduce(or_, [q.between(b.min_quantity, b.max_quantity) for b in bundles])
    product_test = reduce(
        or_,
        [
            (F.col("p_brand") == b.brand)
            & F.col("p_container").isin(*b.containers)
            & F.col("p_size").between(b.min_size, b.max_size)
            for b in bundles
        ],
    )
    full_test = reduce(
        or_,
        [
            (F.col("p_brand") == b.brand)
            & F.col("p_container").isin(*b.containers)
            & q.between(b.min_quantity, b.max_quantity)
            & F.col("p_size").between(b.min_size, b.max_size)
            for b in bundles
        ],
    )
    # The bundle test needs only the product and the quantity of a line, so lines
    # are summed per (product, quantity) first: a hot product folds map-side.
    lines = (
        t.purchase_line.where(
            F.col("l_shipmode").isin(*modes) & (F.col("l_shipinstruct") == instruction) & line_test
        )
        .groupBy("l_partkey", "l_quantity")
        .agg(F.sum(net_revenue()).alias("rev"))
    )
    parts = t.product.where(product_test).select("p_partkey", "p_brand", "p_container", "p_size")
    joined = lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).where(full_test)
    return joined.agg(F.sum("rev").alias("revenue"))


def bundle_revenue_med_case(t: Tables) -> DataFrame:
    """``bundle_revenue`` with the second bundle's containers as the question lists them."""
    return bundle_revenue(t, bundles=MED_CASE_BUNDLES)


# --------------------------------------------------------------------------- part revenue


def _revenue_per_part(t: Tables, *extra_keys) -> DataFrame:
    """Revenue and line count per ``l_partkey`` (and extra keys), joined to product names."""
    per_part = t.purchase_line.groupBy("l_partkey", *extra_keys).agg(
        F.sum(net_revenue()).alias("rev"), F.count(F.lit(1)).alias("lines")
    )
    return per_part.join(t.product.select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))


def top_part_revenue(t: Tables, limit: int = 1) -> DataFrame:
    """The product name with most revenue, products sharing a name merged."""
    by_name = _revenue_per_part(t).groupBy("p_name").agg(F.sum("rev").alias("revenue"))
    ranked = top_k(by_name, [F.desc_nulls_last("revenue"), F.asc("p_name")], limit)
    return ranked.select(F.col("p_name").alias("part_name"), "revenue")


def most_sold_part_revenue(t: Tables) -> DataFrame:
    """The product on the most lines (smallest key on a tie), with its name and revenue."""
    per_part = _revenue_per_part(t).groupBy("p_partkey", "p_name").agg(
        F.sum("lines").alias("line_count"), F.sum("rev").alias("revenue")
    )
    ranked = top_k(per_part, [F.desc("line_count"), F.asc("p_partkey")], 1)
    return ranked.select(F.col("p_name").alias("part_name"), "revenue")


def top_part_revenue_by_year(t: Tables) -> DataFrame:
    """For every ship year, the product name with most revenue."""
    per_part = _revenue_per_part(t, F.year("l_shipdate").alias("l_year"))
    by_name = per_part.groupBy("l_year", "p_name").agg(F.sum("rev").alias("revenue"))
    rank = F.struct(F.col("revenue").isNotNull(), F.col("revenue"))
    best = by_name.groupBy("l_year").agg(
        F.max_by("p_name", rank).alias("part_name"), F.max("revenue").alias("revenue")
    )
    return best.orderBy("l_year")


# --------------------------------------------------------------------------- nation trade


def _trade_per_provider(t: Tables, first: DateLike, last: DateLike, buyer_nations: DataFrame) -> DataFrame:
    """Revenue of lines shipped in ``[first, last]`` per provider key, buyer nation and ship year.

    ``buyer_nations`` (``ck``, ``cust_nation``) is a slice of the nation
    dimension.  Lines first meet their orders and buyers on the evenly spread
    order key and are summed per provider there, so the later provider join
    carries one row per provider, nation and year, however hot a provider is.
    """
    buyers = t.buyer.select("c_custkey", "c_nationkey").join(
        broadcast_if_small(buyer_nations), F.col("c_nationkey") == F.col("ck")
    )
    orders = t.purchase.select("o_orderkey", "o_custkey").join(buyers, F.col("o_custkey") == F.col("c_custkey"))
    return (
        t.purchase_line.where(in_range("l_shipdate", first, last))
        .select("l_orderkey", "l_suppkey", F.year("l_shipdate").alias("l_year"), net_revenue().alias("rev"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_suppkey", "cust_nation", "l_year")
        .agg(F.sum("rev").alias("rev"))
    )


def _trade_by_nations(t: Tables, per_provider: DataFrame, provider_nations: DataFrame) -> DataFrame:
    """Provider-level trade sums rolled up to provider nation, buyer nation and year."""
    providers = t.provider.select("s_suppkey", "s_nationkey").join(
        broadcast_if_small(provider_nations), F.col("s_nationkey") == F.col("sk")
    )
    return (
        per_provider.join(providers, F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy("supp_nation", "cust_nation", "l_year")
        .agg(F.sum("rev").alias("revenue"))
    )


def _nation_roles(nations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same nations in the provider role and in the buyer role."""
    supp = nations.select(F.col("n_nationkey").alias("sk"), F.col("n_name").alias("supp_nation"))
    cust = nations.select(F.col("n_nationkey").alias("ck"), F.col("n_name").alias("cust_nation"))
    return supp, cust


def nation_trade_volume(
    t: Tables,
    supplier_nation: str = "FRANCE",
    customer_nation: str = "GERMANY",
    first: DateLike = "1995-01-01",
    last: DateLike = "1996-12-31",
    both_ways: bool = False,
) -> DataFrame:
    """Revenue per ship year of lines from one nation's providers to another's buyers.

    With ``both_ways`` the mirrored direction is added.  Nation names match exactly.
    """
    nations = t.dimension("geo_nation").where(F.col("n_name").isin(supplier_nation, customer_nation))
    supp, cust = _nation_roles(nations)
    pair = (F.col("supp_nation") == supplier_nation) & (F.col("cust_nation") == customer_nation)
    if both_ways:
        pair = pair | ((F.col("supp_nation") == customer_nation) & (F.col("cust_nation") == supplier_nation))
    return (
        _trade_by_nations(t, _trade_per_provider(t, first, last, cust), supp)
        .where(pair)
        .orderBy("supp_nation", "cust_nation", "l_year")
    )


def nation_trade_both_ways(
    t: Tables,
    supplier_nation: str = "FRANCE",
    customer_nation: str = "GERMANY",
    first: DateLike = "1995-01-01",
    last: DateLike = "1996-12-31",
) -> DataFrame:
    """``nation_trade_volume`` in both directions between the two nations."""
    return nation_trade_volume(t, supplier_nation, customer_nation, first, last, both_ways=True)


def nation_trade_matrix(t: Tables, first: DateLike = "1995-01-01", last: DateLike = "1996-12-31") -> DataFrame:
    """Revenue per ship year for every ordered pair of provider and buyer nation, in one pass."""
    supp, cust = _nation_roles(t.dimension("geo_nation"))
    return _trade_by_nations(t, _trade_per_provider(t, first, last, cust), supp).orderBy(
        "supp_nation", "cust_nation", "l_year"
    )


# --------------------------------------------------------------------------- market share


def _market_lines(t: Tables, part_type: str, first: DateLike, last: DateLike, region: str | None) -> DataFrame:
    """Lines of ``part_type`` ordered in ``[first, last]`` with provider nation and buyer region."""
    regions = t.dimension("geo_region")
    if region is not None:
        regions = regions.where(F.col("r_name") == region)
    buyer_nations = broadcast_if_small(
        t.dimension("geo_nation")
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
        .select(F.col("n_nationkey").alias("bn"), "r_name")
    )
    parts = t.product.where(F.col("p_type") == part_type).select("p_partkey")
    lines = (
        t.purchase_line.select("l_orderkey", "l_partkey", "l_suppkey", net_revenue().alias("volume"))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(t.provider.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
        .join(_nation_names(t, "s_nationkey", "supp_nation"), "s_nationkey")
    )
    orders = (
        t.purchase.where(in_range("o_orderdate", first, last))
        .select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("o_year"))
        .join(t.buyer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(buyer_nations, F.col("c_nationkey") == F.col("bn"))
    )
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))


def market_share(
    t: Tables,
    nation: str = "BRAZIL",
    region: str = "AMERICA",
    part_type: str = "ECONOMY ANODIZED STEEL",
    first: DateLike = "1995-01-01",
    last: DateLike = "1996-12-31",
) -> DataFrame:
    """Per order year, ``nation``'s providers' share (0 to 1) of ``part_type`` revenue
    from buyers in ``region``."""
    joined = _market_lines(t, part_type, first, last, region)
    nation_volume = F.when(F.col("supp_nation") == nation, F.col("volume")).otherwise(F.lit(0))
    return (
        joined.groupBy("o_year")
        .agg(share(F.sum(nation_volume), F.sum("volume")).alias("mkt_share"))
        .orderBy("o_year")
    )


def market_share_all_nations(
    t: Tables,
    part_type: str = "ECONOMY ANODIZED STEEL",
    first: DateLike = "1995-01-01",
    last: DateLike = "1996-12-31",
) -> DataFrame:
    """Every provider nation's yearly share of ``part_type`` revenue from each buyer region.

    Volume is summed per region, year and provider nation.  Each region-year
    then gathers its at most one-entry-per-nation volumes into a map, bounded
    by the nation dimension, and lists every nation, at share 0 when it sold
    nothing there; the aggregate is computed once.
    """
    per_nation = (
        _market_lines(t, part_type, first, last, None)
        .groupBy("r_name", "o_year", "supp_nation")
        .agg(F.sum("volume").alias("volume"))
    )
    cells = per_nation.groupBy("r_name", "o_year").agg(
        F.map_from_entries(F.collect_list(F.struct("supp_nation", "volume"))).alias("by_nation"),
        F.sum("volume").alias("total"),
    )
    # Every nation name, as one array value: bounded by the nation dimension.
    all_nations = t.dimension("geo_nation").select(F.array_distinct(F.collect_list("n_name"))).scalar()
    grid = cells.select("r_name", "o_year", "total", "by_nation", F.explode(all_nations).alias("n_name"))
    volume = F.coalesce(F.try_element_at(F.col("by_nation"), F.col("n_name")), F.lit(Decimal(0)))
    return grid.select(
        "r_name", "o_year", "n_name", share(volume, F.col("total")).alias("mkt_share")
    ).orderBy("r_name", "o_year", "n_name")


# --------------------------------------------------------------------------- product profit


def product_profit(t: Tables, name_contains: str = "green") -> DataFrame:
    """Profit per provider nation and order year on products whose name contains a word.

    Profit of a line is its revenue less ``ps_supplycost * l_quantity`` of its
    offer.  Lines are summed per order and provider nation before the join to
    orders, which is the only join whose both sides grow with the data.
    """
    parts = t.product.where(F.col("p_name").contains(name_contains)).select("p_partkey")
    offers = t.offer.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    amount = net_revenue() - F.col("ps_supplycost") * F.col("l_quantity")
    lines = (
        t.purchase_line.select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount")
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
        .join(t.provider.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy("l_orderkey", "s_nationkey")
        .agg(F.sum(amount).alias("amount"))
    )
    orders = t.purchase.select("o_orderkey", F.year("o_orderdate").alias("o_year"))
    per_year = (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("s_nationkey", "o_year")
        .agg(F.sum("amount").alias("sum_profit"))
    )
    return (
        per_year.join(_nation_names(t, "s_nationkey", "nation"), "s_nationkey")
        .groupBy("nation", "o_year")
        .agg(F.sum("sum_profit").alias("sum_profit"))
        .orderBy(F.asc("nation"), F.desc("o_year"))
    )


# --------------------------------------------------------------------------- promotion share


def _promo_sums(lines: DataFrame, t: Tables, type_prefix: str, keys: list):
    per_part = lines.groupBy("l_partkey", *keys).agg(F.sum(net_revenue()).alias("rev"))
    joined = per_part.join(t.product.select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"))
    promo = F.when(F.col("p_type").startswith(type_prefix), F.col("rev")).otherwise(F.lit(0))
    return joined, promo


def promo_revenue_share(
    t: Tables, start: DateLike = "1995-09-01", months: int = 1, type_prefix: str = "PROMO"
) -> DataFrame:
    """Percentage (0 to 100) of revenue shipped in the period from promotional product types."""
    lines = t.purchase_line.where(in_period("l_shipdate", start, months))
    joined, promo = _promo_sums(lines, t, type_prefix, [])
    return joined.agg(share(F.sum(promo), F.sum("rev"), 100.0).alias("promo_revenue"))


def promo_revenue_share_monthly(t: Tables, type_prefix: str = "PROMO") -> DataFrame:
    """``promo_revenue_share`` for every calendar month of ship dates."""
    joined, promo = _promo_sums(t.purchase_line, t, type_prefix, [month_start("l_shipdate").alias("ship_month")])
    return (
        joined.groupBy("ship_month")
        .agg(share(F.sum(promo), F.sum("rev"), 100.0).alias("promo_revenue"))
        .orderBy("ship_month")
    )


# --------------------------------------------------------------------------- small quantity revenue


def small_quantity_revenue(
    t: Tables,
    brand: str = "Brand#23",
    container: str = "MED BOX",
    ratio: float | Decimal = Decimal("0.2"),
    years: float = 7.0,
    baseline: str = "global",
) -> DataFrame:
    """Yearly undiscounted revenue of small-quantity lines of one brand and container.

    Small means ``l_quantity < ratio * average``; the average is over all lines
    (``baseline='global'``) or over the line's own product (``'part'``).  The
    test is ``quantity * count < ratio * sum``, exact in decimals.
    """
    r = decimal_lit(ratio)
    parts = t.product.where((F.col("p_brand") == brand) & (F.col("p_container") == container)).select("p_partkey")
    if baseline == "global":
        stats = t.purchase_line.select(
            F.struct(F.sum("l_quantity").alias("s"), F.count("l_quantity").alias("n")).alias("st")
        ).scalar()
        lines = t.purchase_line.select("l_partkey", "l_quantity", "l_extendedprice").join(
            parts, F.col("l_partkey") == F.col("p_partkey")
        )
        kept = lines.where(F.col("l_quantity") * stats.getField("n") < r * stats.getField("s"))
    elif baseline == "part":
        # A product has few different quantities, so summing per quantity first folds a hot one.
        sums = (
            rows_of_few_keys(t.purchase_line, "l_partkey", parts, "p_partkey").groupBy("l_partkey", "l_quantity")
            .agg(F.sum("l_extendedprice").alias("l_extendedprice"), F.count("l_quantity").alias("lines"))
            .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        )
        one = F.struct("l_quantity", "l_extendedprice", "lines")
        per_part = sums.groupBy("l_partkey").agg(
            F.sum(F.col("l_quantity") * F.col("lines")).alias("s"), F.sum("lines").alias("n"), F.collect_list(one).alias("quantities")
        )
        kept = per_part.select("s", "n", F.inline("quantities")).where(F.col("l_quantity") * F.col("n") < r * F.col("s"))
    else:
        raise ValueError(f"baseline must be 'global' or 'part', not {baseline!r}")
    return kept.agg((F.sum("l_extendedprice").cast("double") / F.lit(float(years))).alias("avg_yearly"))


def small_quantity_revenue_per_part(t: Tables) -> DataFrame:
    """``small_quantity_revenue`` with each product's own average quantity as the baseline."""
    return small_quantity_revenue(t, baseline="part")


# --------------------------------------------------------------------------- summaries


def pricing_summary(t: Tables) -> DataFrame:
    """Quantities, prices, discounts and charges of all lines per return flag and line status."""
    charge = net_revenue() * (F.lit(1) + F.col("l_tax"))
    mean = lambda c: (F.sum(c).cast("double") / F.count(c)).alias
    return (
        t.purchase_line.groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").alias("sum_qty"),
            F.sum("l_extendedprice").alias("sum_base_price"),
            F.sum(net_revenue()).alias("sum_disc_price"),
            F.sum(charge).alias("sum_charge"),
            mean("l_quantity")("avg_qty"),
            mean("l_extendedprice")("avg_price"),
            F.try_divide(F.sum("l_discount").cast("double"), F.count("l_discount")).alias("avg_disc"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .orderBy("l_returnflag", "l_linestatus")
    )


def top_revenue_providers_by_quarter(t: Tables) -> DataFrame:
    """For every ship quarter, the providers with the largest revenue; ties all stay.

    Lines are summed per provider and quarter before the provider join.
    """
    sums = t.purchase_line.groupBy(quarter_start("l_shipdate").alias("quarter_start"), "l_suppkey").agg(F.sum(net_revenue()).alias("total_revenue"))
    known = sums.join(t.provider.select("s_suppkey", "s_name", "s_address", "s_phone"), F.col("l_suppkey") == F.col("s_suppkey"))
    best = known.groupBy(F.col("quarter_start").alias("quarter")).agg(F.max("total_revenue").alias("most"))
    at_most = (F.col("quarter_start") == F.col("quarter")) & (F.col("total_revenue") == F.col("most"))
    columns = ["quarter_start", "s_suppkey", "s_name", "s_address", "s_phone", "total_revenue"]
    return known.join(best, at_most).select(*columns).orderBy("quarter_start", "s_suppkey")


def products_bought_together(t: Tables, min_orders: int = 2) -> DataFrame:
    """Pairs of products on at least ``min_orders`` common orders, with their lift over chance.

    Each order lists its distinct products once, and pairs are formed within an
    order; counts of a pair or product are folded in the map tasks, however common it is.
    """
    baskets = t.purchase_line.groupBy("l_orderkey").agg(F.array_sort(F.collect_set("l_partkey")).alias("parts"))
    orders = baskets.agg(F.count(F.lit(1))).scalar()
    each = baskets.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("orders"))
    firsts = baskets.select("parts", F.posexplode("parts").alias("place", "part_a"))
    pairs = firsts.select("part_a", F.explode(F.slice("parts", F.col("place") + 2, F.size("parts"))).alias("part_b"))
    common = pairs.groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("pair_orders")).where(F.col("pair_orders") >= min_orders)
    of = lambda role: each.select(F.col("part").alias(f"part_{role}"), F.col("orders").alias(f"{role}_orders"))
    lift = (F.col("pair_orders") * orders).cast("double") / (F.col("a_orders") * F.col("b_orders")).cast("double")
    return common.join(of("a"), "part_a").join(of("b"), "part_b").select(
        "part_a", "part_b", "pair_orders", "a_orders", "b_orders", lift.alias("lift")
    )


def forgone_discount_revenue(
    t: Tables, min_discount: Decimal = Decimal("0.05"), max_discount: Decimal = Decimal("0.07"), quantity_below: int = 24
) -> DataFrame:
    """Per ship year, the discounts given on lines of small quantity with a discount in the inclusive range."""
    given = F.col("l_discount").between(decimal_lit(min_discount), decimal_lit(max_discount)) & (F.col("l_quantity") < quantity_below)
    return (
        t.purchase_line.where(given)
        .groupBy(F.year("l_shipdate").alias("ship_year"))
        .agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).cast("decimal(38,4)").alias("forgone_revenue"))
        .orderBy("ship_year")
    )


def line_price_percentiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """The 50th, 90th and 99th percentile of line prices per brand, estimated by mergeable quantile sketches.

    A percentile is a price that occurs, and its rank is off by at most a share
    ``1 / accuracy`` of the brand's lines.  Sketches are built in the map tasks, so no
    line is shuffled for them and a brand with very many lines costs no more.
    """
    lines = t.purchase_line.select("l_partkey", "l_extendedprice").join(
        t.product.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey")
    )
    estimates = F.percentile_approx("l_extendedprice", [0.5, 0.9, 0.99], accuracy).alias("prices")
    found = lines.groupBy("p_brand").agg(F.count(F.lit(1)).alias("line_count"), estimates)
    names = ("price_p50", "price_p90", "price_p99")
    return found.select("p_brand", "line_count", *[F.col("prices")[i].alias(n) for i, n in enumerate(names)]).orderBy("p_brand")


def product_revenue_concentration(t: Tables) -> DataFrame:
    """All products by revenue, with the running sum of the products that sold at least as much and its share of the total.

    Products of equal revenue share a rank and a running sum.
    """
    sums = t.purchase_line.groupBy("l_partkey").agg(F.sum(net_revenue()).cast("decimal(38,4)").alias("revenue"))
    products = sums.where("revenue is not null").join(t.product.select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))
    ranked = running_totals(products.select("p_partkey", "p_name", "revenue"), "revenue", "cumulative_revenue", "revenue_rank")
    total = products.agg(F.sum("revenue")).scalar()
    columns = ["p_partkey", "p_name", "revenue", "revenue_rank", F.col("cumulative_revenue").cast("decimal(38,4)").alias("cumulative_revenue")]
    return ranked.select(*columns, share(F.col("cumulative_revenue"), total).alias("cumulative_share"))


def sales_totals_all_levels(t: Tables) -> DataFrame:
    """Revenue, lines and buyers per region, nation and order year, with the totals over nations, regions and years.

    Lines are summed per order, orders per buyer and year.  A buyer's years are then
    added up, so that it counts once in totals over years, and only the sums per nation
    and year go on to the higher levels: the lines are read once for all six.
    """
    per_order = t.purchase_line.groupBy("l_orderkey").agg(F.sum(net_revenue()).alias("revenue"), F.count(F.lit(1)).alias("line_count"))
    orders = t.purchase.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"))
    sums = [F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count")]
    per_buyer = per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).groupBy("o_custkey", "order_year").agg(*sums)

    # A repeated buyer row repeats all that buyer's lines.
    buyers = t.buyer.groupBy("c_custkey", "c_nationkey").agg(F.count(F.lit(1)).alias("copies"))
    regions = t.dimension("geo_region").select("r_regionkey", F.col("r_name").alias("region"))
    nations = t.dimension("geo_nation").join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    places = broadcast_if_small(nations.select("n_nationkey", F.col("n_name").alias("nation"), "region"))
    placed = (
        per_buyer.join(buyers, F.col("o_custkey") == F.col("c_custkey"))
        .join(places, F.col("c_nationkey") == F.col("n_nationkey"))
        .withColumns({c: (F.col(c) * F.col("copies")).cast(kind) for c, kind in (("revenue", "decimal(38,4)"), ("line_count", "bigint"))})
    )
    place = ["region", "nation"]
    every_year = placed.groupingSets([[*place, "c_custkey", "order_year"], [*place, "c_custkey"]], *place, "c_custkey", "order_year").agg(*sums)
    by_nation = every_year.groupBy(*place, "order_year").agg(*sums, F.count(F.lit(1)).alias("buyer_count"))
    levels = by_nation.groupingSets([[*place, "order_year"], ["region", "order_year"], ["order_year"]], *place, "order_year")
    totals = levels.agg(*sums, F.sum("buyer_count").alias("buyer_count"))
    return totals.select("region", "nation", "order_year", F.col("revenue").cast("decimal(38,4)").alias("revenue"), "line_count", "buyer_count")
