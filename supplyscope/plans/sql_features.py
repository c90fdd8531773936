"""Short reports, one per SQL feature the standard reports are built from.

Each answers a small question over the whole tables with one feature in
front: a qualified scan, an alias, a derived table, a literal or column
filter, ``IN``, ``BETWEEN``, ``LIKE``, ``CASE``, a join kind, a scalar
subquery, an aggregate, an ordinal, a sort, or a date and string function.
They double as executable documentation of how each SQL construct reads as
DataFrame code, and each has its plain-SQL statement beside this module.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.expressions import date_lit, in_range, net_revenue
from supplyscope.sources.catalog import Tables

# --------------------------------------------------------------------------- scans and projections


def buyer_rows(t: Tables) -> DataFrame:
    """Every buyer row as stored, with the declared columns and types."""
    return t.buyer


def provider_rows_by_qualified_name(t: Tables, view: str = "supplyscope_provider") -> DataFrame:
    """Every provider row, read back through a schema-qualified name (``global_temp.<view>``)."""
    t.provider.createOrReplaceGlobalTempView(view)
    return t.provider.sparkSession.table(f"global_temp.{view}")


def buyer_nation_names(t: Tables) -> DataFrame:
    """Each buyer's key and name with its nation name, through aliased relations."""
    c = t.buyer.alias("c")
    n = t.dimension("geo_nation").alias("n")
    return c.join(n, F.col("c.c_nationkey") == F.col("n.n_nationkey")).select(
        F.col("c.c_custkey"), F.col("c.c_name"), F.col("n.n_name")
    )


def buyer_contacts(t: Tables) -> DataFrame:
    """Buyer key, name and phone under report-friendly names."""
    return t.buyer.select(
        F.col("c_custkey").alias("buyer_key"), F.col("c_name").alias("buyer_name"), F.col("c_phone").alias("phone")
    )


def line_net_revenue(t: Tables) -> DataFrame:
    """Every line's key and its discounted revenue, a computed column."""
    return t.purchase_line.select("l_orderkey", "l_linenumber", net_revenue().alias("revenue"))


def frequent_buyers(t: Tables, min_orders: int = 10) -> DataFrame:
    """Buyer keys with at least ``min_orders`` order rows, from a derived per-buyer count."""
    per_buyer = t.purchase.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("order_count"))
    return per_buyer.where(F.col("order_count") >= min_orders)


def orders_with_lines(t: Tables) -> DataFrame:
    """Every order row (all columns) that has at least one line."""
    return t.purchase.join(
        t.purchase_line.select(F.col("l_orderkey").alias("lk")), F.col("o_orderkey") == F.col("lk"), "left_semi"
    )


# --------------------------------------------------------------------------- filters and predicates


def discounted_bulk_lines(t: Tables) -> DataFrame:
    """First lines of large, well-discounted, low-tax orders not yet invoiced as normal.

    Uses each comparison: ``>=``, ``>``, ``<=``, ``<>``, ``=`` and ``<``.
    """
    return t.purchase_line.where(
        (F.col("l_quantity") >= 45)
        & (F.col("l_discount") > Decimal("0.05"))
        & (F.col("l_tax") <= Decimal("0.02"))
        & (F.col("l_returnflag") != "N")
        & (F.col("l_linenumber") == 1)
        & (F.col("l_extendedprice") < 50000)
    ).select("l_orderkey", "l_linenumber", "l_quantity", "l_discount", "l_tax", "l_extendedprice")


def late_received_lines(t: Tables) -> DataFrame:
    """Lines received after their commit date, a comparison of two columns."""
    return t.purchase_line.where(F.col("l_commitdate") < F.col("l_receiptdate")).select(
        "l_orderkey", "l_linenumber", "l_commitdate", "l_receiptdate"
    )


def lines_by_listed_modes(t: Tables, modes: tuple[str, ...] = ("MAIL", "SHIP", "AIR")) -> DataFrame:
    """Line count per ship mode for the listed modes."""
    return (
        t.purchase_line.where(F.col("l_shipmode").isin(*modes))
        .groupBy("l_shipmode")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy("l_shipmode")
    )


def orders_in_date_range(t: Tables, first: str = "1995-01-01", last: str = "1996-12-31") -> DataFrame:
    """Key, date and price of orders placed in ``[first, last]``, inclusive."""
    return t.purchase.where(in_range("o_orderdate", first, last)).select("o_orderkey", "o_orderdate", "o_totalprice")


def product_name_patterns(t: Tables) -> DataFrame:
    """Products matched by a prefix, a suffix, a substring and words in order, counted."""
    return t.product.agg(
        F.count_if(F.col("p_type").like("PROMO%")).alias("prefix_count"),
        F.count_if(F.col("p_type").like("%BRASS")).alias("suffix_count"),
        F.count_if(F.col("p_name").like("%green%")).alias("substring_count"),
        F.count_if(F.col("p_name").like("%green%blue%")).alias("ordered_words_count"),
    )


def orders_without_special_requests(t: Tables) -> DataFrame:
    """Orders per status whose comment does not mention special requests; a null comment does not count."""
    return (
        t.purchase.where(~F.col("o_comment").like("%special%requests%"))
        .groupBy("o_orderstatus")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("o_orderstatus")
    )


def line_discount_bands(t: Tables) -> DataFrame:
    """Lines per discount band; a null discount falls to the last band."""
    band = (
        F.when(F.col("l_discount") >= Decimal("0.08"), "high")
        .when(F.col("l_discount") >= Decimal("0.04"), "medium")
        .otherwise("low")
    )
    return t.purchase_line.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("line_count")).orderBy("band")


# --------------------------------------------------------------------------- joins and subqueries


def brand_line_revenue(t: Tables) -> DataFrame:
    """Lines and revenue per product brand, an inner join on the product key."""
    per_part = t.purchase_line.groupBy("l_partkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net_revenue()).alias("rev")
    )
    return (
        per_part.join(t.product.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey"))
        .groupBy("p_brand")
        .agg(F.sum("lines").alias("line_count"), F.sum("rev").alias("revenue"))
        .orderBy("p_brand")
    )


def line_supply_cost(t: Tables) -> DataFrame:
    """Supply cost of the lines per ship mode: lines joined to their offer on both keys."""
    per_offer = t.purchase_line.groupBy("l_partkey", "l_suppkey", "l_shipmode").agg(
        F.sum("l_quantity").alias("qty")
    )
    offers = t.offer.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    return (
        per_offer.join(
            offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))
        )
        .groupBy("l_shipmode")
        .agg(F.sum(F.col("ps_supplycost") * F.col("qty")).alias("supply_cost"))
        .orderBy("l_shipmode")
    )


def above_average_orders(t: Tables) -> DataFrame:
    """Orders per priority whose price is above the average order price (a scalar subquery).

    The test is ``price * count > sum``, exact in decimals.
    """
    stats = t.purchase.select(
        F.struct(F.sum("o_totalprice").alias("s"), F.count("o_totalprice").alias("n")).alias("st")
    ).scalar()
    return (
        t.purchase.where(F.col("o_totalprice") * stats.getField("n") > stats.getField("s"))
        .groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.asc_nulls_last("o_orderpriority"))
    )


# --------------------------------------------------------------------------- aggregates


def order_totals_by_status_priority_year(t: Tables) -> DataFrame:
    """Order rows and total price per status, priority and order year."""
    return (
        t.purchase.groupBy("o_orderstatus", "o_orderpriority", F.year("o_orderdate").alias("o_year"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("o_totalprice").alias("total_price"))
        .orderBy("o_orderstatus", F.asc_nulls_last("o_orderpriority"), "o_year")
    )


def buyers_per_segment(t: Tables) -> DataFrame:
    """Buyer rows per market segment, grouped and sorted by select-list position."""
    return t.buyer.select("c_mktsegment").groupBy(1).agg(F.count(F.lit(1)).alias("buyer_count")).orderBy(1)


def line_totals(t: Tables) -> DataFrame:
    """One row over all lines: row count, total quantity and total revenue."""
    return t.purchase_line.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("l_quantity").alias("total_quantity"),
        F.sum(net_revenue()).alias("revenue"),
    )


def revenue_per_ship_year(t: Tables) -> DataFrame:
    """Sum of discounted revenue per ship year."""
    return (
        t.purchase_line.groupBy(F.year("l_shipdate").alias("l_year"))
        .agg(F.sum(net_revenue()).alias("revenue"))
        .orderBy("l_year")
    )


def lines_and_discounts_per_status(t: Tables) -> DataFrame:
    """Per line status, all lines and the lines with a known discount."""
    return (
        t.purchase_line.groupBy("l_linestatus")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count("l_discount").alias("discounted_count"))
        .orderBy("l_linestatus")
    )


def buyers_per_order_year(t: Tables) -> DataFrame:
    """Distinct buyers with an order, per order year."""
    return (
        t.purchase.groupBy(F.year("o_orderdate").alias("o_year"))
        .agg(F.count_distinct("o_custkey").alias("buyer_count"))
        .orderBy("o_year")
    )


def average_quantity_per_mode(t: Tables) -> DataFrame:
    """Mean line quantity per ship mode, as a double."""
    return (
        t.purchase_line.groupBy("l_shipmode")
        .agg((F.sum("l_quantity").cast("double") / F.count("l_quantity")).alias("avg_quantity"))
        .orderBy("l_shipmode")
    )


def first_order_per_nation(t: Tables) -> DataFrame:
    """Earliest order date of the buyers of each nation."""
    return (
        t.purchase.select("o_custkey", "o_orderdate")
        .join(t.buyer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("c_nationkey")
        .agg(F.min("o_orderdate").alias("first_order"))
        .orderBy("c_nationkey")
    )


def busy_clerks(t: Tables, min_orders: int = 10) -> DataFrame:
    """Clerks who handled more than ``min_orders`` order rows (a filter on a group count)."""
    return (
        t.purchase.groupBy("o_clerk")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") > min_orders)
        .orderBy(F.desc("order_count"), "o_clerk")
    )


# --------------------------------------------------------------------------- sorts


def buyers_by_nation_and_balance(t: Tables) -> DataFrame:
    """Buyers sorted by nation key, then balance descending, then name."""
    return t.buyer.select("c_nationkey", "c_acctbal", "c_name", "c_custkey").orderBy(
        F.asc_nulls_last("c_nationkey"), F.desc_nulls_last("c_acctbal"), F.asc("c_name"), F.asc("c_custkey")
    )


def buyers_per_nation_ranked(t: Tables) -> DataFrame:
    """Buyer rows per nation key, most buyers first, sorted by select-list position."""
    return t.buyer.groupBy("c_nationkey").agg(F.count(F.lit(1)).alias("buyer_count")).orderBy(-2, 1)


# --------------------------------------------------------------------------- dates and strings


def orders_since_date(t: Tables, since: str = "1997-01-01") -> DataFrame:
    """Orders per status placed on or after a date given as ISO text."""
    return (
        t.purchase.where(F.col("o_orderdate") >= F.to_date(F.lit(since)))
        .groupBy("o_orderstatus")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("o_orderstatus")
    )


def orders_in_quarter(t: Tables, start: str = "1995-01-01", months: int = 3) -> DataFrame:
    """Orders per priority placed in ``[start, start + months)``, the end by month arithmetic."""
    end = F.add_months(date_lit(start), months)
    return (
        t.purchase.where((F.col("o_orderdate") >= date_lit(start)) & (F.col("o_orderdate") < end))
        .groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.asc_nulls_last("o_orderpriority"))
    )


def orders_per_year(t: Tables) -> DataFrame:
    """Orders per calendar year of the order date."""
    return (
        t.purchase.groupBy(F.year("o_orderdate").alias("o_year"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("o_year")
    )


def buyers_per_phone_code(t: Tables) -> DataFrame:
    """Buyer rows per phone country code, the first two characters of the phone."""
    return (
        t.buyer.groupBy(F.substring("c_phone", 1, 2).alias("cntrycode"))
        .agg(F.count(F.lit(1)).alias("buyer_count"))
        .orderBy(F.asc_nulls_last("cntrycode"))
    )


# --------------------------------------------------------------------------- further conditions on joins and groups


def _other_provider(t: Tables) -> tuple[DataFrame, Column]:
    """The providers of each order under neutral names, and the condition that a line's order has another one."""
    others = t.purchase_line.select(F.col("l_orderkey").alias("other_order"), F.col("l_suppkey").alias("other_provider")).distinct()
    return others, (F.col("l_orderkey") == F.col("other_order")) & (F.col("l_suppkey") != F.col("other_provider"))


def lines_on_shared_orders(t: Tables) -> DataFrame:
    """Lines per ship mode whose order also has a line of a different provider (a semi join with an inequality)."""
    others, shared = _other_provider(t)
    return t.purchase_line.join(others, shared, "left_semi").groupBy("l_shipmode").agg(F.count(F.lit(1)).alias("line_count")).orderBy("l_shipmode")


def lines_on_unshared_orders(t: Tables) -> DataFrame:
    """Lines per ship mode whose order has no line of a different provider (an anti join with an inequality).

    A line without a provider differs from none, so it counts.
    """
    others, shared = _other_provider(t)
    return t.purchase_line.join(others, shared, "left_anti").groupBy("l_shipmode").agg(F.count(F.lit(1)).alias("line_count")).orderBy("l_shipmode")


def brands_above_average_price(t: Tables) -> DataFrame:
    """Brands whose mean list price is above that of all products (a group compared with one global value)."""
    mean = lambda: F.sum("p_retailprice").cast("double") / F.count("p_retailprice")
    overall = t.product.agg(mean()).scalar()
    return t.product.groupBy("p_brand").agg(mean().alias("mean_price")).where(F.col("mean_price") > overall).orderBy("p_brand")
