"""Buyer reports: geography, returns, order counts, large orders and dormant buyers.

Line and order measures are summed per buyer key before the buyer table is
joined, so the biggest join carries one row per key; a buyer with a large
share of all orders is folded by partial aggregation on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from supplyscope.functions.expressions import (
    DateLike,
    date_lit,
    has_words_in_order,
    in_period,
    net_revenue,
    month_start,
    quarter_start,
)
from supplyscope.operators.relational import top_k
from supplyscope.sources.schemas import MONEY
from supplyscope.sources.catalog import Tables, broadcast_if_small


def customer_geography(t: Tables) -> DataFrame:
    """Every buyer row with its nation and region names, sorted by buyer name.

    Buyers whose nation key is null or unknown are left out; repeated buyer
    rows stay repeated.
    """
    places = t.dimension("geo_nation").join(
        t.dimension("geo_region"), F.col("n_regionkey") == F.col("r_regionkey")
    )
    return (
        t.buyer.select("c_name", "c_nationkey")
        .join(broadcast_if_small(places.select("n_nationkey", "n_name", "r_name")), F.col("c_nationkey") == F.col("n_nationkey"))
        .select(F.col("c_name").alias("customer_name"), F.col("n_name").alias("nation"), F.col("r_name").alias("region"))
        .orderBy(F.asc_nulls_last("customer_name"))
    )


# --------------------------------------------------------------------------- returned items


def _returned_revenue_per_buyer(t: Tables, orders: DataFrame, keys: Sequence) -> DataFrame:
    lines = t.purchase_line.where(F.col("l_returnflag") == "R").select("l_orderkey", net_revenue().alias("rev"))
    return (
        orders.join(lines, F.col("o_orderkey") == F.col("l_orderkey"))
        .groupBy("o_custkey", *keys)
        .agg(F.sum("rev").alias("rev"))
    )


_BUYER_GROUP = ["c_custkey", "c_name", "c_acctbal", "c_phone", "n_name", "c_address", "c_comment"]


def returned_item_losses(
    t: Tables, start: DateLike = "1993-10-01", months: int = 3, limit: int | None = 20
) -> DataFrame:
    """Buyers who lost most revenue through returned lines on orders of one period.

    Returned lines are summed per buyer key first; the buyer and nation are
    joined to that sum.  Top ``limit`` by revenue, nulls last.
    """
    orders = t.purchase.where(in_period("o_orderdate", start, months)).select("o_orderkey", "o_custkey")
    per_buyer = _returned_revenue_per_buyer(t, orders, [])
    buyers = t.buyer.join(
        t.dimension("geo_nation").select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey")
    )
    grouped = (
        buyers.join(per_buyer, F.col("c_custkey") == F.col("o_custkey"))
        .groupBy(*_BUYER_GROUP)
        .agg(F.sum("rev").alias("revenue"))
    )
    ranked = top_k(grouped, [F.desc_nulls_last("revenue"), F.asc("c_custkey")], limit)
    return ranked.select(
        "c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address", "c_phone", "c_comment"
    )


def returned_item_losses_by_quarter(t: Tables) -> DataFrame:
    """Revenue lost through returned lines per order quarter and buyer, all at once."""
    orders = t.purchase.select("o_orderkey", "o_custkey", quarter_start("o_orderdate").alias("quarter_start"))
    per_buyer = _returned_revenue_per_buyer(t, orders, ["quarter_start"])
    buyers = t.buyer.select("c_custkey", "c_name", "c_nationkey").join(
        t.dimension("geo_nation").select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey")
    )
    return (
        buyers.join(per_buyer, F.col("c_custkey") == F.col("o_custkey"))
        .groupBy("quarter_start", "c_custkey", "c_name", "n_name")
        .agg(F.sum("rev").alias("revenue"))
        .select("quarter_start", "c_custkey", "c_name", "n_name", "revenue")
        .orderBy("quarter_start", F.desc_nulls_last("revenue"), "c_custkey")
    )


def returned_item_losses_since(t: Tables, months: int = 3) -> DataFrame:
    """Revenue lost through returned lines per buyer, in periods of ``months`` counted back from the latest order date.

    Period ends are shifted from the latest date itself; a day that a month lacks
    becomes its last day.
    """
    latest = t.purchase.agg(F.max("o_orderdate")).scalar()
    month = lambda date: 12 * F.year(date) + F.month(date)
    # An order of the same calendar month as a period's end, but after it, is in the next later period.
    whole = F.floor((month(latest) - month("o_orderdate")) / months).cast("int")
    period = whole - (F.col("o_orderdate") > F.add_months(latest, -months * whole)).cast("int")
    orders = t.purchase.select("o_orderkey", "o_custkey", period.alias("period"))
    per_buyer = _returned_revenue_per_buyer(t, orders, ["period"])
    buyers = t.buyer.join(t.dimension("geo_nation").select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"))
    grouped = buyers.join(per_buyer, F.col("c_custkey") == F.col("o_custkey")).groupBy("period", *_BUYER_GROUP).agg(F.sum("rev").alias("revenue"))
    end = F.add_months(latest, -months * F.col("period"))
    start = F.date_add(F.add_months(latest, -months * (F.col("period") + 1)), 1)
    columns = ["c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address", "c_phone", "c_comment"]
    return grouped.select(start.alias("period_start"), end.alias("period_end"), *columns).orderBy(
        F.desc("period_end"), F.desc_nulls_last("revenue"), "c_custkey"
    )


def buyer_cohort_retention(t: Tables) -> DataFrame:
    """For buyers grouped by the month of their first order, the share that orders again in each later month."""
    months = t.purchase.select("o_custkey", month_start("o_orderdate").alias("month")).distinct()
    months = months.join(t.buyer.select("c_custkey").distinct(), F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    first = months.groupBy(F.col("o_custkey").alias("buyer")).agg(F.min("month").alias("cohort_month"))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    active = months.join(first, F.col("o_custkey") == F.col("buyer")).groupBy("cohort_month", since.alias("months_since"))
    active = active.agg(F.count(F.lit(1)).alias("active_buyers"))
    # Every buyer of a cohort is active in its first month.
    sizes = active.where("months_since = 0").select(F.col("cohort_month").alias("cohort"), F.col("active_buyers").alias("cohort_size"))
    joined = active.join(sizes, F.col("cohort_month") == F.col("cohort"))
    share = F.col("active_buyers").cast("double") / F.col("cohort_size")
    return joined.select("cohort_month", "months_since", "active_buyers", "cohort_size", share.alias("retention")).orderBy("cohort_month", "months_since")


# --------------------------------------------------------------------------- order counts


def order_count_distribution(t: Tables, excluded_words: Sequence[str] = ("special", "requests")) -> DataFrame:
    """How many buyer keys have 0, 1, 2, ... orders, ignoring orders whose comment
    holds ``excluded_words`` in that order (a null comment does not count either).

    A buyer key's count is the number of matching (buyer row, order row) pairs:
    the buyer rows and the counted orders are tallied per key separately and
    multiplied, so neither side is joined row by row.
    """
    counted = t.purchase.where(~has_words_in_order("o_comment", excluded_words))
    orders_per_key = counted.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n_orders"))
    rows_per_key = t.buyer.groupBy("c_custkey").agg(F.count(F.lit(1)).alias("n_rows"))
    per_buyer = rows_per_key.join(orders_per_key, F.col("c_custkey") == F.col("o_custkey"), "left").select(
        (F.col("n_rows") * F.coalesce(F.col("n_orders"), F.lit(0))).alias("c_count")
    )
    return (
        per_buyer.groupBy("c_count")
        .agg(F.count(F.lit(1)).alias("custdist"))
        .orderBy(F.desc("custdist"), F.desc("c_count"))
    )


# --------------------------------------------------------------------------- large orders

# The type of a sum of line quantities, as Spark types a sum of ``decimal(15,2)``.
PURCHASE_LINE_QUANTITY_SUM = DecimalType(MONEY.precision + 10, MONEY.scale)


def large_volume_orders(t: Tables, min_quantity: int = 300, limit: int | None = None) -> DataFrame:
    """Orders whose lines total more than ``min_quantity``, with buyer, date and price.

    Lines are read once: their quantity is summed per order, filtered, and
    that one value is carried through the joins, so the total for an order is
    multiplied by its repeated buyer and order rows as a row-by-row join would.
    """
    big = (
        t.purchase_line.groupBy("l_orderkey")
        .agg(F.sum("l_quantity").alias("q"))
        .where(F.col("q") > F.lit(min_quantity))
    )
    grouped = (
        t.purchase.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
        .join(big, F.col("o_orderkey") == F.col("l_orderkey"))
        .join(t.buyer.select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
        .agg(F.sum("q").cast(PURCHASE_LINE_QUANTITY_SUM).alias("total_quantity"))
    )
    order = [F.desc_nulls_last("o_totalprice"), F.asc("o_orderdate"), F.asc("o_orderkey")]
    return top_k(grouped, order, limit)


def large_volume_orders_top100(t: Tables, min_quantity: int = 300) -> DataFrame:
    """The 100 most expensive large-volume orders."""
    return large_volume_orders(t, min_quantity=min_quantity, limit=100)


# --------------------------------------------------------------------------- dormant buyers

# Phone country codes of the dormant-buyer question.
DORMANT_CODES: tuple[str, ...] = ("13", "31", "23", "29", "30", "18", "17")


def dormant_customers(
    t: Tables, codes: Sequence[str] | None = DORMANT_CODES, since: DateLike | Column | None = None
) -> DataFrame:
    """Per phone country code, buyers with no orders and an above-average positive balance.

    The average is over buyer rows with a positive balance and a listed code
    (``codes=None`` takes every non-null phone), buyers with orders included.
    With ``since``, only orders on or after that date make a buyer active.
    The average test is ``balance * count > sum``, exact in decimals.
    """
    code = F.substring("c_phone", 1, 2)
    listed = F.col("c_phone").isNotNull() if codes is None else code.isin(*codes)
    candidates = t.buyer.where(listed).select(code.alias("cntrycode"), "c_custkey", "c_acctbal")
    stats = candidates.where(F.col("c_acctbal") > 0).select(
        F.struct(F.sum("c_acctbal").alias("s"), F.count("c_acctbal").alias("n")).alias("st")
    ).scalar()
    rich = candidates.where(F.col("c_acctbal") * stats.getField("n") > stats.getField("s"))
    orders = t.purchase
    if since is not None:
        cut = since if isinstance(since, Column) else date_lit(since)
        orders = orders.where(F.col("o_orderdate") >= cut)
    active = orders.select("o_custkey").distinct()
    dormant = rich.join(active, F.col("c_custkey") == F.col("o_custkey"), "left_anti")
    return (
        dormant.groupBy("cntrycode")
        .agg(F.count(F.lit(1)).alias("numcust"), F.sum("c_acctbal").alias("totacctbal"))
        .orderBy("cntrycode")
    )


def dormant_customers_all_codes(t: Tables) -> DataFrame:
    """``dormant_customers`` over every phone country code in the data."""
    return dormant_customers(t, codes=None)


def dormant_customers_since(
    t: Tables, since: DateLike | None = None, years: int = 7, codes: Sequence[str] = DORMANT_CODES
) -> DataFrame:
    """Dormant buyers counted as those with no orders on or after ``since``.

    Without ``since`` the cut is ``years`` before the latest order date in the
    data, the question's "no orders for seven years" read against the data's
    own present.
    """
    if since is None:
        latest = t.purchase.agg(F.max("o_orderdate")).scalar()
        return dormant_customers(t, codes=codes, since=F.add_months(latest, -12 * years))
    return dormant_customers(t, codes=codes, since=since)
