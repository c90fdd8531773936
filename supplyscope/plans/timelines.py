"""Reports on what happens before, near or at the same time as something else.

Each first adds up what a buyer or provider did on one day.  Windows then run over
one row per day, so their size is bounded by the calendar, however many rows a buyer,
product or provider has, and no two tables are paired on a range of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.expressions import received_late
from supplyscope.sources.catalog import Tables, dealt_out

_ALL_BEFORE = (Window.unboundedPreceding, -1)


def _orders(t: Tables) -> DataFrame:
    """Key, buyer and date of every order, copies once."""
    return t.purchase.select("o_orderkey", "o_custkey", "o_orderdate").distinct()


def last_before(asked: DataFrame, known: DataFrame, keys: Sequence[str], day: str, values: Sequence[str]) -> DataFrame:
    """An as-of join: ``asked`` with the row of ``known`` that has the same keys and the latest earlier ``day``.

    Both have the ``keys`` and a date ``day``, and ``known`` has at most one row for each of
    them.  The found date is ``last_<day>``; it and the ``values`` are null where there is
    no earlier row.  The different days asked for and the known ones are put in one
    order, in which each takes over the last known row before it.
    """
    last = F.struct(F.col(day).alias(f"last_{day}"), *values)
    days = asked.select(*keys, day).distinct().withColumn("known", F.lit(None).cast(known.select(last.alias("x")).schema["x"].dataType))
    order = Window.partitionBy(*keys).orderBy(F.datediff(day, F.lit("1970-01-01"))).rangeBetween(*_ALL_BEFORE)
    both = days.withColumn("asked", F.lit(True)).unionByName(known.select(*keys, day, last.alias("known"), F.lit(False).alias("asked")))
    found = both.withColumn("found", F.last("known", ignorenulls=True).over(order)).where("asked").select(*keys, day, "found.*")
    return asked.join(found, [*keys, day], "left")


def last_delivery_before_order(t: Tables) -> DataFrame:
    """For every order, the buyer's last delivery on an earlier day, how many lines came then and how many of them late."""
    orders = _orders(t)
    lines = t.purchase_line.select("l_orderkey", "l_linenumber", "l_commitdate", "l_receiptdate").where("l_receiptdate is not null").distinct()
    per_order = lines.groupBy("l_orderkey", "l_receiptdate").agg(
        F.count(F.lit(1)).alias("lines_received"), F.count_if(received_late()).alias("late_lines")
    )
    deliveries = (
        per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey", F.col("l_receiptdate").alias("day"))
        .agg(F.sum("lines_received").alias("lines_received"), F.sum("late_lines").alias("late_lines"))
    )
    found = last_before(orders.withColumnRenamed("o_orderdate", "day"), deliveries, ["o_custkey"], "day", ["lines_received", "late_lines"])
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("lines_received", "late_lines")]
    days_since = F.datediff("day", "last_day").alias("days_since")
    return found.select("o_orderkey", "o_custkey", F.col("day").alias("o_orderdate"), F.col("last_day").alias("last_receipt"), days_since, *counts)


def buyer_active_periods(t: Tables, gap_days: int = 90) -> DataFrame:
    """Every buyer's orders in periods without a gap of more than ``gap_days`` days, and the silence before each period."""
    orders = t.purchase.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice").distinct()
    daily = orders.groupBy("o_custkey", "o_orderdate").agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("price"))
    order = Window.partitionBy("o_custkey").orderBy("o_orderdate")
    gap = F.datediff("o_orderdate", F.lag("o_orderdate").over(order))
    periods = daily.withColumn("silent", F.when(gap > gap_days, gap)).withColumn("period", F.count("silent").over(order))
    return periods.groupBy("o_custkey", "period").agg(
        F.min("o_orderdate").alias("period_start"),
        F.max("o_orderdate").alias("period_end"),
        F.sum("orders").alias("order_count"),
        F.sum("price").cast("decimal(25,2)").alias("total_price"),
        F.max("silent").alias("silent_days"),
    ).drop("period")


def possible_double_orders(t: Tables, days: int = 7) -> DataFrame:
    """Products on an order that the same buyer also ordered at most ``days`` days before or after, on another order.

    Equal quantities of one product that a buyer ordered on one day are counted
    together; windows over the days around then count the others.  Lines are dealt out
    by order and then by buyer and product, in shares that do not grow with the table.
    """
    lines = t.purchase_line.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    lines = dealt_out(lines, t.purchase_line, "l_orderkey").distinct()
    items = lines.groupBy("l_orderkey", "l_partkey").agg(F.sum("l_quantity").cast("decimal(25,2)").alias("quantity"))
    orders = dealt_out(t.purchase.select("o_orderkey", "o_custkey", "o_orderdate"), t.purchase_line, "o_orderkey").distinct()
    items = items.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select("o_orderkey", "l_partkey", "o_custkey", "o_orderdate", "quantity")

    pair, when = ["o_custkey", "l_partkey"], ["o_orderdate", "quantity"]
    same = dealt_out(items, t.purchase_line, *pair).groupBy(*pair, *when).agg(F.collect_list("o_orderkey").alias("orders"))
    same = same.withColumns({"items": F.size("orders").cast("long"), "day": F.datediff("o_orderdate", F.lit("1970-01-01"))})
    ordered = Window.partitionBy(*pair).orderBy("day")
    equal = Window.partitionBy(*pair, "quantity").orderBy("day")
    around = lambda window: F.sum("items").over(window.rangeBetween(-days, days)) - 1
    gaps = [
        F.when(F.sum("items").over(ordered.rangeBetween(0, 0)) > 1, 0),
        F.col("day") - F.max("day").over(ordered.rangeBetween(*_ALL_BEFORE)),
        F.min("day").over(ordered.rangeBetween(1, Window.unboundedFollowing)) - F.col("day"),
    ]
    counted = same.select("orders", *pair, *when, around(ordered).alias("near_orders"), around(equal).alias("same_quantity"), F.least(*gaps).alias("nearest_days"))
    found = counted.where("near_orders > 0").dropna(subset=[*pair, *when])
    return found.select(F.explode("orders").alias("o_orderkey"), "l_partkey", "o_custkey", *when, "near_orders", "same_quantity", "nearest_days")


def provider_transit_load(t: Tables) -> DataFrame:
    """Per provider, the lines under way, the day with most of them, and how many pairs were under way on a common day.

    A line begins on its ship date and ends on its receipt date.  Of all pairs, those
    are apart in which one line ends before the other begins; they follow from running
    counts per day, so no pair is ever formed.
    """
    dates = ["l_suppkey", "l_shipdate", "l_receiptdate"]
    lines = t.purchase_line.where("l_suppkey is not null and l_shipdate <= l_receiptdate").select("l_orderkey", "l_linenumber", *dates).distinct()
    sides = [F.struct(F.col(day).alias("day"), F.lit(begins).alias("begun"), F.lit(1 - begins).alias("ended")) for day, begins in (("l_shipdate", 1), ("l_receiptdate", 0))]
    daily = lines.select("l_suppkey", F.inline(F.array(*sides))).groupBy("l_suppkey", "day").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    order = Window.partitionBy("l_suppkey").orderBy("day")
    gone = F.coalesce(F.sum("ended").over(order.rowsBetween(*_ALL_BEFORE)), F.lit(0))
    load = daily.withColumn("gone", gone).withColumn("under_way", F.sum("begun").over(order) - F.col("gone"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    totals = load.groupBy("l_suppkey").agg(
        F.sum("begun").alias("line_count"),
        F.max("under_way").alias("peak_lines"),
        F.min_by("day", F.struct(-F.col("under_way"), "day")).alias("peak_day"),
        F.sum(wide("begun") * wide("gone")).alias("apart"),
    )
    pairs = (wide("line_count") * (wide("line_count") - 1) / 2).cast("decimal(38,0)") - F.col("apart")
    return totals.select("l_suppkey", "line_count", "peak_lines", "peak_day", pairs.cast("bigint").alias("overlapping_pairs"))
