"""Delivery reports: late lines per ship mode, late orders per priority, sole late providers.

A line is late when it was received after its commit date; a null date is
never late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.expressions import (
    DateLike,
    in_period,
    month_start,
    quarter_start,
    received_late,
)
from supplyscope.sources.catalog import Tables, broadcast_if_small

# Order priorities counted as high by the ship-mode lateness question.
HIGH_PRIORITIES: tuple[str, ...] = ("1-URGENT", "2-HIGH")


def _priority_counts() -> list[Column]:
    prio = F.col("o_orderpriority")
    high = prio.isin(*HIGH_PRIORITIES)
    return [
        F.count_if(high).alias("high_line_count"),
        F.count_if(prio.isNotNull() & ~high).alias("low_line_count"),
    ]


def _late_shipped_on_time(lines: DataFrame) -> DataFrame:
    """Lines shipped before their commit date and received after it."""
    return lines.where(
        (F.col("l_commitdate") < F.col("l_receiptdate")) & (F.col("l_shipdate") < F.col("l_commitdate"))
    )


def _with_priority(t: Tables, lines: DataFrame) -> DataFrame:
    orders = t.purchase.select("o_orderkey", "o_orderpriority")
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))


def ship_mode_lateness(
    t: Tables,
    modes: Sequence[str] = ("MAIL", "SHIP"),
    start: DateLike = "1994-01-01",
    months: int = 12,
) -> DataFrame:
    """Per ship mode, late-received lines of high-priority and of other orders.

    Lines shipped before their commit date, received after it and within
    ``[start, start + months)``.  A null priority counts in neither column.
    """
    lines = _late_shipped_on_time(
        t.purchase_line.where(F.col("l_shipmode").isin(*modes) & in_period("l_receiptdate", start, months))
    ).select("l_orderkey", "l_shipmode")
    return _with_priority(t, lines).groupBy("l_shipmode").agg(*_priority_counts()).orderBy("l_shipmode")


def ship_mode_lateness_by_year(t: Tables) -> DataFrame:
    """``ship_mode_lateness`` for every ship mode and receipt year at once."""
    lines = _late_shipped_on_time(t.purchase_line).select(
        "l_orderkey", "l_shipmode", F.year("l_receiptdate").alias("l_year")
    )
    return (
        _with_priority(t, lines)
        .groupBy("l_year", "l_shipmode")
        .agg(*_priority_counts())
        .orderBy("l_year", "l_shipmode")
    )


def late_receipt_counts(t: Tables, lines: DataFrame, month_column: str = "receipt_month") -> DataFrame:
    """Late, on-time-shipped lines joined to their orders and counted per receipt
    month and ship mode, split by order priority.  Shared with the streaming job."""
    kept = _late_shipped_on_time(lines).select(
        "l_orderkey", "l_shipmode", month_start("l_receiptdate").alias(month_column)
    )
    return _with_priority(t, kept).groupBy(month_column, "l_shipmode").agg(*_priority_counts())


# --------------------------------------------------------------------------- late orders


def _late_order_keys(t: Tables) -> DataFrame:
    """Distinct keys of orders with a late line, folded per map task before the shuffle."""
    return t.purchase_line.where(received_late()).select(F.col("l_orderkey").alias("late_key")).distinct()


def late_order_priority(t: Tables, start: DateLike = "1993-07-01", months: int = 3) -> DataFrame:
    """Per priority, orders placed in the period that had at least one late line.

    An order with several late lines counts once; a repeated order row counts again.
    """
    orders = t.purchase.where(in_period("o_orderdate", start, months)).select("o_orderkey", "o_orderpriority")
    late = orders.join(_late_order_keys(t), F.col("o_orderkey") == F.col("late_key"), "left_semi")
    return (
        late.groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.asc_nulls_last("o_orderpriority"))
    )


def late_order_priority_q2(t: Tables) -> DataFrame:
    """``late_order_priority`` for the second quarter of 1993, which the question names."""
    return late_order_priority(t, start="1993-04-01", months=3)


def late_order_priority_by_quarter(t: Tables) -> DataFrame:
    """Orders with a late line per order quarter and priority, across all time."""
    orders = t.purchase.select("o_orderkey", "o_orderpriority", quarter_start("o_orderdate").alias("quarter_start"))
    late = orders.join(_late_order_keys(t), F.col("o_orderkey") == F.col("late_key"), "left_semi")
    return (
        late.groupBy("quarter_start", "o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("quarter_start", F.asc_nulls_last("o_orderpriority"))
    )


# --------------------------------------------------------------------------- sole late providers


def sole_late_lines(t: Tables, status: str = "F") -> DataFrame:
    """Per order of ``status``, the one provider that was late on a multi-provider order.

    One scan and one aggregation of the lines, with no self join: an order
    has another provider when its least and greatest non-null ``l_suppkey``
    differ, and one late provider when the least and greatest late
    ``l_suppkey`` agree.  All its late lines with a provider then belong to
    that provider, so their count is the number of qualifying lines.  The
    result has one row per qualifying order row (repeated order rows repeat).
    """
    late = received_late()
    supp = F.col("l_suppkey")
    late_supp = F.when(late, supp)
    per_order = (
        t.purchase_line.groupBy("l_orderkey")
        .agg(
            F.min(supp).alias("lo"),
            F.max(supp).alias("hi"),
            F.min(late_supp).alias("late_lo"),
            F.max(late_supp).alias("late_hi"),
            F.count_if(late & supp.isNotNull()).alias("late_lines"),
        )
        .where((F.col("lo") != F.col("hi")) & (F.col("late_lo") == F.col("late_hi")))
        .select("l_orderkey", F.col("late_lo").alias("l_suppkey"), "late_lines")
    )
    orders = t.purchase.where(F.col("o_orderstatus") == status).select("o_orderkey")
    return per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
        "l_orderkey", "l_suppkey", "late_lines"
    )


def _sole_late_by_provider(t: Tables, status: str, nation: str | None) -> DataFrame:
    nations = t.dimension("geo_nation").select("n_nationkey", "n_name")
    if nation is not None:
        nations = nations.where(F.col("n_name") == nation)
    providers = t.provider.select("s_suppkey", "s_name", "s_nationkey").join(
        broadcast_if_small(nations), F.col("s_nationkey") == F.col("n_nationkey")
    )
    return sole_late_lines(t, status).join(providers, F.col("l_suppkey") == F.col("s_suppkey"))


def sole_late_suppliers(t: Tables, nation: str = "SAUDI ARABIA", status: str = "F") -> DataFrame:
    """Per provider name of ``nation``, late lines on multi-provider orders of ``status``
    where no other provider was late.  Lines are counted, not orders."""
    return (
        _sole_late_by_provider(t, status, nation)
        .groupBy("s_name")
        .agg(F.sum("late_lines").alias("numwait"))
        .orderBy(F.desc("numwait"), F.asc("s_name"))
    )


def sole_late_suppliers_all_nations(t: Tables, status: str = "F") -> DataFrame:
    """``sole_late_suppliers`` for the providers of every nation at once."""
    return (
        _sole_late_by_provider(t, status, None)
        .groupBy("n_name", "s_name")
        .agg(F.sum("late_lines").alias("numwait"))
        .orderBy("n_name", F.desc("numwait"), "s_name")
    )


# --------------------------------------------------------------------------- late deliveries per provider


def late_delivery_by_provider_month(t: Tables) -> DataFrame:
    """Per provider and receipt month: lines received, lines received late and mean days late.

    Days late is ``l_receiptdate - l_commitdate`` over the late lines; lines
    without a receipt date are not received and count nowhere.  Lines are
    summed per provider key and month first, so a provider with a large share
    of the lines folds map-side; names are joined to that small result (a
    repeated provider row counts its lines again, as in a row-by-row join).
    """
    late = received_late()
    days_late = F.when(late, F.datediff("l_receiptdate", "l_commitdate"))
    per_provider = (
        t.purchase_line.where(F.col("l_receiptdate").isNotNull())
        .groupBy("l_suppkey", month_start("l_receiptdate").alias("receipt_month"))
        .agg(
            F.count(F.lit(1)).alias("received_lines"),
            F.count_if(late).alias("late_lines"),
            F.sum(days_late).alias("days_late"),
        )
    )
    return (
        per_provider.join(t.provider.select("s_suppkey", "s_name"), F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy("s_suppkey", "s_name", "receipt_month")
        .agg(
            F.sum("received_lines").alias("received_lines"),
            F.sum("late_lines").alias("late_lines"),
            F.try_divide(F.sum("days_late").cast("double"), F.sum("late_lines")).alias("mean_days_late"),
        )
        .orderBy("s_suppkey", "receipt_month")
    )
