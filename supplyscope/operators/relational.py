"""Relational building blocks that Spark has no single operator for.

Each is a composition of DataFrame operators chosen to stay correct and
balanced when one key holds a large share of the rows:

* group minima are an aggregate joined back, not a window, so a hot group is
  reduced map-side and the join can be split by adaptive skew handling;
* top-k per group uses ``row_number`` under a ``<= k`` filter, which Spark
  plans as a partial per-task limit before the shuffle, so no group ever sends
  more than ``k`` rows per map task;
* ``NOT IN`` keeps its null-aware meaning through a scalar null test and an
  anti join on distinct keys, instead of a broadcast nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.sources.catalog import has_few_rows

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int | None) -> DataFrame:
    """The first ``k`` rows under ``order`` (all rows, sorted, when ``k`` is None).

    ``orderBy().limit()`` becomes a per-partition top-k with one small merge.
    """
    out = df.orderBy(*[_col(c) for c in order])
    return out if k is None else out.limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "__rank",
) -> DataFrame:
    """Rows ranked ``1..k`` within each group under ``order``; ties broken arbitrarily.

    The filter on ``row_number`` lets Spark insert a partial group limit on the
    map side, so the shuffle carries at most ``k`` rows per group per task.
    """
    w = Window.partitionBy(*group).orderBy(*[_col(c) for c in order])
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k).drop(rank_column)


def rows_at_group_min(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the least ``value`` of their group; ties all stay.

    Rows with a null group key or a null value never qualify.
    """
    least = "__least_" + value
    minima = df.groupBy(*group).agg(F.min(value).alias(least))
    return df.join(minima, list(group)).where(F.col(value) == F.col(least)).drop(least)


def not_in(df: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``values[value_column]``.

    SQL's ``NOT IN``: when the value set holds a null, no row survives.  A null
    in ``column`` never survives either.
    """
    key = "__not_in_key"
    keys = values.select(F.col(value_column).alias(key))
    no_null_key = keys.select((F.count_if(F.col(key).isNull()) == 0).alias("ok")).scalar()
    distinct_keys = keys.where(F.col(key).isNotNull()).distinct()
    kept = df.where(F.col(column).isNotNull()).join(
        distinct_keys, F.col(column) == F.col(key), "left_anti"
    )
    return kept.where(no_null_key)


def rows_of_few_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """``df`` without rows of other keys than ``keys``, where few enough keys are wanted to broadcast them.

    Otherwise all rows are returned, for the caller to sum before a later join with the keys.
    """
    if not has_few_rows(keys):
        return df
    return df.join(F.broadcast(keys.select(F.col(key_column).alias("__wanted"))), F.col(column) == F.col("__wanted"), "left_semi")


RANGE_ROWS = 100_000
MOST_RANGES = 1000


def running_totals(df: DataFrame, value: str, total: str, rank: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Rows with the sum of all ``value`` at least as large as their own, and the rank of their value from 1.

    Equal values are added up first and share sum and rank.  The different values are
    cut into ranges at estimated quantiles; each range is summed up in its own task and
    goes on from the totals of the ranges above it, of which there are at most
    ``MOST_RANGES``.  So no task holds all rows.  Null values take no part.
    """
    each = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__rows"))
    ranges = min(MOST_RANGES, each.count() // range_rows + 2)
    cuts = each.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10 * MOST_RANGES)).first()[0] or [0]
    above = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut > F.col(value)))
    each = each.withColumn("__range", above).withColumn("__sum", F.col(value) * F.col("__rows"))

    earlier = Window.partitionBy(F.lit(1)).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = each.groupBy("__range").agg(F.sum("__sum").alias("__sum"), F.sum("__rows").alias("__rows"))
    before = sums.select("__range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("__sum", "__rows")])
    upto = Window.partitionBy("__range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = each.join(F.broadcast(before), "__range").select(
        F.col(value).alias("__value"),
        (F.sum("__sum").over(upto) + F.col("__sum_before")).alias(total),
        (F.sum("__rows").over(upto) - F.col("__rows") + F.col("__rows_before") + 1).alias(rank),
    )
    return df.join(totals, F.col(value) == F.col("__value")).drop("__value")


def value_frequency(df: DataFrame, column: str) -> DataFrame:
    """Non-null occurrences of each value of ``column``; the null value counts 0.

    Sorted by count descending, then by the value.
    """
    return (
        df.groupBy(column)
        .agg(F.count(column).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(column))
    )
