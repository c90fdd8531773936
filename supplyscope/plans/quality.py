"""Data checks the reports rest on: key frequency and uniqueness, exact repeated
rows, dangling references, typed loading and de-duplicated copies.

Each check is one or two aggregations per table, combined with
``unionByName`` into a small report; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.expressions import all_not_null, any_null
from supplyscope.operators.relational import value_frequency
from supplyscope.plans.concurrency import run_all
from supplyscope.sources.catalog import Tables, check_every_file, dealt_out, load_tables
from supplyscope.sources.schemas import TABLE_NAMES
from supplyscope.sources.storage import write_parquet_replacing


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- key frequency


def key_frequency(t: Tables, table: str = "buyer", column: str = "c_custkey") -> DataFrame:
    """Non-null occurrences of each value of ``table.column``, most frequent first.

    A unique column shows at most 1; the null value forms a row counting 0.
    """
    return value_frequency(t.table(table).select(column), column)


def non_key_frequency(t: Tables) -> DataFrame:
    """``key_frequency`` on a column that is not a key: buyers per nation key."""
    return key_frequency(t, "buyer", "c_nationkey")


# --------------------------------------------------------------------------- key profile

# The declared key of every table: one candidate per table, composite keys as tuples.
KEY_CANDIDATES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("geo_region", ("r_regionkey",)),
    ("geo_nation", ("n_nationkey",)),
    ("buyer", ("c_custkey",)),
    ("provider", ("s_suppkey",)),
    ("product", ("p_partkey",)),
    ("offer", ("ps_partkey", "ps_suppkey")),
    ("purchase", ("o_orderkey",)),
    ("purchase_line", ("l_orderkey", "l_linenumber")),
)


def key_profile_of(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One row profiling ``keys`` as a key of ``df``.

    One grouping by the key columns (partial aggregation folds hot keys) and
    one global aggregation over the groups give every measure.
    """
    keys = list(keys)
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(
        "n", any_null(keys).alias("has_null")
    )
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(~F.col("has_null")).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.max(F.when(~F.col("has_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("max_frequency"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "row_count",
        "distinct_keys",
        "null_key_rows",
        "max_frequency",
        ((F.col("null_key_rows") == 0) & (F.col("max_frequency") <= 1)).alias("is_unique"),
    )


def key_profile(
    t: Tables, candidates: Sequence[tuple[str, Sequence[str]]] = KEY_CANDIDATES
) -> DataFrame:
    """Rows, distinct keys, null keys, largest repeat count and uniqueness per candidate key."""
    return _union([key_profile_of(t.table(name), name, keys) for name, keys in candidates])


# --------------------------------------------------------------------------- repeated rows


def repeated_row_profile_of(df: DataFrame, table: str) -> DataFrame:
    """Exact repeated rows of one table: all columns compared, nulls equal to nulls.

    Rows are dealt out before they are grouped, in shares that do not grow with the table.
    """
    groups = dealt_out(df, df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
    ).select(
        F.lit(table).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
        "repeated_groups",
    )


def repeated_row_profile(t: Tables) -> DataFrame:
    """Row count, distinct rows, extra copies and repeated groups of every table."""
    return _union([repeated_row_profile_of(df, name) for name, df in t.items()])


# --------------------------------------------------------------------------- orphan references


@dataclass(frozen=True)
class Reference:
    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


# Every foreign key the reports join on, child columns to parent columns.
REFERENCES: tuple[Reference, ...] = (
    Reference("geo_nation", ("n_regionkey",), "geo_region", ("r_regionkey",)),
    Reference("buyer", ("c_nationkey",), "geo_nation", ("n_nationkey",)),
    Reference("provider", ("s_nationkey",), "geo_nation", ("n_nationkey",)),
    Reference("purchase", ("o_custkey",), "buyer", ("c_custkey",)),
    Reference("purchase_line", ("l_orderkey",), "purchase", ("o_orderkey",)),
    Reference("purchase_line", ("l_partkey",), "product", ("p_partkey",)),
    Reference("offer", ("ps_partkey",), "product", ("p_partkey",)),
    Reference("purchase_line", ("l_suppkey",), "provider", ("s_suppkey",)),
    Reference("offer", ("ps_suppkey",), "provider", ("s_suppkey",)),
    Reference("purchase_line", ("l_partkey", "l_suppkey"), "offer", ("ps_partkey", "ps_suppkey")),
)


def orphan_check_of(t: Tables, ref: Reference) -> DataFrame:
    """Child rows with a full key, and those whose key has no parent row.

    Child keys are counted per key before the join, and parent keys are made
    distinct, so the join carries one row per key on both sides.
    """
    ck = [f"__c{i}" for i in range(len(ref.child_columns))]
    child = (
        t.table(ref.child)
        .where(all_not_null(ref.child_columns))
        .groupBy(*[F.col(c).alias(a) for c, a in zip(ref.child_columns, ck)])
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parent = (
        t.table(ref.parent)
        .select(*[F.col(c).alias(a) for c, a in zip(ref.parent_columns, ck)])
        .distinct()
        .withColumn("__found", F.lit(True))
    )
    joined = child.join(parent, ck, "left")
    orphan = F.col("__found").isNull()
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    ).select(
        F.lit(f"{ref.child}.{','.join(ref.child_columns)}").alias("child"),
        F.lit(f"{ref.parent}.{','.join(ref.parent_columns)}").alias("parent"),
        "child_rows",
        "orphan_rows",
        "orphan_keys",
    )


def orphan_reference_check(t: Tables, references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """Dangling foreign keys for every reference the reports join on."""
    return _union([orphan_check_of(t, ref) for ref in references])


# --------------------------------------------------------------------------- loading and copies


def row_counts(t: Tables) -> DataFrame:
    """Rows per table, repeated rows included."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in t.items()]
    )


def load_order_tables(spark: SparkSession, root: str, view_prefix: str | None = "") -> tuple[Tables, DataFrame]:
    """Read and type-check the eight tables, register them as views, count rows.

    The schema of every file is checked.  Fails with :class:`~supplyscope.sources.catalog.SchemaError` naming the
    table and column when a declared column is missing or unreadable.  With
    ``view_prefix=None`` no view is registered.  Returns the tables and the
    per-table row counts.
    """
    check_every_file(spark, root)
    t = load_tables(spark, root)
    if view_prefix is not None:
        t.register_views(view_prefix)
    return t, row_counts(t)


def dedupe_order_tables(t: Tables, output_root: str, parallelism: int = 4) -> DataFrame:
    """Write one copy of every distinct row of each table to ``output_root/<table>``.

    Copies are rows equal in every column, nulls equal to nulls.  Each write
    replaces that table's previous copy, so a rerun gives the same tables; up
    to ``parallelism`` tables are written at once.  Returns rows read and rows
    written per table; the written counts are read back from the stored copies.
    """
    root = output_root.rstrip("/")

    def write(name: str) -> None:
        df = t.table(name)
        # Shares that do not grow with the table keep the memory of a task bounded.
        write_parquet_replacing(dealt_out(df, df, *df.columns).dropDuplicates(), f"{root}/{name}")

    run_all(write, list(TABLE_NAMES), parallelism)
    frames = []
    for name, df in t.items():
        written = df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")
        rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = written.agg(F.count(F.lit(1)).alias("rows_out"))
        frames.append(_pair_counts(name, rows_in, rows_out))
    return _union(frames)


def _pair_counts(name: str, rows_in: DataFrame, rows_out: DataFrame) -> DataFrame:
    """Two one-row counts side by side, as one row, without a join."""
    return rows_in.select(
        F.lit(name).alias("table_name"),
        F.col("rows_in"),
        rows_out.select(F.col("rows_out")).scalar().alias("rows_out"),
    )


__all__ = [
    "KEY_CANDIDATES",
    "REFERENCES",
    "Reference",
    "TABLE_NAMES",
    "dedupe_order_tables",
    "key_frequency",
    "key_profile",
    "key_profile_of",
    "load_order_tables",
    "non_key_frequency",
    "orphan_check_of",
    "orphan_reference_check",
    "repeated_row_profile",
    "repeated_row_profile_of",
    "row_counts",
]
