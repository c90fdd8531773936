"""Loading the order and supply tables as typed DataFrames.

``load_tables`` reads one Parquet file or folder per table, checks each against
its declared schema and casts columns whose stored type differs but converts
safely (for example ``double`` money or ``timestamp`` dates).  Nothing is
filtered, trimmed or merged: repeated rows and nulls stay, because the reports
define how they count.

Reading the schema only touches Parquet footers, so the check costs the same at
any data size.  Extra stored columns are dropped from the projection and are
never read.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    ByteType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from supplyscope.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS

# Dimension tables are hinted for broadcast only while the optimizer's size
# estimate stays at or below this many bytes (or, without an estimate, the table
# at or below SMALL_DIMENSION_ROWS rows); beyond it the join strategy is left to
# the planner and adaptive execution.
SMALL_DIMENSION_BYTES = 32 * 1024 * 1024
SMALL_DIMENSION_ROWS = 100_000


def estimated_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes (file sizes for a scan), without running a job."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def is_small(df: DataFrame) -> bool:
    """Whether ``df`` is checked small enough to broadcast to every task."""
    size = estimated_size_bytes(df)
    if size is not None:
        return size <= SMALL_DIMENSION_BYTES
    return has_few_rows(df)


def has_few_rows(df: DataFrame, most: int = SMALL_DIMENSION_ROWS) -> bool:
    """Whether ``df`` has at most so many rows, counted no further than that.

    For keys that a filter picks out of a large table, where the estimate still has the table's size.
    """
    return df.limit(most + 1).count() <= most


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint when :func:`is_small` holds, else unchanged for the planner."""
    return F.broadcast(df) if is_small(df) else df


# A shuffle of a stored table gives each task at most about so many bytes of its files.
PARTITION_BYTES = 24 * 1024 * 1024
UNKNOWN_BYTES = 2**50  # Spark's estimate without any knowledge is near 2**63


def dealt_out(df: DataFrame, table: DataFrame, *columns: str | Column) -> DataFrame:
    """``df`` repartitioned by ``columns``, into shares that do not grow with the stored ``table``.

    Spark's number of shuffle partitions is fixed, so the memory that a task needs for
    its share would grow with the data.  It holds here only while it is enough.
    """
    shares = math.ceil((estimated_size_bytes(table) or UNKNOWN_BYTES) / PARTITION_BYTES)
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) < shares < UNKNOWN_BYTES // PARTITION_BYTES:
        return df.repartition(shares, *columns)
    return df.repartition(*columns)


class SchemaError(ValueError):
    """A stored table lacks a declared column or holds it in an unreadable type."""

    def __init__(self, table: str, column: str, reason: str):
        super().__init__(f"table {table!r}, column {column!r}: {reason}")
        self.table = table
        self.column = column


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _castable(stored: DataType, declared: DataType) -> bool:
    """Whether a stored type can be read as the declared one without guessing."""
    if stored == declared:
        return True
    if isinstance(declared, _INTEGRAL):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, DecimalType):
        return isinstance(stored, (DecimalType, DoubleType, FloatType) + _INTEGRAL)
    if isinstance(declared, DateType):
        return isinstance(stored, (DateType, TimestampType, TimestampNTZType))
    if isinstance(declared, StringType):
        return isinstance(stored, StringType)
    if isinstance(declared, BooleanType):
        return isinstance(stored, BooleanType)
    if isinstance(declared, NumericType):
        return isinstance(stored, NumericType)
    return False


def conform(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: check every declared column, cast, drop extras.

    Raises :class:`SchemaError` naming the table and column when a declared
    column is missing or stored in a type that cannot be read as declared.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for fld in schema.fields:
        if fld.name not in stored:
            raise SchemaError(table, fld.name, "missing from the stored table")
        src = stored[fld.name]
        if not _castable(src, fld.dataType):
            raise SchemaError(
                table,
                fld.name,
                f"stored as {src.simpleString()}, cannot be read as {fld.dataType.simpleString()}",
            )
        c = F.col(fld.name)
        if src != fld.dataType:
            if isinstance(src, (DoubleType, FloatType)) and isinstance(fld.dataType, DecimalType):
                # Binary floating point holds cents inexactly; round to the declared scale.
                c = F.round(c, fld.dataType.scale)
            c = c.cast(fld.dataType)
        cols.append(c.alias(fld.name))
    return df.select(*cols)


class Tables:
    """The eight typed tables the reports read, by their storage names.

    Tables are read on first use, so a report touches the files of the tables
    it joins and no others.
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, loader=None):
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader
        self._small: dict[str, bool] = {}
        # Reports of one suite may run in several driver threads at once.
        self._lock = threading.RLock()

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"unknown table {name!r}; expected one of {', '.join(TABLE_NAMES)}")
        with self._lock:
            if name not in self._frames:
                if self._loader is None:
                    raise KeyError(f"table {name!r} was not given")
                self._frames[name] = self._loader(name)
            return self._frames[name]

    geo_region = property(lambda self: self.table("geo_region"))
    geo_nation = property(lambda self: self.table("geo_nation"))
    buyer = property(lambda self: self.table("buyer"))
    provider = property(lambda self: self.table("provider"))
    product = property(lambda self: self.table("product"))
    offer = property(lambda self: self.table("offer"))
    purchase = property(lambda self: self.table("purchase"))
    purchase_line = property(lambda self: self.table("purchase_line"))

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in TABLE_NAMES]

    def dimension(self, name: str) -> DataFrame:
        """A nation or region table, hinted for broadcast when its size is checked small.

        The check (see :func:`is_small`) runs once per ``Tables``; above the
        bound the hint is withheld and the planner decides.
        """
        df = self.table(name)
        with self._lock:
            if name not in self._small:
                self._small[name] = is_small(df)
            small = self._small[name]
        return F.broadcast(df) if small else df

    def register_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view, for ad hoc ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + name)


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, root: str, paths: Mapping[str, str] | None = None) -> Tables:
    """The eight tables below ``root``, each ``<name>.parquet`` (a file or a folder).

    ``paths`` may name another location for any table.  Each table is read and
    checked against its declared schema (see :func:`conform`) when first used;
    :func:`~supplyscope.plans.quality.load_order_tables` checks every file of all eight.
    """
    paths = dict(paths or {})

    def read(name: str) -> DataFrame:
        return conform(spark.read.parquet(paths.get(name) or _table_path(root, name)), name, TABLE_SCHEMAS[name])

    return Tables(loader=read)


def check_every_file(spark: SparkSession, root: str, concurrent: int = 16) -> None:
    """Check each Parquet file of the eight tables against the declared schemas.

    A column missing from a single file, or held there in an unreadable type,
    raises :class:`SchemaError`.  Spark's schema inference reads each footer in a
    task of its own; ``concurrent`` such reads run at once.
    """
    with ThreadPoolExecutor(concurrent) as pool:
        for name, schema in TABLE_SCHEMAS.items():
            files = sorted(spark.read.schema(schema).parquet(_table_path(root, name)).inputFiles())
            for _ in pool.map(lambda f: conform(spark.read.parquet(f), name, schema), files):
                pass


def tables_from_frames(frames: Mapping[str, DataFrame]) -> Tables:
    """Build ``Tables`` from given DataFrames, checking each against its schema."""
    missing = [n for n in TABLE_NAMES if n not in frames]
    if missing:
        raise KeyError(f"missing tables: {', '.join(missing)}")
    return Tables({n: conform(frames[n], n, TABLE_SCHEMAS[n]) for n in TABLE_NAMES})
