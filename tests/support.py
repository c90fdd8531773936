"""Helpers shared by the tests: test-data location, cached tables and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

from supplyscope.sources.catalog import load_tables
from supplyscope.sources.schemas import TABLE_NAMES


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def dataset_dir(name: str) -> str:
    return str(data_root() / name)


_tables_cache: dict[str, object] = {}


def tables_for(spark, name: str):
    if name not in _tables_cache:
        _tables_cache[name] = load_tables(spark, dataset_dir(name))
    return _tables_cache[name]


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck_for(name: str) -> duckdb.DuckDBPyConnection:
    if name not in _duck_cache:
        con = duckdb.connect()
        for t in TABLE_NAMES:
            path = os.path.join(dataset_dir(name), f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _duck_cache[name] = con
    return _duck_cache[name]


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        return ("t", v)
    if v is None:
        return ("0", None)
    return ("v", v)


def _sort_key(row):
    return tuple((k, "" if x is None else str(x)) for k, x in row)


def normalized(rows) -> list:
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=_sort_key)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None, duck_columns=None):
    """The two row sets are equal as bags; doubles compared with a tolerance."""
    if columns is not None and duck_columns is not None:
        assert list(columns) == list(duck_columns)
    left = normalized(spark_rows)
    right = normalized(duck_rows)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"


_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def spark_type_of(duck_type: str) -> str:
    t = str(duck_type)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return _DUCK_TO_SPARK.get(t, t.lower())


def run_sql(name: str, sql: str):
    """Column names, Spark type names and rows of ``sql`` run by DuckDB on data set ``name``."""
    rel = duck_for(name).sql(sql)
    return rel.columns, [spark_type_of(t) for t in rel.types], rel.fetchall()
