"""Small in-memory tables for edge-case tests.

Rows are given as dicts of the columns a test cares about; every other
declared column is null.  All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from supplyscope.sources.catalog import Tables, tables_from_frames
from supplyscope.sources.schemas import TABLE_SCHEMAS


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def make_tables(spark: SparkSession, **rows_by_table) -> Tables:
    frames = {}
    for name, schema in TABLE_SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        unknown = {k for r in rows for k in r} - set(schema.fieldNames())
        if unknown:
            raise KeyError(f"{name}: unknown columns {sorted(unknown)}")
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        frames[name] = spark.createDataFrame(data, schema)
    return tables_from_frames(frames)


# A two-region world used by several tests: nations 0 and 1 in region 0, nation 2 in region 1.
REGIONS = [
    {"r_regionkey": 0, "r_name": "NORTH", "r_comment": "x"},
    {"r_regionkey": 1, "r_name": "SOUTH", "r_comment": "x"},
]
NATIONS = [
    {"n_nationkey": 0, "n_name": "ALPHA", "n_regionkey": 0, "n_comment": "x"},
    {"n_nationkey": 1, "n_name": "BETA", "n_regionkey": 0, "n_comment": "x"},
    {"n_nationkey": 2, "n_name": "GAMMA", "n_regionkey": 1, "n_comment": "x"},
]


def line(orderkey, linenumber=1, **cols) -> dict:
    base = {
        "l_orderkey": orderkey,
        "l_linenumber": linenumber,
        "l_quantity": m(1),
        "l_extendedprice": m(100),
        "l_discount": m(0),
        "l_shipdate": d("1995-06-01"),
        "l_commitdate": d("1995-06-10"),
        "l_receiptdate": d("1995-06-05"),
    }
    base.update(cols)
    return base
