"""Declared schemas of the eight order and supply tables.

Keys are ``bigint`` except the ``int`` keys of nations and regions, money and
quantities are ``decimal(15,2)`` and dates are ``date``.  Every column is
nullable: the tables are raw and the reports define what a null means.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(15, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REGION = _schema(
    ("r_regionkey", IntegerType()),
    ("r_name", StringType()),
    ("r_comment", StringType()),
)

NATION = _schema(
    ("n_nationkey", IntegerType()),
    ("n_name", StringType()),
    ("n_regionkey", IntegerType()),
    ("n_comment", StringType()),
)

PROVIDER = _schema(
    ("s_suppkey", LongType()),
    ("s_name", StringType()),
    ("s_address", StringType()),
    ("s_nationkey", IntegerType()),
    ("s_phone", StringType()),
    ("s_acctbal", MONEY),
    ("s_comment", StringType()),
)

PRODUCT = _schema(
    ("p_partkey", LongType()),
    ("p_name", StringType()),
    ("p_mfgr", StringType()),
    ("p_brand", StringType()),
    ("p_type", StringType()),
    ("p_size", IntegerType()),
    ("p_container", StringType()),
    ("p_retailprice", MONEY),
    ("p_comment", StringType()),
)

OFFER = _schema(
    ("ps_partkey", LongType()),
    ("ps_suppkey", LongType()),
    ("ps_availqty", IntegerType()),
    ("ps_supplycost", MONEY),
    ("ps_comment", StringType()),
)

BUYER = _schema(
    ("c_custkey", LongType()),
    ("c_name", StringType()),
    ("c_address", StringType()),
    ("c_nationkey", IntegerType()),
    ("c_phone", StringType()),
    ("c_acctbal", MONEY),
    ("c_mktsegment", StringType()),
    ("c_comment", StringType()),
)

PURCHASE = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", MONEY),
    ("o_orderdate", DateType()),
    ("o_orderpriority", StringType()),
    ("o_clerk", StringType()),
    ("o_shippriority", IntegerType()),
    ("o_comment", StringType()),
)

PURCHASE_LINE = _schema(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", MONEY),
    ("l_extendedprice", MONEY),
    ("l_discount", MONEY),
    ("l_tax", MONEY),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", DateType()),
    ("l_commitdate", DateType()),
    ("l_receiptdate", DateType()),
    ("l_shipinstruct", StringType()),
    ("l_shipmode", StringType()),
    ("l_comment", StringType()),
)

# Table name on storage -> declared schema, in dimension-to-fact order.
TABLE_SCHEMAS: dict[str, StructType] = {
    "geo_region": REGION,
    "geo_nation": NATION,
    "buyer": BUYER,
    "provider": PROVIDER,
    "product": PRODUCT,
    "offer": OFFER,
    "purchase": PURCHASE,
    "purchase_line": PURCHASE_LINE,
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)
