"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.sources.storage import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared checkpoint directory that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/supplyscope-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet on shared storage and read back.

    Later stages then read files that outlive any executor, instead of
    computing ``df`` again.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def keeping_columns(docs: DataFrame, added: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` makes of ``docs``, without the columns ``added`` by which it decides.

    Columns of ``docs`` that have such a name, in any case, keep their values and places.
    """
    own = {c: f"own {c}" for c in docs.columns if c.lower() in added}
    return step(docs.withColumnsRenamed(own)).drop(*added).withColumnsRenamed({new: old for old, new in own.items()})


BITMAP_BITS = 32_768  # Spark's bitmaps hold so many positions each
MOST_BITMAPS = 4096


def possibly_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose ``column`` is not among ``keys``, a table of one column.

    No row of the keys is lost.  The keys' hashes are marked in at most ``MOST_BITMAPS``
    bitmaps of 4 KB, which are broadcast, so rows can go before a shuffle that would
    move them.  With very many keys the bitmaps fill up and fewer rows go.
    """
    bitmaps = min(MOST_BITMAPS, math.ceil(16 * keys.count() / BITMAP_BITS) + 1)
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bitmaps * BITMAP_BITS))
    of_keys = keys.select(place(F.col(keys.columns[0])).alias("place"))
    marked = of_keys.groupBy(F.bitmap_bucket_number("place").alias("__bitmap")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__marks"))
    here = F.bitmap_bit_position(place(F.col(column)))
    byte = F.conv(F.hex(F.substring("__marks", F.floor(here / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = df.join(F.broadcast(marked), F.bitmap_bucket_number(place(F.col(column))) == F.col("__bitmap"))
    return found.where(F.getbit(byte, (here % 8).cast("int")) == 1).drop("__bitmap", "__marks")
