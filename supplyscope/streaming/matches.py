"""Order lines matched with their orders while both arrive, whichever comes first.

Orders and lines are two streams read by one query.  Each batch joins what has
arrived with the rows still waiting for their other side and stores the lines that
have found their order.  Rows wait as long as the caller allows, measured from the
newest date that has arrived.  After that the stream no longer reads them; they
are set aside and matched once more when the result is read, so nothing is lost.

A batch writes one folder, partitioned by what became of its rows.  A batch that
is replayed after a failure overwrites its own folder with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplyscope.functions.expressions import net_revenue
from supplyscope.sources.schemas import PURCHASE
from supplyscope.sources.storage import list_numbered, path_exists, write_parquet_replacing
from supplyscope.streaming.lines import BATCH_COLUMN, line_stream

ALLOWED_DELAY_DAYS = 150
SIDES = "is_line boolean, order_key long, line_number int, day date, o_custkey long, o_orderdate date, revenue decimal(38,4)"
STORED = f"{SIDES}, matched boolean, late boolean, outcome string, {BATCH_COLUMN} int"
KEY = ("is_line", "order_key", "line_number")


def order_rows(orders: DataFrame) -> DataFrame:
    """Orders as one side of the match; their line number is 0."""
    day = F.col("o_orderdate")
    nothing = F.lit(None).cast("decimal(38,4)").alias("revenue")
    return orders.select(
        F.lit(False).alias("is_line"), F.col("o_orderkey").alias("order_key"), F.lit(0).alias("line_number"), day.alias("day"), "o_custkey", day, nothing
    )


def line_rows(lines: DataFrame) -> DataFrame:
    """Order lines as the other side, dated by their shipping."""
    return lines.select(
        F.lit(True).alias("is_line"),
        F.col("l_orderkey").alias("order_key"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_shipdate").alias("day"),
        F.lit(None).cast("long").alias("o_custkey"),
        F.lit(None).cast("date").alias("o_orderdate"),
        net_revenue().cast("decimal(38,4)").alias("revenue"),
    )


def match(rows: DataFrame) -> DataFrame:
    """One row per order and line among ``rows``, ``matched`` if its other side is there or was before.

    Lines take the buyer and date of their order.  Copies of a row count once.
    """
    values = [F.max(c).alias(c) for c in ("day", "o_custkey", "o_orderdate", "revenue", "matched")]
    once = rows.groupBy(*KEY).agg(*values, F.min("late").alias("late"))
    order = F.max(F.when(~F.col("is_line"), F.struct("o_custkey", "o_orderdate"))).alias("order")
    sides = once.groupBy("order_key").agg(order, F.max("is_line").alias("has_line"))
    found = F.when(F.col("is_line"), F.col("order").isNotNull()).otherwise(F.col("matched") | F.col("has_line"))
    both = once.drop("o_custkey", "o_orderdate").join(sides, "order_key")
    return both.select(*KEY, "day", "order.*", "revenue", found.alias("matched"), "late")


class MatchStore:
    """What the stream keeps below ``path``: the rows of every batch, and the newest date up to it."""

    def __init__(self, path: str, allowed_delay_days: int = ALLOWED_DELAY_DAYS):
        self.path = path.rstrip("/")
        self.allowed_delay = dt.timedelta(days=allowed_delay_days)

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{BATCH_COLUMN}={batch_id}"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Match a batch of arrivals with the waiting rows of the batch before; a ``foreachBatch`` function."""
        spark = batch.sparkSession
        newest = batch.agg(F.max("day")).first()[0]
        arrived = batch.withColumns({"matched": F.lit(False), "late": F.lit(False)})
        if batch_id > 0:
            before = spark.read.schema("newest date").parquet(self._folder("newest", batch_id - 1)).first()[0]
            if before is not None:
                # A row is late by what had arrived before its own batch.
                late = F.coalesce(F.col("day") < F.lit(before - self.allowed_delay), F.lit(False))
                arrived = arrived.withColumn("late", late)
                newest = max(before, newest or before)
            waiting = self.rows(spark).where((F.col(BATCH_COLUMN) == batch_id - 1) & (F.col("outcome") == "waiting"))
            arrived = arrived.unionByName(waiting.drop("outcome", BATCH_COLUMN))
        recent = F.col("day") >= F.lit(newest - self.allowed_delay if newest else None).cast("date")
        outcome = F.when(F.col("is_line") & F.col("matched"), "matched").when(recent, "waiting").otherwise("set aside")
        write_parquet_replacing(match(arrived).withColumn("outcome", outcome), self._folder("rows", batch_id), ["outcome"])
        write_parquet_replacing(spark.createDataFrame([(newest,)], "newest date"), self._folder("newest", batch_id))

    def last_batch(self, spark: SparkSession) -> int | None:
        """The last batch that was stored whole, or None before the first."""
        stored = sorted(list_numbered(spark, f"{self.path}/newest", f"{BATCH_COLUMN}="), reverse=True)
        return next((n for n in stored if path_exists(spark, f"{self._folder('newest', n)}/_SUCCESS")), None)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The stored rows of all whole batches."""
        last = self.last_batch(spark)
        if last is None:
            return spark.createDataFrame([], STORED)
        return spark.read.schema(STORED).parquet(f"{self.path}/rows").where(F.col(BATCH_COLUMN) <= last)


def start_order_line_match(
    spark: SparkSession,
    orders: str,
    lines: str,
    output: str,
    checkpoint: str,
    allowed_delay_days: int = ALLOWED_DELAY_DAYS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Match arriving ``orders`` and ``lines`` (folders or globs of Parquet files) up to the files there are now."""
    reader = spark.readStream.schema(PURCHASE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = order_rows(reader.parquet(orders)).unionByName(line_rows(line_stream(spark, lines, max_files_per_trigger)))
    return (
        arrivals.writeStream.foreachBatch(MatchStore(output, allowed_delay_days).write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_order_line_match(spark: SparkSession, output: str) -> DataFrame:
    """Every line with its order, lines that have none so far, and orders that have no line so far.

    ``status`` is ``matched``, ``no order`` or ``no line``.  Lines matched by the
    stream are taken as they are; only rows set aside or still waiting are joined.
    """
    store = MatchStore(output)
    rows = store.rows(spark)
    done = rows.where("outcome = 'matched'").drop("outcome", BATCH_COLUMN)
    last = store.last_batch(spark)
    unsettled = rows.where((F.col("outcome") == "set aside") | ((F.col("outcome") == "waiting") & (F.col(BATCH_COLUMN) == F.lit(last))))
    unsettled = match(unsettled.drop("outcome", BATCH_COLUMN)).where(F.col("is_line") | ~F.col("matched"))
    status = F.when(~F.col("is_line"), "no line").when(F.col("matched"), "matched").otherwise("no order").alias("status")
    # A copy that came after its line was stored has been matched again.
    once = done.unionByName(unsettled).dropDuplicates(["order_key", "line_number"])
    return once.select("order_key", "line_number", status, "o_custkey", "o_orderdate", "revenue")


def read_late_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Orders and lines that came later than the allowed delay, with the batch that brought them."""
    late = MatchStore(output).rows(spark).where("late")
    return late.select("is_line", "order_key", "line_number", "day", BATCH_COLUMN)
