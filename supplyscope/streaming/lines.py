"""Structured Streaming jobs over arriving order-line files.

All three jobs read Parquet files of order lines as they land, drop
redelivered copies with the stream's keyed de-duplication state, and run to
the end of the available files (``availableNow``), so the same code serves a
scheduled catch-up run and a long-running stream.  Offsets, state and sink
commits live in the checkpoint folder, so a stopped job restarts where it
left off without losing or repeating rows.

The de-duplication state holds every line key seen, because a copy may arrive
at any time.  The jobs in :mod:`supplyscope.jobs` start these streams with the
RocksDB state store, which keeps that state on local disk and in the checkpoint
instead of in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from supplyscope.functions.expressions import net_revenue, received_late
from supplyscope.plans.fulfilment import late_receipt_counts
from supplyscope.sources.catalog import Tables
from supplyscope.sources.schemas import PURCHASE_LINE
from supplyscope.sources.storage import list_numbered, path_exists, write_parquet_replacing

# Columns that identify an order line: rows equal in them are copies of one line.
LINE_KEY: tuple[str, ...] = ("l_orderkey", "l_linenumber")

BATCH_COLUMN = "batch_id"

ORDER_KEYS = ("l_orderkey",)
MONTH_KEYS = ("receipt_month", "l_shipmode")

ORDER_REVENUE = StructType(
    [
        StructField("l_orderkey", LongType()),
        StructField("revenue", DecimalType(38, 4)),
        StructField("line_count", LongType()),
    ]
)

LATE_LINE_COUNTS = StructType(
    [
        StructField("receipt_month", DateType()),
        StructField("l_shipmode", StringType()),
        StructField("high_line_count", LongType()),
        StructField("low_line_count", LongType()),
    ]
)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files under ``source`` (a folder or glob) as a stream with the declared schema."""
    reader = spark.readStream.schema(PURCHASE_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_lines(lines: DataFrame, dedupe_on: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """Drop copies already seen in the stream, keyed on ``dedupe_on`` (all columns when None)."""
    return lines.dropDuplicates(list(dedupe_on)) if dedupe_on else lines.dropDuplicates()


# --------------------------------------------------------------------------- ingest


def start_line_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    dedupe_on: Sequence[str] | None = LINE_KEY,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each newly arrived distinct line to the Parquet table at ``table_path``.

    The file sink commits every batch in its own log, so readers of the table
    see whole batches only and a restarted job never writes a batch twice.
    """
    lines = distinct_lines(line_stream(spark, source, max_files_per_trigger), dedupe_on)
    return (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_line_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored line table: every committed row, columns and types of the line schema."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], PURCHASE_LINE)
    return spark.read.schema(PURCHASE_LINE).parquet(table_path)


# --------------------------------------------------------------------------- keyed results


class BatchLog:
    """Sink for running aggregates: each micro-batch's changed rows in their own folder.

    ``write`` is a ``foreachBatch`` function.  A batch replayed after a failure
    overwrites its own folder with the same rows, so the log stays exact.  The
    current result is the latest row per key across batches.

    Every ``snapshot_every`` batches the current result is also written as a
    snapshot; reads take the newest complete snapshot and only the finished
    batches after it, so the cost of a read stays bounded as the stream runs.  Older
    folders are left in place and simply no longer read.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: StructType, snapshot_every: int = 100):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/_snapshots"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_parquet_replacing(batch, f"{self.path}/{BATCH_COLUMN}={batch_id}")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            spark = batch.sparkSession
            write_parquet_replacing(self.latest(spark, upto=batch_id), f"{self._snapshots}/upto={batch_id}")

    def _newest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        found = [
            n for n in list_numbered(spark, self._snapshots, "upto=")
            if (upto is None or n < upto) and path_exists(spark, f"{self._snapshots}/upto={n}/_SUCCESS")
        ]
        return max(found) if found else None

    def latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Latest row per key (up to batch ``upto`` when given); empty before the first batch."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        snapshot = self._newest_snapshot(spark, upto)
        after = -1 if snapshot is None else snapshot
        batches = [
            f"{self.path}/{BATCH_COLUMN}={n}"
            for n in list_numbered(spark, self.path, f"{BATCH_COLUMN}=")
            if n > after and (upto is None or n <= upto) and path_exists(spark, f"{self.path}/{BATCH_COLUMN}={n}/_SUCCESS")
        ]
        logged = spark.createDataFrame([], StructType(self.schema.fields + [StructField(BATCH_COLUMN, IntegerType())]))
        if batches:
            logged = spark.read.schema(logged.schema).option("basePath", self.path).parquet(*batches)
        if snapshot is not None:
            base = spark.read.schema(self.schema).parquet(f"{self._snapshots}/upto={snapshot}")
            logged = logged.unionByName(base.withColumn(BATCH_COLUMN, F.lit(snapshot)))
        newest = logged.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row")
        )
        return newest.select(*self.keys, *[F.col(f"__row.{v}").alias(v) for v in values])


def _start_update_stream(agg: DataFrame, log: BatchLog, checkpoint: str) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(log.write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def order_revenue_aggregate(lines: DataFrame) -> DataFrame:
    """Revenue and line count per order over distinct lines."""
    return lines.groupBy("l_orderkey").agg(
        F.sum(net_revenue()).alias("revenue"), F.count(F.lit(1)).alias("line_count")
    )


def start_order_revenue(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    dedupe_on: Sequence[str] | None = LINE_KEY,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Keep revenue and line count per order up to date as lines arrive."""
    lines = distinct_lines(line_stream(spark, source, max_files_per_trigger), dedupe_on)
    log = BatchLog(output, ORDER_KEYS, ORDER_REVENUE, snapshot_every)
    return _start_update_stream(order_revenue_aggregate(lines), log, checkpoint)


def read_order_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Current revenue and line count per order."""
    return BatchLog(output, ORDER_KEYS, ORDER_REVENUE).latest(spark)


def start_late_line_counts(
    spark: SparkSession,
    tables: Tables,
    source: str,
    output: str,
    checkpoint: str,
    dedupe_on: Sequence[str] | None = LINE_KEY,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Running late-line counts per receipt month and ship mode, split by priority.

    Each distinct arriving line is joined to the order table as it stands at
    that batch; a late line updates the month it was received in, however old.
    """
    # Only late lines count, so only their keys are remembered.
    lines = distinct_lines(line_stream(spark, source, max_files_per_trigger).where(received_late()), dedupe_on)
    log = BatchLog(output, MONTH_KEYS, LATE_LINE_COUNTS, snapshot_every)
    return _start_update_stream(late_receipt_counts(tables, lines), log, checkpoint)


def read_late_line_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current late-line counts per receipt month and ship mode."""
    return BatchLog(output, MONTH_KEYS, LATE_LINE_COUNTS).latest(spark)
