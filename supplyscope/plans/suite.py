"""Run the 23 standard reports over one data set and store each result.

Each report is written to its own folder, and a rerun replaces it (only ever a
folder this library wrote; see ``write_parquet_replacing``).  Every run marks the
reports it has stored, so a stopped run goes on where it was.  Writes go straight
from the executors to storage; the driver only counts the stored rows.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.plans import customers, fulfilment, quality, revenue, sourcing
from supplyscope.plans.concurrency import run_all
from supplyscope.sources.catalog import Tables
from supplyscope.sources.storage import list_numbered, path_exists, touch, write_parquet_replacing

# The standard reports, with their default parameters, in the order of the question list.
STANDARD_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "customer_geography": customers.customer_geography,
    "shipping_priority": revenue.shipping_priority,
    "local_supplier_volume": revenue.local_supplier_volume,
    "returned_item_losses": customers.returned_item_losses,
    "ship_mode_lateness": fulfilment.ship_mode_lateness,
    "bundle_revenue": revenue.bundle_revenue,
    "key_frequency": quality.key_frequency,
    "non_key_frequency": quality.non_key_frequency,
    "top_part_revenue": revenue.top_part_revenue,
    "min_cost_supplier": sourcing.min_cost_supplier,
    "late_order_priority": fulfilment.late_order_priority,
    "nation_trade_volume": revenue.nation_trade_volume,
    "market_share": revenue.market_share,
    "product_profit": revenue.product_profit,
    "important_stock": sourcing.important_stock,
    "order_count_distribution": customers.order_count_distribution,
    "promo_revenue_share": revenue.promo_revenue_share,
    "supplier_coverage": sourcing.supplier_coverage,
    "small_quantity_revenue": revenue.small_quantity_revenue,
    "large_volume_orders": customers.large_volume_orders,
    "excess_stock_suppliers": sourcing.excess_stock_suppliers,
    "sole_late_suppliers": fulfilment.sole_late_suppliers,
    "dormant_customers": customers.dormant_customers,
}


def _open_run(spark: SparkSession, root: str, names: Sequence[str]) -> str:
    """The folder with the marks of the current run: the last one if it is unfinished, or a new one."""
    runs = f"{root}/_runs"
    last = max(list_numbered(spark, runs, "run-"), default=0)
    finished = last == 0 or all(path_exists(spark, f"{runs}/run-{last}/{n}") for n in names)
    return f"{runs}/run-{last + finished}"


def report_suite(
    t: Tables,
    output_root: str,
    reports: dict[str, Callable[[Tables], DataFrame]] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Store every report under ``output_root/<report>`` and count the stored rows.

    After a finished run all reports are computed and replaced; after a stopped
    one only those that it did not store.  Up to ``parallelism`` reports are
    written at once, as concurrent Spark jobs.  If a report fails the others still
    finish, and the first failure is raised after them.  Returns one row per
    report, ``report_name`` and ``row_count``; a report with no rows counts 0.
    """
    reports = STANDARD_REPORTS if reports is None else reports
    spark = t.purchase_line.sparkSession
    root = output_root.rstrip("/")
    run = _open_run(spark, root, list(reports))

    def store(name: str) -> None:
        if not path_exists(spark, f"{run}/{name}"):
            write_parquet_replacing(reports[name](t), f"{root}/{name}")
            touch(spark, f"{run}/{name}")

    run_all(store, list(reports), parallelism)
    return stored_row_counts(t, root, reports)


def stored_row_counts(t: Tables, root: str, reports: Mapping[str, Callable[[Tables], DataFrame]]) -> DataFrame:
    """``report_name`` and ``row_count`` of the reports stored below ``root``."""
    # Each report's plan gives its schema, so counting the stored rows needs no schema inference.
    counts = [
        t.purchase_line.sparkSession.read.schema(report(t).schema)
        .parquet(f"{root}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report_name"), "row_count")
        for name, report in reports.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def run_requests(
    t: Tables, output_root: str, requests: Sequence[tuple[str, Mapping[str, object]]], parallelism: int = 4
) -> DataFrame:
    """Store reports with parameters the caller chooses, each under ``output_root/<report>``.

    A request is a report's name and its changed parameters; a report may be
    requested once.  An unknown report or parameter is an error before anything is
    written.  A rerun replaces the outputs.  Returns the stored rows per request.
    """
    chosen: dict[str, Callable[[Tables], DataFrame]] = {}
    for name, parameters in requests:
        if name not in STANDARD_REPORTS:
            raise ValueError(f"unknown report {name!r}")
        if name in chosen:
            raise ValueError(f"report {name!r} is requested twice")
        unknown = set(parameters) - set(inspect.signature(STANDARD_REPORTS[name]).parameters) | {"t"} & set(parameters)
        if unknown:
            raise ValueError(f"report {name!r} has no parameter {', '.join(sorted(unknown))}")
        chosen[name] = partial(STANDARD_REPORTS[name], **parameters)
    root = output_root.rstrip("/")
    run_all(lambda name: write_parquet_replacing(chosen[name](t), f"{root}/{name}"), list(chosen), parallelism)
    return stored_row_counts(t, root, chosen)
