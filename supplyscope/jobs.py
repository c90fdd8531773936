"""Runnable jobs: every report and data job as a function of a session and a data folder.

Each job reads the tables below ``root`` (``<table>.parquet`` files or folders),
takes the parameters of its report by name and returns a DataFrame.  Jobs that
store results keep them under the session's shared checkpoint folder, in one
folder per job and input (see :mod:`supplyscope.sources.storage`), where a later
run finds them.  ``python -m supplyscope`` runs any of them by name.
"""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from supplyscope.plans import customers, fulfilment, marts, quality, revenue, sourcing, sql_features, suite, timelines
from supplyscope.sources.catalog import Tables, load_tables
from supplyscope.sources.storage import is_directory, job_dir
from supplyscope.streaming import lines as streams
from supplyscope.streaming import matches

JOBS: dict[str, Callable[..., DataFrame]] = {}


def listed(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make ``job`` available by name on the command line."""
    JOBS[job.__name__] = job
    return job


def report_job(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The job that loads the tables of a folder and runs ``report`` with the given parameters."""

    @wraps(report)
    def job(spark: SparkSession, root: str, **parameters) -> DataFrame:
        return report(load_tables(spark, root), **parameters)

    return listed(job)


def parameter_values(job: str, given: Mapping[str, str]) -> dict[str, object]:
    """Parameters given as text, in the types of the job's defaults.

    Several values are separated by commas and ``none`` stands for no value.  ``requests``
    is a JSON list of pairs, the name of a report and its parameters as text.  An
    unknown name is an error.
    """
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}")
    parameters = inspect.signature(JOBS[job]).parameters
    known = {n: p.default for n, p in parameters.items() if p.default is not p.empty}
    values: dict[str, object] = {}
    for name, text in given.items():
        if name not in known:
            raise ValueError(f"{job} has no parameter {name!r}; it takes {', '.join(known) or 'none'}")
        default = known[name]
        if text.lower() == "none":
            values[name] = None
        elif name == "requests":
            values[name] = tuple((report, parameter_values(report, wanted)) for report, wanted in json.loads(text))
        elif isinstance(default, tuple):
            of = type(default[0]) if default else str
            values[name] = tuple(of(v) for v in text.split(","))
        elif isinstance(default, (int, float, Decimal)):
            values[name] = type(default)(text)
        elif "int" in str(parameters[name].annotation):
            values[name] = int(text)
        else:
            values[name] = text
    return values


customer_geography = report_job(customers.customer_geography)
returned_item_losses = report_job(customers.returned_item_losses)
returned_item_losses_by_quarter = report_job(customers.returned_item_losses_by_quarter)
order_count_distribution = report_job(customers.order_count_distribution)
large_volume_orders = report_job(customers.large_volume_orders)
large_volume_orders_top100 = report_job(customers.large_volume_orders_top100)
dormant_customers = report_job(customers.dormant_customers)
dormant_customers_all_codes = report_job(customers.dormant_customers_all_codes)
dormant_customers_since = report_job(customers.dormant_customers_since)
returned_item_losses_since = report_job(customers.returned_item_losses_since)
buyer_cohort_retention = report_job(customers.buyer_cohort_retention)

shipping_priority = report_job(revenue.shipping_priority)
shipping_priority_by_segment = report_job(revenue.shipping_priority_by_segment)
local_supplier_volume = report_job(revenue.local_supplier_volume)
local_supplier_volume_all_regions = report_job(revenue.local_supplier_volume_all_regions)
bundle_revenue = report_job(revenue.bundle_revenue)
bundle_revenue_med_case = report_job(revenue.bundle_revenue_med_case)
top_part_revenue = report_job(revenue.top_part_revenue)
most_sold_part_revenue = report_job(revenue.most_sold_part_revenue)
top_part_revenue_by_year = report_job(revenue.top_part_revenue_by_year)
nation_trade_volume = report_job(revenue.nation_trade_volume)
nation_trade_both_ways = report_job(revenue.nation_trade_both_ways)
nation_trade_matrix = report_job(revenue.nation_trade_matrix)
market_share = report_job(revenue.market_share)
market_share_all_nations = report_job(revenue.market_share_all_nations)
product_profit = report_job(revenue.product_profit)
promo_revenue_share = report_job(revenue.promo_revenue_share)
promo_revenue_share_monthly = report_job(revenue.promo_revenue_share_monthly)
small_quantity_revenue = report_job(revenue.small_quantity_revenue)
small_quantity_revenue_per_part = report_job(revenue.small_quantity_revenue_per_part)
pricing_summary = report_job(revenue.pricing_summary)
top_revenue_providers_by_quarter = report_job(revenue.top_revenue_providers_by_quarter)
products_bought_together = report_job(revenue.products_bought_together)
forgone_discount_revenue = report_job(revenue.forgone_discount_revenue)
line_price_percentiles = report_job(revenue.line_price_percentiles)
product_revenue_concentration = report_job(revenue.product_revenue_concentration)
sales_totals_all_levels = report_job(revenue.sales_totals_all_levels)

last_delivery_before_order = report_job(timelines.last_delivery_before_order)
buyer_active_periods = report_job(timelines.buyer_active_periods)
possible_double_orders = report_job(timelines.possible_double_orders)
provider_transit_load = report_job(timelines.provider_transit_load)

ship_mode_lateness = report_job(fulfilment.ship_mode_lateness)
ship_mode_lateness_by_year = report_job(fulfilment.ship_mode_lateness_by_year)
late_order_priority = report_job(fulfilment.late_order_priority)
late_order_priority_q2 = report_job(fulfilment.late_order_priority_q2)
late_order_priority_by_quarter = report_job(fulfilment.late_order_priority_by_quarter)
sole_late_suppliers = report_job(fulfilment.sole_late_suppliers)
sole_late_suppliers_all_nations = report_job(fulfilment.sole_late_suppliers_all_nations)
late_delivery_by_provider_month = report_job(fulfilment.late_delivery_by_provider_month)

key_frequency = report_job(quality.key_frequency)
non_key_frequency = report_job(quality.non_key_frequency)
key_profile = report_job(quality.key_profile)
repeated_row_profile = report_job(quality.repeated_row_profile)
orphan_reference_check = report_job(quality.orphan_reference_check)

min_cost_supplier = report_job(sourcing.min_cost_supplier)
min_cost_supplier_top100 = report_job(sourcing.min_cost_supplier_top100)
min_cost_supplier_all_regions = report_job(sourcing.min_cost_supplier_all_regions)
important_stock = report_job(sourcing.important_stock)
important_stock_global = report_job(sourcing.important_stock_global)
important_stock_all_nations = report_job(sourcing.important_stock_all_nations)
supplier_coverage = report_job(sourcing.supplier_coverage)
supplier_coverage_brand_excluded = report_job(sourcing.supplier_coverage_brand_excluded)
supplier_coverage_approx = report_job(sourcing.supplier_coverage_approx)
excess_stock_suppliers = report_job(sourcing.excess_stock_suppliers)
excess_stock_name_contains = report_job(sourcing.excess_stock_name_contains)
excess_stock_suppliers_all_nations = report_job(sourcing.excess_stock_suppliers_all_nations)

buyer_rows = report_job(sql_features.buyer_rows)
provider_rows_by_qualified_name = report_job(sql_features.provider_rows_by_qualified_name)
buyer_nation_names = report_job(sql_features.buyer_nation_names)
buyer_contacts = report_job(sql_features.buyer_contacts)
line_net_revenue = report_job(sql_features.line_net_revenue)
frequent_buyers = report_job(sql_features.frequent_buyers)
orders_with_lines = report_job(sql_features.orders_with_lines)
discounted_bulk_lines = report_job(sql_features.discounted_bulk_lines)
late_received_lines = report_job(sql_features.late_received_lines)
lines_by_listed_modes = report_job(sql_features.lines_by_listed_modes)
orders_in_date_range = report_job(sql_features.orders_in_date_range)
product_name_patterns = report_job(sql_features.product_name_patterns)
orders_without_special_requests = report_job(sql_features.orders_without_special_requests)
line_discount_bands = report_job(sql_features.line_discount_bands)
brand_line_revenue = report_job(sql_features.brand_line_revenue)
line_supply_cost = report_job(sql_features.line_supply_cost)
above_average_orders = report_job(sql_features.above_average_orders)
order_totals_by_status_priority_year = report_job(sql_features.order_totals_by_status_priority_year)
buyers_per_segment = report_job(sql_features.buyers_per_segment)
line_totals = report_job(sql_features.line_totals)
revenue_per_ship_year = report_job(sql_features.revenue_per_ship_year)
lines_and_discounts_per_status = report_job(sql_features.lines_and_discounts_per_status)
buyers_per_order_year = report_job(sql_features.buyers_per_order_year)
average_quantity_per_mode = report_job(sql_features.average_quantity_per_mode)
first_order_per_nation = report_job(sql_features.first_order_per_nation)
busy_clerks = report_job(sql_features.busy_clerks)
buyers_by_nation_and_balance = report_job(sql_features.buyers_by_nation_and_balance)
buyers_per_nation_ranked = report_job(sql_features.buyers_per_nation_ranked)
orders_since_date = report_job(sql_features.orders_since_date)
orders_in_quarter = report_job(sql_features.orders_in_quarter)
orders_per_year = report_job(sql_features.orders_per_year)
buyers_per_phone_code = report_job(sql_features.buyers_per_phone_code)
lines_on_shared_orders = report_job(sql_features.lines_on_shared_orders)
lines_on_unshared_orders = report_job(sql_features.lines_on_unshared_orders)
brands_above_average_price = report_job(sql_features.brands_above_average_price)


# --------------------------------------------------------------------------- loading, copies, stored reports


@listed
def load_order_tables(spark: SparkSession, root: str) -> DataFrame:
    """Type-check every file of the eight tables, register them as views and count their rows."""
    _, counts = quality.load_order_tables(spark, root)
    return counts


@listed
def dedupe_order_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy of every table without exact repeated rows; rows in and out."""
    return quality.dedupe_order_tables(load_tables(spark, root), job_dir(spark, "dedupe_order_tables", root))


@listed
def order_line_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write one wide table of order lines with all they refer to."""
    return marts.order_line_mart(load_tables(spark, root), job_dir(spark, "order_line_mart", root))


@listed
def quarantine_unlinked_orders(spark: SparkSession, root: str) -> DataFrame:
    """Split orders and lines into clean tables and a quarantine; the rejected rows and why."""
    return marts.quarantine_unlinked_orders(load_tables(spark, root), job_dir(spark, "quarantine_unlinked_orders", root))


@listed
def report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Store the 23 standard reports, going on with a stopped run; rows per report."""
    return suite.report_suite(load_tables(spark, root), job_dir(spark, "report_suite", root))


# The questions of the standard reports, asked for places that the order data names.
EXAMPLE_REQUESTS: tuple[tuple[str, Mapping[str, object]], ...] = (
    ("local_supplier_volume", {"region": "EASTHOLD"}),
    ("min_cost_supplier", {"region": "EASTHOLD"}),
    ("nation_trade_volume", {"supplier_nation": "MERRODEN", "customer_nation": "HALVERNE"}),
    ("market_share", {"nation": "MERRODEN", "region": "EASTHOLD"}),
    ("important_stock", {"nation": "MERRODEN"}),
    ("excess_stock_suppliers", {"nation": "MERRODEN"}),
    ("sole_late_suppliers", {"nation": "MERRODEN"}),
)


@listed
def report_requests(
    spark: SparkSession, root: str, requests: Sequence[tuple[str, Mapping[str, object]]] = EXAMPLE_REQUESTS
) -> DataFrame:
    """Store reports with parameters chosen by the caller; rows per request."""
    return suite.run_requests(load_tables(spark, root), job_dir(spark, "report_requests", root), requests)


# --------------------------------------------------------------------------- streams

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Start streams whose state is kept in RocksDB, on local disk and in the checkpoint, not in memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _table_files(spark: SparkSession, root: str, table: str = "purchase_line") -> str:
    """The files of a table under ``root`` as a stream source: the folder, or a
    glob that matches exactly the single file."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    return path if is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"


@listed
def streaming_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append newly arrived lines to the stored line table without copies."""
    work = job_dir(spark, "streaming_line_ingest", root)
    with _state_on_disk(spark):
        streams.start_line_ingest(spark, _table_files(spark, root), f"{work}/lines", f"{work}/checkpoint").awaitTermination()
    return streams.read_line_table(spark, f"{work}/lines")


@listed
def streaming_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Bring revenue and line count per order up to date with the lines that arrived."""
    work = job_dir(spark, "streaming_order_revenue", root)
    with _state_on_disk(spark):
        streams.start_order_revenue(spark, _table_files(spark, root), f"{work}/orders", f"{work}/checkpoint").awaitTermination()
    return streams.read_order_revenue(spark, f"{work}/orders")


@listed
def streaming_late_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bring late-line counts per receipt month and ship mode up to date with the lines that arrived."""
    work = job_dir(spark, "streaming_late_line_counts", root)
    tables: Tables = load_tables(spark, root)
    with _state_on_disk(spark):
        streams.start_late_line_counts(spark, tables, _table_files(spark, root), f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return streams.read_late_line_counts(spark, f"{work}/counts")


@listed
def streaming_order_line_match(spark: SparkSession, root: str, allowed_delay_days: int = matches.ALLOWED_DELAY_DAYS) -> DataFrame:
    """Match orders and lines that arrived, whichever came first, and show those without the other."""
    work = job_dir(spark, "streaming_order_line_match", root)
    orders, lines = _table_files(spark, root, "purchase"), _table_files(spark, root)
    matches.start_order_line_match(spark, orders, lines, f"{work}/matches", f"{work}/checkpoint", allowed_delay_days).awaitTermination()
    return matches.read_order_line_match(spark, f"{work}/matches")
