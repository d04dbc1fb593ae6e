"""Entry points that run one job or report over a data folder.

Each function takes a SparkSession and a folder holding the flat export
(``order_export.parquet``) and the loaded tables (``order_header.parquet``,
``order_line.parquet``, ``store_address.parquet``, ``catalog_item.parquet``,
``customer_phone.parquet``, ``courier_phone.parquet``), and returns a
DataFrame. Jobs that store tables write them to a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropmart.operators import activity, addresses, baskets, checks, deliveries, demand, links, marts, merge, normalize, profiles
from dropmart.operators.financials import order_financials as _order_financials
from dropmart.plans import buckets, incremental, jobs, keyed_load, restatement
from dropmart.schemas import NORMALIZED_SCHEMAS, ORDER_ITEM_SCHEMA, ORDERS_SCHEMA
from dropmart.sources.export import conform_export, read_export
from dropmart.sources.storage import new_run_folder, write_table
from dropmart.sources.tables import loaded_path, read_loaded


def export_path(folder: str) -> str:
    return loaded_path(folder, "order_export")


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, export_path(folder))


# Scans and normalization


def export_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _export(spark, folder)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return conform_export(spark, export_path(folder))


def normalize_users(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.users(_export(spark, folder))


def normalize_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.drivers(_export(spark, folder))


def normalize_stores(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.stores(_export(spark, folder))


def normalize_items(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.items(_export(spark, folder))


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.orders(_export(spark, folder))


def normalize_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.order_items(_export(spark, folder))


# Scalar derivations


def store_city(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.store_city(read_loaded(spark, folder).store)


def order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.order_calendar(read_loaded(spark, folder).orders)


# Marts


def order_financials(spark: SparkSession, folder: str) -> DataFrame:
    t = read_loaded(spark, folder)
    return _order_financials(t.orders, t.order_item)


def mart_orders(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_orders(read_loaded(spark, folder))


def mart_items(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_items(read_loaded(spark, folder))


def mart_orders_keep_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_orders(read_loaded(spark, folder), keep_unmatched=True)


def mart_items_keep_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_items(read_loaded(spark, folder), keep_unmatched=True)


def mart_orders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_orders_monthly(read_loaded(spark, folder))


def mart_items_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_items_monthly(read_loaded(spark, folder))


def city_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return marts.city_daily_kpis(read_loaded(spark, folder))


def approx_mart_orders(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_mart_orders(read_loaded(spark, folder))


def approx_unique_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_unique_customers_by_city(read_loaded(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_reconciliation(read_loaded(spark, folder))


def courier_changes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.courier_changes(read_loaded(spark, folder).orders)


# Checks and reports


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.key_violations(read_loaded(spark, folder))


def column_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.column_limit_violations(read_loaded(spark, folder))


def unmatched_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unmatched_keys_report(read_loaded(spark, folder))


def export_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return checks.export_null_profile(_export(spark, folder))


def dropped_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.dropped_rows_report(_export(spark, folder))


def export_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.export_duplicate_report(_export(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.table_row_counts(read_loaded(spark, folder))


def fanout_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = read_loaded(spark, folder)
    return profiles.fanout_orders(t.orders, t.order_item)


def store_address_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.store_address_conflicts(read_loaded(spark, folder).store)


def item_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.item_title_conflicts(read_loaded(spark, folder).item)


def cancellation_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.cancellation_reason_counts(read_loaded(spark, folder).orders)


def courier_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.courier_daily_activity(read_loaded(spark, folder).orders)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.customer_order_summary(read_loaded(spark, folder).orders)


def delivery_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.delivery_duration_profile(read_loaded(spark, folder).orders)


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.payment_type_mix(read_loaded(spark, folder).orders)


def item_replacements(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.item_replacements(read_loaded(spark, folder).order_item)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention over all headers to date: the loaded ones with the export merged in."""
    return profiles.customer_retention(merge.merge_orders(read_loaded(spark, folder).orders, _export(spark, folder)))


def trailing_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary per store and day of all headers to date, and answer every period from these."""
    target = new_run_folder(spark, "daily-activity")
    write_table(activity.daily_summaries(merge.merge_orders(read_loaded(spark, folder).orders, _export(spark, folder))), target)
    return activity.trailing_active(spark.read.schema(activity.SUMMARY_SCHEMA).parquet(target))


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    users = merge.merge_entity(read_loaded(spark, folder).users, _export(spark, folder), "users")
    return links.linked_customers(users)


def store_peak_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.store_peak_deliveries(merge.merge_orders(read_loaded(spark, folder).orders, _export(spark, folder)))


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.store_demand_forecast(merge.merge_orders(read_loaded(spark, folder).orders, _export(spark, folder)))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return merge.late_rows_report(_export(spark, folder), read_loaded(spark, folder).orders)


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.items_bought_together(read_loaded(spark, folder).order_item)


# Merges of an export batch into the loaded tables


def mart_orders_address_in_force(spark: SparkSession, folder: str) -> DataFrame:
    export = _export(spark, folder)
    return addresses.mart_orders_address_in_force(merge.merge_tables(read_loaded(spark, folder), export), export)


def mart_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    loaded, export = read_loaded(spark, folder), _export(spark, folder)
    return restatement.mart_restatement_report(loaded, merge.merge_tables(loaded, export), export)


def merge_export_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged order headers to a new folder and return them as stored."""
    target = new_run_folder(spark, "merge_export_orders")
    write_table(merge.merge_orders(read_loaded(spark, folder).orders, _export(spark, folder)), target)
    return spark.read.schema(ORDERS_SCHEMA).parquet(target)


def merge_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged order lines to a new folder and return them as stored."""
    target = new_run_folder(spark, "merge_export_lines")
    write_table(merge.merge_lines(read_loaded(spark, folder).order_item, _export(spark, folder)), target)
    return spark.read.schema(ORDER_ITEM_SCHEMA).parquet(target)


def upsert_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four merged entity tables and return them as (entity, id, attr1, attr2)."""
    target = new_run_folder(spark, "upsert_dimensions")
    loaded = read_loaded(spark, folder)
    batch = _export(spark, folder)
    stored = {}
    for name in merge.ENTITY_ATTRIBUTES:
        path = f"{target}/{name}"
        write_table(merge.merge_entity(getattr(loaded, name), batch, name), path)
        stored[name] = spark.read.schema(NORMALIZED_SCHEMAS[name]).parquet(path)
    return merge.entity_rows(stored)


def _refreshed_mart(spark: SparkSession, folder: str, mart: str) -> DataFrame:
    """Store the loaded tables and a daily mart, then merge the export and refresh affected days."""
    state = new_run_folder(spark, f"incremental-{mart}")
    incremental.initialize_state(spark, read_loaded(spark, folder), state, (mart,))
    return incremental.refresh_incremental(spark, state, _export(spark, folder), (mart,))


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_mart(spark, folder, "mart_orders")


def incremental_mart_items_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_mart(spark, folder, "mart_items")


# Batch jobs


def load_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_normalized(spark, export_path(folder), new_run_folder(spark, "load_normalized"))


def load_keyed_tables(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_load.load_keyed_tables(spark, _export(spark, folder), new_run_folder(spark, "load_keyed_tables"))


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_marts(spark, read_loaded(spark, folder), new_run_folder(spark, "build_marts"))


def refresh_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.refresh_end_to_end(spark, export_path(folder), new_run_folder(spark, "refresh_end_to_end"))


def create_tables_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six normalized tables, then declare all eight tables without touching stored data."""
    target = new_run_folder(spark, "create_tables_if_absent")
    jobs.load_normalized(spark, export_path(folder), target)
    return jobs.create_tables_if_absent(spark, target, prefix=f"{target.rsplit('-', 1)[-1][:12]}_")


def mart_orders_from_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Store headers and lines in buckets by order and build the daily store mart from them."""
    target = new_run_folder(spark, "bucketed")
    prefix = f"{target.rsplit('-', 1)[-1][:12]}_"
    return marts.mart_orders(buckets.store_in_buckets(spark, read_loaded(spark, folder), target, buckets=8, prefix=f"b{prefix}"))


def write_marts_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    target = new_run_folder(spark, "write_marts_partitioned")
    return jobs.write_marts_partitioned(spark, read_loaded(spark, folder), target)
