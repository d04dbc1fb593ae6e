"""Batch jobs: load the normalized tables, build the marts, refresh end to end.

Each job takes its input path and a target folder, replaces every table it
writes (static overwrite: no partition or row of an earlier run survives) and
reports row counts read back from storage. Marts are built from the tables as
written, not from the in-memory plan of the load, so the load's lineage ends
at storage and a rerun after any failure starts from a clean state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.operators import marts
from dropmart.operators.normalize import normalize
from dropmart.schemas import (
    MART_ITEMS_DDL,
    MART_ITEMS_SCHEMA,
    MART_ORDERS_DDL,
    MART_ORDERS_SCHEMA,
    MART_TABLES,
    NORMALIZED_SCHEMAS,
    NORMALIZED_TABLES,
    DRIVERS_DDL,
    ITEM_DDL,
    ORDER_ITEM_DDL,
    ORDERS_DDL,
    STORE_DDL,
    USERS_DDL,
)
from dropmart.sources.export import read_export
from dropmart.sources.storage import row_counts, write_table
from dropmart.sources.tables import Tables, read_normalized

MART_PARTITIONS = ("year", "month")
MART_SCHEMAS = {"mart_orders": MART_ORDERS_SCHEMA, "mart_items": MART_ITEMS_SCHEMA}


def table_paths(target: str, names) -> dict[str, str]:
    return {name: f"{target.rstrip('/')}/{name}" for name in names}


def load_normalized(spark: SparkSession, export_path: str, target: str) -> DataFrame:
    """Read the export, write the six normalized tables under ``target``, replacing them.

    Returns (table_name, row_count) per table, counted on the stored tables.
    Each table is its own pruned scan of the export, so no table's columns
    are read for another.
    """
    export = read_export(spark, export_path)
    paths = table_paths(target, NORMALIZED_TABLES)
    for name, table in normalize(export).items():
        write_table(table, paths[name])
    return row_counts(spark, paths, NORMALIZED_SCHEMAS)


def write_marts(tables: Tables, target: str) -> dict[str, str]:
    """Write both marts partitioned by year and month, replacing all earlier partitions."""
    paths = table_paths(target, MART_TABLES)
    write_table(marts.mart_orders(tables), paths["mart_orders"], MART_PARTITIONS)
    write_table(marts.mart_items(tables), paths["mart_items"], MART_PARTITIONS)
    return paths


def read_mart(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored mart with its declared column types and order."""
    schema = MART_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def build_marts(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Build both marts from loaded tables and replace them under ``target``.

    Returns (table_name, row_count) for mart_orders and mart_items, read back.
    """
    paths = write_marts(tables, target)
    return row_counts(spark, paths, MART_SCHEMAS)


def refresh_end_to_end(spark: SparkSession, export_path: str, target: str) -> DataFrame:
    """Export to six normalized tables to both marts, written in that order.

    Safe to rerun, also after a run that stopped partway: every table is
    replaced as a whole, and the marts are computed from the tables this run
    wrote. Returns eight (table_name, row_count) rows read back from storage.
    """
    load_normalized(spark, export_path, target)
    write_marts(read_normalized(spark, target), target)
    paths = table_paths(target, NORMALIZED_TABLES + MART_TABLES)
    return row_counts(spark, paths, {**NORMALIZED_SCHEMAS, **MART_SCHEMAS})


def mart_partition_counts(spark: SparkSession, target: str) -> DataFrame:
    """Stored rows per (table_name, year, month) partition of both marts."""
    frames = []
    for name, path in table_paths(target, MART_TABLES).items():
        frames.append(
            read_mart(spark, path, name)
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "year", "month", "rows")
        )
    return frames[0].unionByName(frames[1])


def write_marts_partitioned(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Write both marts partitioned by year and month and list the stored partitions."""
    write_marts(tables, target)
    return mart_partition_counts(spark, target)


TABLE_DDL = {
    "users": USERS_DDL,
    "drivers": DRIVERS_DDL,
    "store": STORE_DDL,
    "item": ITEM_DDL,
    "orders": ORDERS_DDL,
    "order_item": ORDER_ITEM_DDL,
    "mart_orders": MART_ORDERS_DDL,
    "mart_items": MART_ITEMS_DDL,
}


def create_tables_if_absent(spark: SparkSession, target: str, prefix: str = "") -> DataFrame:
    """Declare the eight typed tables over ``target/<name>``, keeping any data already there.

    Each table is registered in the session catalog as ``<prefix><name>``
    with ``CREATE TABLE IF NOT EXISTS ... USING parquet LOCATION``. Mart
    partitions (``year=``/``month=`` folders written by the jobs) are found
    from the folder layout when read, so the catalog holds no partition list
    that could go stale. Nothing is written or removed: existing tables keep
    their rows and missing ones read as empty. Returns (table_name,
    row_count) per table.
    """
    frames = []
    for name, ddl in TABLE_DDL.items():
        location = f"{target.rstrip('/')}/{name}".replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {prefix}{name} ({ddl}) USING parquet LOCATION '{location}'"
        )
        frames.append(
            spark.table(f"{prefix}{name}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
