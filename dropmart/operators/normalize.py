"""Split the flat export into the six normalized tables.

Each entity table projects its columns, drops rows whose own key is NULL and
keeps one row per distinct combination of all its columns (NULLs compare
equal, text compares exactly). Orders are *not* collapsed by key: an order
exported under two couriers keeps two header rows. Order lines are not
deduplicated at all. Filters come before ``distinct`` so Spark pushes them
into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.schemas import DEDUPLICATED_TABLES, LOAD_KEYS, NORMALIZED_SCHEMAS, NORMALIZED_TABLES


def normalize_table(export: DataFrame, name: str, repeats: bool = False) -> DataFrame:
    """One normalized table (``users``, ``drivers``, ``store``, ``item``, ``orders`` or ``order_item``).

    ``repeats`` keeps the repeated rows of every table, for callers that drop them later.
    """
    schema = NORMALIZED_SCHEMAS[name]
    keys_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in LOAD_KEYS[name]])
    table = export.where(keys_present).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    if name in DEDUPLICATED_TABLES and not repeats:
        table = table.distinct()
    return table


def normalize(export: DataFrame) -> dict[str, DataFrame]:
    """All six normalized tables, keyed by load name, in write order."""
    return {name: normalize_table(export, name) for name in NORMALIZED_TABLES}


def users(export: DataFrame) -> DataFrame:
    """Distinct customers (user_id, user_phone) with a user_id."""
    return normalize_table(export, "users")


def drivers(export: DataFrame) -> DataFrame:
    """Distinct couriers (driver_id, driver_phone) with a driver_id."""
    return normalize_table(export, "drivers")


def stores(export: DataFrame) -> DataFrame:
    """Distinct stores (store_id, store_address) with a store_id."""
    return normalize_table(export, "store")


def items(export: DataFrame) -> DataFrame:
    """Distinct catalog items (item_id, item_title, item_category) with an item_id."""
    return normalize_table(export, "item")


def orders(export: DataFrame) -> DataFrame:
    """Distinct order headers over all 14 header columns, with an order_id."""
    return normalize_table(export, "orders")


def order_items(export: DataFrame) -> DataFrame:
    """Order lines with both ids, one per export row, duplicates kept."""
    return normalize_table(export, "order_item")
