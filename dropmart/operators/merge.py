"""Merge a new export batch into the loaded tables.

Orders are replaced as a whole: an order present in the batch keeps only the
batch's headers and the batch's lines, and every earlier row of it goes. The
replacement is an anti join on order_id plus a union, so rows are never
matched on other columns and repeated rows are neither merged nor lost.
Entity tables grow as distinct unions: a new phone, address or title adds a
row and never replaces the old one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.calendar import day_parts
from dropmart.operators.normalize import normalize_table
from dropmart.schemas import ORDER_ITEM_COLUMNS, ORDERS_COLUMNS
from dropmart.sources.tables import Tables


def batch_order_ids(batch: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids of an export batch."""
    return batch.where(F.col("order_id").isNotNull()).select("order_id").distinct()


def merge_orders(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Headers after the batch: untouched earlier orders plus every batch header."""
    batch_headers = normalize_table(batch, "orders")
    kept = orders.join(batch_order_ids(batch), "order_id", "left_anti")
    return kept.select(*ORDERS_COLUMNS).unionByName(batch_headers.select(*ORDERS_COLUMNS))


def merge_lines(order_item: DataFrame, batch: DataFrame) -> DataFrame:
    """Lines after the batch: lines of orders absent from the batch plus every batch line.

    An order in the batch whose rows all lack an item ends with no lines.
    """
    batch_lines = normalize_table(batch, "order_item")
    kept = order_item.join(batch_order_ids(batch), "order_id", "left_anti")
    return kept.select(*ORDER_ITEM_COLUMNS).unionByName(batch_lines.select(*ORDER_ITEM_COLUMNS))


def merge_entity(current: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Distinct union of a loaded entity table with the batch's rows of that entity."""
    batch_rows = normalize_table(batch, name)
    columns = batch_rows.columns
    key = columns[0]
    return (
        current.select(*columns)
        .unionByName(batch_rows)
        .where(F.col(key).isNotNull())
        .distinct()
    )


def merge_tables(loaded: Tables, batch: DataFrame) -> Tables:
    """The tables that the marts read, after the batch."""
    return Tables(
        orders=merge_orders(loaded.orders, batch),
        order_item=merge_lines(loaded.order_item, batch),
        store=merge_entity(loaded.store, batch, "store"),
        item=merge_entity(loaded.item, batch, "item"),
    )


ENTITY_ATTRIBUTES = {
    "users": ("user_id", "user_phone", None),
    "drivers": ("driver_id", "driver_phone", None),
    "store": ("store_id", "store_address", None),
    "item": ("item_id", "item_title", "item_category"),
}


def entity_rows(merged: dict[str, DataFrame]) -> DataFrame:
    """The merged entity tables as one (entity, id, attr1, attr2) table."""
    frames = []
    for name, (key, attr1, attr2) in ENTITY_ATTRIBUTES.items():
        frames.append(
            merged[name].select(
                F.lit(name).alias("entity"),
                F.col(key).cast("bigint").alias("id"),
                F.col(attr1).cast("string").alias("attr1"),
                (F.col(attr2) if attr2 else F.lit(None)).cast("string").alias("attr2"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def late_rows_report(batch: DataFrame, orders: DataFrame) -> DataFrame:
    """Batch rows landing on days or orders the loaded headers already cover.

    Let D be the latest creation day among loaded headers. A row is late when
    it has an order_id and a created_at, and its day is on or before D or its
    order is already loaded. D is a scalar subquery evaluated once; loaded
    order ids join on order_id.
    """
    latest_day = orders.select(F.max(F.to_date("created_at"))).scalar()
    known = orders.select("order_id").distinct().withColumn("known", F.lit(True))
    rows = batch.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "order_id", "store_id", "created_at"
    )
    flagged = rows.join(known, "order_id", "left")
    late = flagged.where((F.to_date("created_at") <= latest_day) | F.col("known").isNotNull())
    return (
        late.withColumns(day_parts("created_at"))
        .groupBy("year", "month", "day", "store_id")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_distinct(F.col("order_id")).alias("orders"),
            F.count_distinct(F.when(F.col("known"), F.col("order_id"))).alias("updated_orders"),
        )
    )
