"""Declared schemas, keys and column limits of the delivery-order data model.

Every table is a bag: nothing is a declared key and every column is nullable.
Money is exact decimal, discounts are in percent, and times are wall-clock
``timestamp_ntz`` values so that no result depends on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EXPORT_DDL = (
    "order_id bigint, user_id bigint, user_phone string, driver_id bigint, "
    "driver_phone string, store_id bigint, store_address string, "
    "created_at timestamp_ntz, address_text string, paid_at timestamp_ntz, "
    "delivery_started_at timestamp_ntz, delivered_at timestamp_ntz, "
    "canceled_at timestamp_ntz, payment_type string, order_discount decimal(5,2), "
    "order_cancellation_reason string, delivery_cost decimal(10,2), item_id bigint, "
    "item_title string, item_category string, item_quantity bigint, "
    "item_price decimal(10,2), item_discount decimal(5,2), "
    "item_canceled_quantity bigint, item_replaced_id bigint"
)

USERS_DDL = "user_id bigint, user_phone string"
DRIVERS_DDL = "driver_id bigint, driver_phone string"
STORE_DDL = "store_id bigint, store_address string"
ITEM_DDL = "item_id bigint, item_title string, item_category string"
ORDERS_DDL = (
    "order_id bigint, user_id bigint, store_id bigint, driver_id bigint, "
    "created_at timestamp_ntz, address_text string, paid_at timestamp_ntz, "
    "delivery_started_at timestamp_ntz, delivered_at timestamp_ntz, "
    "canceled_at timestamp_ntz, payment_type string, order_discount decimal(5,2), "
    "order_cancellation_reason string, delivery_cost decimal(10,2)"
)
ORDER_ITEM_DDL = (
    "order_id bigint, item_id bigint, item_quantity bigint, item_price decimal(10,2), "
    "item_discount decimal(5,2), item_canceled_quantity bigint, item_replaced_id bigint"
)

MART_ORDERS_DDL = (
    "year int, month int, day int, city string, store_id bigint, "
    "turnover decimal(14,2), revenue decimal(14,2), profit decimal(14,2), "
    "orders_created bigint, orders_delivered bigint, orders_canceled bigint, "
    "orders_canceled_after_delivery bigint, orders_canceled_service_error bigint, "
    "unique_customers bigint, avg_check decimal(14,2), orders_per_customer decimal(10,2), "
    "revenue_per_customer decimal(14,2), active_couriers bigint, courier_changes int"
)
MART_ITEMS_DDL = (
    "year int, month int, day int, city string, store_id bigint, item_id bigint, "
    "item_title string, item_category string, item_turnover decimal(14,2), "
    "units_ordered bigint, units_canceled bigint, orders_with_item bigint, "
    "orders_with_item_canceled bigint"
)


_SIMPLE_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def _type(name: str) -> DataType:
    m = _DECIMAL.fullmatch(name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[name]


def struct(ddl: str) -> StructType:
    """StructType of a ``name type, ...`` column list (the types used in this module).

    Built without a Spark session, so schemas can be imported anywhere.
    """
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", ddl):
        name, type_name = item.split()
        fields.append(StructField(name, _type(type_name), True))
    return StructType(fields)


EXPORT_SCHEMA = struct(EXPORT_DDL)
USERS_SCHEMA = struct(USERS_DDL)
DRIVERS_SCHEMA = struct(DRIVERS_DDL)
STORE_SCHEMA = struct(STORE_DDL)
ITEM_SCHEMA = struct(ITEM_DDL)
ORDERS_SCHEMA = struct(ORDERS_DDL)
ORDER_ITEM_SCHEMA = struct(ORDER_ITEM_DDL)
MART_ORDERS_SCHEMA = struct(MART_ORDERS_DDL)
MART_ITEMS_SCHEMA = struct(MART_ITEMS_DDL)

EXPORT_COLUMNS = EXPORT_SCHEMA.fieldNames()
ORDERS_COLUMNS = ORDERS_SCHEMA.fieldNames()
ORDER_ITEM_COLUMNS = ORDER_ITEM_SCHEMA.fieldNames()

# The six tables the load job writes, in write order, with the key whose NULL
# makes the load skip an export row for that table.
NORMALIZED_TABLES = ("users", "drivers", "store", "item", "orders", "order_item")
NORMALIZED_SCHEMAS = {
    "users": USERS_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "store": STORE_SCHEMA,
    "item": ITEM_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "order_item": ORDER_ITEM_SCHEMA,
}
LOAD_KEYS = {
    "users": ("user_id",),
    "drivers": ("driver_id",),
    "store": ("store_id",),
    "item": ("item_id",),
    "orders": ("order_id",),
    "order_item": ("order_id", "item_id"),
}
# Entity tables are deduplicated on all their columns; order lines are kept as
# exported.
DEDUPLICATED_TABLES = ("users", "drivers", "store", "item", "orders")

MART_TABLES = ("mart_orders", "mart_items")

# Names of the loaded tables as they are stored in a data folder, and the
# normalized table each one holds.
LOADED_TABLE_FILES = {
    "orders": "order_header",
    "order_item": "order_line",
    "store": "store_address",
    "item": "catalog_item",
    "users": "customer_phone",
    "drivers": "courier_phone",
}

# Cancellation reasons the store mart counts as service errors, compared
# exactly: "app error" and "payment problems" in Russian.
SERVICE_ERROR_REASONS = ("Ошибка приложения", "Проблемы с оплатой")

# Column limits of the stricter declared schema: maximum text length in
# characters per (table, column), and the columns declared as 32-bit integers.
MAX_TEXT_LENGTH = (
    ("customer_phone", "user_phone", 50),
    ("courier_phone", "driver_phone", 50),
    ("order_header", "payment_type", 50),
    ("catalog_item", "item_category", 100),
    ("catalog_item", "item_title", 255),
)
INT32_COLUMNS = (
    ("customer_phone", "user_id"),
    ("courier_phone", "driver_id"),
    ("store_address", "store_id"),
    ("catalog_item", "item_id"),
    ("order_header", "order_id"),
    ("order_header", "user_id"),
    ("order_header", "store_id"),
    ("order_header", "driver_id"),
    ("order_line", "order_id"),
    ("order_line", "item_id"),
    ("order_line", "item_quantity"),
    ("order_line", "item_canceled_quantity"),
    ("order_line", "item_replaced_id"),
)

# Primary keys of the stricter declared schema, per loaded table.
DECLARED_KEYS = (
    ("customer_phone", ("user_id",)),
    ("courier_phone", ("driver_id",)),
    ("store_address", ("store_id",)),
    ("catalog_item", ("item_id",)),
    ("order_header", ("order_id",)),
    ("order_line", ("order_id", "item_id")),
)
