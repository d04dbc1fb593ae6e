"""The daily store mart and item mart, and their other grains.

Store mart rows are order headers paired with every address row of their
store and with their order's financials; item mart rows are order lines
paired with every header of their order, every address row of that store and
every catalog row of the item. Nothing is deduplicated by key, so repeated
headers, addresses and catalog rows repeat rows as a plain join does. The
live marts use inner joins (unmatched rows drop out); ``keep_unmatched``
switches to left joins that keep every header or line under NULL keys.

All measures are built-in aggregates, so Spark aggregates partially before
each shuffle. Distinct counts are planned by Spark as an expand plus a
two-level aggregate keyed by (group, value), which spreads a hot store's
rows over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.functions.calendar import day_parts
from dropmart.functions.money import fitted, line_value, ratio2, round2
from dropmart.functions.text import city, city_or_null
from dropmart.operators.financials import order_financials
from dropmart.operators.joins import join_dimension, spread_join
from dropmart.schemas import SERVICE_ERROR_REASONS
from dropmart.sources.tables import Tables

DAY_STORE_KEYS = ("year", "month", "day", "city", "store_id")
MONTH_STORE_KEYS = ("year", "month", "city", "store_id")
DAY_CITY_KEYS = ("year", "month", "day", "city")
ITEM_KEYS = ("item_id", "item_title", "item_category")

# Size of the sketches behind the approximate distinct counts, as a power of two.
# Small counts stay near exact, and the relative error is below 1% at any size.
SKETCH_BITS = 14

_HEADER_COLUMNS = (
    "order_id",
    "user_id",
    "store_id",
    "driver_id",
    "created_at",
    "delivered_at",
    "canceled_at",
    "order_cancellation_reason",
    "delivery_cost",
)


def store_cities(store: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Store dimension as (store_id, city), one row per address row."""
    derive = city_or_null if keep_unmatched else city
    return store.select("store_id", derive("store_address").alias("city"))


def store_rows(tables: Tables, keep_unmatched: bool = False, headers: DataFrame | None = None) -> DataFrame:
    """Header rows with their order's financials, city and creation-day parts.

    ``headers`` limits the rows to a subset of ``tables.orders`` (financials
    still use every header and line of each order in ``tables``).
    """
    headers = (tables.orders if headers is None else headers).select(*_HEADER_COLUMNS)
    financials = order_financials(tables.orders, tables.order_item)
    stores = store_cities(tables.store, keep_unmatched)
    how = "left" if keep_unmatched else "inner"
    rows = join_dimension(spread_join(headers, financials, "order_id", how), stores, "store_id", how)
    return rows.withColumns(day_parts("created_at"))


def _distinct(column: str, approximate: bool, sketch_bits: int = SKETCH_BITS) -> Column:
    if approximate:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits)), F.lit(0))
    return F.count_distinct(F.col(column))


def store_measures(
    rows: DataFrame,
    keys: tuple[str, ...],
    approximate: bool = False,
    with_courier_changes: bool = True,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Aggregate store-mart rows per ``keys`` into the store-mart measures."""
    both_times = F.col("canceled_at").isNotNull() & F.col("delivered_at").isNotNull()
    service_error = F.col("order_cancellation_reason").isin(*SERVICE_ERROR_REASONS)
    totals = rows.groupBy(*keys).agg(
        F.sum("order_turnover").alias("turnover_sum"),
        F.sum("order_revenue").alias("revenue_sum"),
        F.sum("delivery_cost").alias("cost_sum"),
        _distinct("order_id", approximate, sketch_bits).alias("orders_created"),
        F.count("delivered_at").alias("orders_delivered"),
        F.count("canceled_at").alias("orders_canceled"),
        F.count_if(both_times).alias("orders_canceled_after_delivery"),
        F.count_if(service_error).alias("orders_canceled_service_error"),
        _distinct("user_id", approximate, sketch_bits).alias("unique_customers"),
        F.count("order_revenue").alias("revenue_rows"),
        _distinct("driver_id", approximate, sketch_bits).alias("active_couriers"),
    )
    columns = [F.col(k) for k in keys] + [
        fitted(round2("turnover_sum"), "decimal(14,2)").alias("turnover"),
        fitted(round2("revenue_sum"), "decimal(14,2)").alias("revenue"),
        fitted(round2(F.col("revenue_sum") - F.col("cost_sum")), "decimal(14,2)").alias("profit"),
        F.col("orders_created").cast("bigint").alias("orders_created"),
        F.col("orders_delivered").cast("bigint").alias("orders_delivered"),
        F.col("orders_canceled").cast("bigint").alias("orders_canceled"),
        F.col("orders_canceled_after_delivery").cast("bigint").alias("orders_canceled_after_delivery"),
        F.col("orders_canceled_service_error").cast("bigint").alias("orders_canceled_service_error"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        ratio2("revenue_sum", "revenue_rows").cast("decimal(14,2)").alias("avg_check"),
        ratio2("orders_created", "unique_customers").cast("decimal(10,2)").alias("orders_per_customer"),
        ratio2("revenue_sum", "unique_customers").cast("decimal(14,2)").alias("revenue_per_customer"),
        F.col("active_couriers").cast("bigint").alias("active_couriers"),
    ]
    if with_courier_changes:
        # The store mart keeps this column as a constant placeholder.
        columns.append(F.lit(0).cast("int").alias("courier_changes"))
    return totals.select(*columns)


def mart_orders(tables: Tables, keep_unmatched: bool = False) -> DataFrame:
    """Daily store mart per (year, month, day, city, store_id)."""
    return store_measures(store_rows(tables, keep_unmatched), DAY_STORE_KEYS)


def mart_orders_monthly(tables: Tables) -> DataFrame:
    """Store mart recomputed per (year, month, city, store_id) from the month's rows."""
    return store_measures(store_rows(tables), MONTH_STORE_KEYS)


def city_daily_kpis(tables: Tables) -> DataFrame:
    """Store-mart measures per (year, month, day, city), merging a city's stores."""
    return store_measures(store_rows(tables), DAY_CITY_KEYS, with_courier_changes=False)


def approx_mart_orders(tables: Tables, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Daily store mart with HyperLogLog estimates for the three distinct counts.

    The estimates avoid the exact counts' expand and second shuffle; ``sketch_bits``
    sets the size of their sketches.
    """
    return store_measures(store_rows(tables), DAY_STORE_KEYS, approximate=True, sketch_bits=sketch_bits)


def item_rows(tables: Tables, keep_unmatched: bool = False) -> DataFrame:
    """Per (line, header group): the line's values with the number of header rows that weights them.

    Every line pairs with every header row of its order, so an order's lines
    count once per header. Instead of emitting those pairs, headers are counted
    per (order_id, store_id, creation day) into ``header_rows``, and each line
    joined to such a count contributes ``header_rows`` times its own values.
    Store and catalog rows still repeat a row once per matching dimension row.
    """
    canceled = F.col("item_canceled_quantity")
    lines = tables.order_item.select(
        "order_id",
        "item_id",
        line_value("item_price", "item_quantity", "item_discount").alias("value_sum"),
        F.col("item_quantity").alias("units_ordered"),
        canceled.alias("units_canceled"),
        F.coalesce((canceled > 0).cast("bigint"), F.lit(0)).alias("canceled_lines"),
    )
    headers = (
        tables.orders.withColumns(day_parts("created_at"))
        .groupBy("order_id", "store_id", "year", "month", "day")
        .agg(F.count(F.lit(1)).alias("header_rows"))
    )
    stores = store_cities(tables.store, keep_unmatched)
    catalog = tables.item.select(*ITEM_KEYS)
    if keep_unmatched:
        rows = spread_join(lines, headers, "order_id", "left")
        # A line without a header still counts once, under NULL keys.
        rows = rows.withColumn("header_rows", F.coalesce(F.col("header_rows"), F.lit(1)))
        rows = join_dimension(rows, stores, "store_id", "left")
        return join_dimension(rows, catalog, "item_id", "left")
    rows = lines.join(headers, "order_id")
    rows = join_dimension(rows, stores, "store_id", "inner")
    return join_dimension(rows, catalog, "item_id", "inner")


def item_measures(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Aggregate weighted item-mart rows per ``keys`` into the item-mart measures."""
    weight = F.col("header_rows")
    totals = rows.groupBy(*keys).agg(
        F.sum(F.col("value_sum") * weight).alias("value_sum"),
        F.sum(F.col("units_ordered") * weight).alias("units_ordered"),
        F.sum(F.col("units_canceled") * weight).alias("units_canceled"),
        F.count_distinct(F.col("order_id")).alias("orders_with_item"),
        F.sum(F.col("canceled_lines") * weight).alias("orders_with_item_canceled"),
    )
    return totals.select(
        *[F.col(k) for k in keys],
        fitted(round2("value_sum"), "decimal(14,2)").alias("item_turnover"),
        F.col("units_ordered").cast("bigint").alias("units_ordered"),
        F.col("units_canceled").cast("bigint").alias("units_canceled"),
        F.col("orders_with_item").cast("bigint").alias("orders_with_item"),
        F.coalesce(F.col("orders_with_item_canceled"), F.lit(0)).cast("bigint").alias("orders_with_item_canceled"),
    )


def mart_items(tables: Tables, keep_unmatched: bool = False) -> DataFrame:
    """Daily item mart per (year, month, day, city, store_id, item_id, item_title, item_category)."""
    return item_measures(item_rows(tables, keep_unmatched), DAY_STORE_KEYS + ITEM_KEYS)


def mart_items_monthly(tables: Tables) -> DataFrame:
    """Item mart recomputed per month, city, store and catalog row."""
    return item_measures(item_rows(tables), MONTH_STORE_KEYS + ITEM_KEYS)


def mart_reconciliation(tables: Tables) -> DataFrame:
    """Store-mart turnover against the item mart's turnover summed per store and day.

    The two differ by design: the item mart ignores the order discount and
    rounds per group rather than per order. Both marts are small aggregates,
    so the full outer join on the five keys (NULL matching NULL) is cheap.
    """
    store_side = mart_orders(tables).select(
        *DAY_STORE_KEYS, F.col("turnover").cast("decimal(38,2)").alias("store_turnover")
    )
    item_side = (
        mart_items(tables)
        .groupBy(*DAY_STORE_KEYS)
        .agg(F.sum("item_turnover").cast("decimal(38,2)").alias("item_turnover_sum"))
    )
    s = store_side.alias("s")
    i = item_side.alias("i")
    on = [F.col(f"s.{k}").eqNullSafe(F.col(f"i.{k}")) for k in DAY_STORE_KEYS]
    joined = s.join(i, on, "full")
    return joined.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"i.{k}")).alias(k) for k in DAY_STORE_KEYS],
        F.col("s.store_turnover").alias("store_turnover"),
        F.col("i.item_turnover_sum").alias("item_turnover_sum"),
        (F.col("i.item_turnover_sum") - F.col("s.store_turnover"))
        .cast("decimal(38,2)")
        .alias("difference"),
    )


def approx_unique_customers_by_city(tables: Tables, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct customers and exact paired header rows per creation month and city."""
    headers = tables.orders.select("store_id", "user_id", "created_at")
    rows = join_dimension(headers, store_cities(tables.store), "store_id", "inner")
    rows = rows.withColumns({"year": F.year("created_at").cast("int"), "month": F.month("created_at").cast("int")})
    return rows.groupBy("year", "month", "city").agg(
        _distinct("user_id", True, sketch_bits).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("header_rows"),
    )
