"""Per-entity profiles and conflict reports over the loaded tables.

These explain the marts: which orders fan out over several headers, which
stores and items have several dimension rows, how cancellations, couriers and
customers behave. Each is a single grouped aggregation, partially aggregated
before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.calendar import day_parts
from dropmart.functions.text import city, city_or_null
from dropmart.schemas import SERVICE_ERROR_REASONS


def store_city(store: DataFrame) -> DataFrame:
    """Each address row with its city in the live form ('' without a comma) and the older form (NULL)."""
    return store.select(
        "store_id",
        "store_address",
        city("store_address").alias("city"),
        city_or_null("store_address").alias("city_or_null"),
    )


def order_calendar(orders: DataFrame) -> DataFrame:
    """Each header row with the year, month and day the marts book it on."""
    return orders.select("order_id", "created_at").withColumns(day_parts("created_at"))


def fanout_orders(orders: DataFrame, order_item: DataFrame) -> DataFrame:
    """Orders with two or more header rows, with the size of their line x header fan-out."""
    heads = (
        orders.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("header_rows"),
            F.count_distinct(F.col("driver_id")).alias("couriers"),
        )
        .where(F.col("header_rows") >= 2)
    )
    lines = order_item.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_rows"))
    joined = heads.join(lines, "order_id", "left")
    line_rows = F.coalesce(F.col("line_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_id",
        "header_rows",
        "couriers",
        line_rows.alias("line_rows"),
        (F.col("header_rows") * line_rows).alias("joined_rows"),
    )


def store_address_conflicts(store: DataFrame) -> DataFrame:
    """Stores with several address rows and the number of distinct cities among them."""
    return (
        store.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("address_rows"),
            F.count_distinct(city("store_address")).alias("cities"),
        )
        .where(F.col("address_rows") >= 2)
    )


def item_title_conflicts(item: DataFrame) -> DataFrame:
    """Catalog items with several rows, with their distinct titles and categories."""
    return (
        item.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.count_distinct(F.col("item_title")).alias("titles"),
            F.count_distinct(F.col("item_category")).alias("categories"),
        )
        .where(F.col("item_rows") >= 2)
    )


def cancellation_reason_counts(orders: DataFrame) -> DataFrame:
    """Header rows per store and exact cancellation reason, flagging the service-error reasons."""
    reason = F.col("order_cancellation_reason")
    return (
        orders.where(reason.isNotNull())
        .groupBy("store_id", "order_cancellation_reason")
        .agg(
            F.count(F.lit(1)).alias("header_rows"),
            F.count_distinct(F.col("order_id")).alias("orders"),
            F.count("canceled_at").alias("canceled_rows"),
        )
        .withColumn("service_error", reason.isin(*SERVICE_ERROR_REASONS))
    )


def courier_daily_activity(orders: DataFrame) -> DataFrame:
    """Per courier and creation day: orders, delivered and canceled rows, stores served."""
    return (
        orders.where(F.col("driver_id").isNotNull())
        .withColumns(day_parts("created_at"))
        .groupBy("driver_id", "year", "month", "day")
        .agg(
            F.count_distinct(F.col("order_id")).alias("orders"),
            F.count("delivered_at").alias("delivered_rows"),
            F.count("canceled_at").alias("canceled_rows"),
            F.count_distinct(F.col("store_id")).alias("stores"),
        )
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, delivered orders, stores used, first and last order time."""
    delivered_order = F.when(F.col("delivered_at").isNotNull(), F.col("order_id"))
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct(F.col("order_id")).alias("orders"),
            F.count_distinct(delivered_order).alias("delivered_orders"),
            F.count_distinct(F.col("store_id")).alias("stores"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def courier_changes(orders: DataFrame) -> DataFrame:
    """Courier changes per store and creation day.

    An order whose headers name c > 1 distinct couriers changed courier c - 1
    times. Per (year, month, day, store_id): orders = distinct orders,
    orders_with_change = orders with two or more couriers, courier_changes =
    total changes. Orders are first reduced to one row per (day, store, order),
    so the second aggregation never sees more rows than orders.
    """
    per_order = (
        orders.withColumns(day_parts("created_at"))
        .groupBy("year", "month", "day", "store_id", "order_id")
        .agg(F.count_distinct(F.col("driver_id")).alias("couriers"))
    )
    changes = F.greatest(F.col("couriers") - 1, F.lit(0))
    return per_order.groupBy("year", "month", "day", "store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("couriers") >= 2).alias("orders_with_change"),
        F.sum(changes).cast("bigint").alias("courier_changes"),
    )


def delivery_duration_profile(orders: DataFrame) -> DataFrame:
    """Delivery time per store and creation day.

    Over header rows with both a creation and a delivery time, per (year,
    month, day, store_id): delivered_rows, distinct orders, early_rows
    (delivered before created, an inconsistent timeline, left out of the
    minutes) and the exact median and 90th percentile of whole minutes from
    creation to delivery, linearly interpolated, to one decimal place. The
    percentile state per group is a map of distinct minute values, so it stays
    small however many orders a store has.
    """
    timed = orders.where(F.col("created_at").isNotNull() & F.col("delivered_at").isNotNull())
    minutes = F.timestamp_diff("MINUTE", F.col("created_at"), F.col("delivered_at"))
    on_time = F.when(F.col("delivered_at") >= F.col("created_at"), minutes)
    return (
        timed.withColumns(day_parts("created_at"))
        .withColumn("minutes", on_time)
        .groupBy("year", "month", "day", "store_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_rows"),
            F.count_distinct(F.col("order_id")).alias("orders"),
            F.count_if(F.col("delivered_at") < F.col("created_at")).alias("early_rows"),
            F.round(F.percentile("minutes", F.lit(0.5)), 1).cast("decimal(10,1)").alias("median_minutes"),
            F.round(F.percentile("minutes", F.lit(0.9)), 1).cast("decimal(10,1)").alias("p90_minutes"),
        )
    )


def payment_type_mix(orders: DataFrame) -> DataFrame:
    """Header rows, orders, deliveries and cancellations per store, creation day and exact payment type.

    Payment types compare exactly, so spelling variants (case, trailing
    spaces) and NULL show as their own groups; NULL store ids and creation
    days form groups too.
    """
    return (
        orders.withColumns(day_parts("created_at"))
        .groupBy("year", "month", "day", "store_id", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("header_rows"),
            F.count_distinct(F.col("order_id")).alias("orders"),
            F.count("delivered_at").alias("delivered_rows"),
            F.count("canceled_at").alias("canceled_rows"),
        )
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order, how many of its customers ordered in each later month.

    Customers are first reduced to the set of their active months, whose size
    the calendar bounds, so a customer with very many orders stays small.
    """
    created = day_parts("created_at")
    month = created["year"] * 12 + created["month"] - 1
    customers = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min(month).alias("cohort"), F.collect_set(month).alias("active"))
    )
    months = (
        customers.select("cohort", F.explode("active").alias("active"))
        .groupBy("cohort", (F.col("active") - F.col("cohort")).alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer of a cohort is active in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return months.withColumn("cohort_customers", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_after",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def item_replacements(order_item: DataFrame) -> DataFrame:
    """Orders per pair of item and replacement, beside all orders of the item.

    Distinct orders are counted in two levels, so a popular item's lines are
    spread by order before they meet.
    """
    distinct_orders = F.count_distinct(F.col("order_id"))
    pairs = (
        order_item.where(F.col("item_replaced_id").isNotNull())
        .groupBy("item_id", "item_replaced_id")
        .agg(distinct_orders.alias("orders"))
    )
    totals = order_item.groupBy(F.col("item_id").alias("any_item_id")).agg(distinct_orders.alias("item_orders"))
    return pairs.join(totals, F.col("item_id").eqNullSafe(F.col("any_item_id"))).drop("any_item_id")
