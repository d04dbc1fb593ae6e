"""Which address a store had when.

The loaded store table has a row per address but no dates. The export shows each
order's store with the address of that moment, so its rows tell since when an
address has been in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.calendar import day_parts
from dropmart.functions.text import city
from dropmart.operators.financials import order_financials
from dropmart.operators.joins import if_small, spread_join
from dropmart.operators.marts import DAY_STORE_KEYS, store_measures
from dropmart.sources.tables import Tables


def _changes(seen: DataFrame, *group: str) -> DataFrame:
    """The rows of each group, by time, whose address differs from the row before."""
    before = F.lag("address").over(Window.partitionBy(*group).orderBy("since"))
    return seen.withColumn("_before", before).where("_before IS NULL OR _before != address").drop("_before")


def address_periods(export: DataFrame, store: DataFrame) -> DataFrame:
    """(store_id, address, since, until): one row per period of a store, ``until`` excluded.

    The first period is open at its start and the last one at its end (NULL). Of
    addresses seen at the same time, the smallest counts. A store that the export
    never shows with an address has one period, with the smallest address in ``store``.
    """
    seen = export.where("store_id IS NOT NULL AND created_at IS NOT NULL AND store_address IS NOT NULL")
    seen = seen.groupBy("store_id", F.col("created_at").alias("since")).agg(F.min("store_address").alias("address"))
    # A large store's rows are first reduced day by day, so that no task sorts all of them.
    daily = _changes(seen.withColumn("day", F.to_date("since")), "store_id", "day").drop("day")
    by_time = Window.partitionBy("store_id").orderBy("since")
    periods = _changes(daily, "store_id").select(
        "store_id",
        "address",
        F.when(F.lag("since").over(by_time).isNotNull(), F.col("since")).alias("since"),
        F.lead("since").over(by_time).alias("until"),
    )
    known = store.groupBy("store_id").agg(F.min("store_address").alias("any_address"))
    return known.join(periods, "store_id", "left").select(
        "store_id", F.coalesce("address", "any_address").alias("address"), "since", "until"
    )


def with_address_in_force(headers: DataFrame, periods: DataFrame) -> DataFrame:
    """``headers`` with the ``address`` that their store had at ``created_at``; unknown stores drop out.

    Headers without a creation time get the last address.
    """
    h, p = headers.alias("h"), if_small(periods).alias("p")
    started = F.col("p.since").isNull() | (F.col("h.created_at") >= F.col("p.since"))
    ended = F.col("p.until").isNotNull() & (F.col("h.created_at") >= F.col("p.until"))
    during = F.when(F.col("h.created_at").isNull(), F.col("p.until").isNull()).otherwise(started & ~ended)
    return h.join(p, (F.col("h.store_id") == F.col("p.store_id")) & during).select("h.*", "p.address")


def mart_orders_address_in_force(tables: Tables, export: DataFrame) -> DataFrame:
    """Daily store mart that books each header once, under the address in force when it was created."""
    periods = address_periods(export, tables.store)
    rows = spread_join(tables.orders, order_financials(tables.orders, tables.order_item), "order_id")
    rows = with_address_in_force(rows, periods).withColumn("city", city("address"))
    return store_measures(rows.withColumns(day_parts("created_at")), DAY_STORE_KEYS)
