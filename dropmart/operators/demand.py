"""Forecasts of how many orders each store gets per day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.sources.storage import materialize, new_run_folder

# How many days are forecast, and for how many past days the forecast is shown beside the orders.
HORIZON = 14
LEVEL_DAYS = 28
PATTERN_WEEKS = 8
# Keeps the weekdays' factors near 1 while there are few orders to tell them from.
PRIOR_ORDERS = 20


def daily_demand(orders: DataFrame) -> DataFrame:
    """(store_id, day, orders): each store's different orders by creation day. Headers without a store or time don't count."""
    known = orders.where("store_id IS NOT NULL AND created_at IS NOT NULL")
    return known.groupBy("store_id", F.to_date("created_at").alias("day")).agg(F.count_distinct("order_id").alias("orders"))


def store_demand_forecast(orders: DataFrame) -> DataFrame:
    """(store_id, day, orders, forecast) per store, for the last ``HORIZON`` days with orders and as many after them.

    A forecast is the store's mean demand of ``LEVEL_DAYS`` days times the weekday's factor, which all stores
    share and which comes from up to ``PATTERN_WEEKS`` whole weeks. Days to come, whose ``orders`` are NULL, are forecast from all
    orders. The past days are forecast only from what was known before the first of them, so comparing
    them with ``orders`` shows how good such forecasts are. A store that opened since then has the forecast 0
    there. Without any orders there are no rows.
    """
    spark = orders.sparkSession
    demand = materialize(daily_demand(orders), new_run_folder(spark, "daily-demand"))
    first, last = demand.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return demand.withColumn("forecast", F.lit(0.0))
    begin, today = last - timedelta(HORIZON - 1), last + timedelta(1)

    age = F.datediff("made_on", "day")
    known = demand.withColumn("made_on", F.explode(F.array(F.lit(begin), F.lit(today)))).where(age > 0)
    levels = known.where(age <= LEVEL_DAYS).groupBy("store_id", "made_on").agg((F.sum("orders") / LEVEL_DAYS).alias("level"))

    whole_weeks = F.least(F.lit(PATTERN_WEEKS), F.floor(F.datediff("made_on", F.lit(first)) / 7))
    on_weekday = [F.sum(F.when(F.dayofweek("day") == number, F.col("orders")).otherwise(0)) for number in range(1, 8)]
    pattern = known.where(age <= 7 * whole_weeks).groupBy("made_on").agg(F.array(*on_weekday).alias("by_weekday"), F.sum("orders").alias("total"))
    factor = (F.get("by_weekday", F.dayofweek("day") - 1) + PRIOR_ORDERS) / (F.col("total") / 7 + PRIOR_ORDERS)

    days = F.sequence(F.lit(begin), F.lit(last + timedelta(HORIZON)))
    rows = demand.select("store_id").distinct().select("store_id", F.explode(days).alias("day"))
    rows = rows.withColumn("made_on", F.when(F.col("day") < today, F.lit(begin)).otherwise(F.lit(today)))
    # The pattern has one row for each of the two days on which forecasts are made.
    rows = rows.join(levels, ["store_id", "made_on"], "left").join(F.broadcast(pattern), "made_on", "left")
    rows = rows.join(demand, ["store_id", "day"], "left")
    return rows.select(
        "store_id",
        "day",
        F.when(F.col("day") < today, F.coalesce("orders", F.lit(0))).alias("orders"),
        (F.coalesce("level", F.lit(0.0)) * F.coalesce(factor, F.lit(1.0))).alias("forecast"),
    )
