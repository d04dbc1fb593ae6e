"""How many deliveries a store has under way at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merged_times(rows: DataFrame) -> DataFrame:
    """(store_id, order_id, start, end): an order's header rows, with overlapping times joined into one."""
    order = Window.partitionBy("store_id", "order_id").orderBy("start", "end")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("new", F.when(earlier.isNull() | (F.col("start") > earlier), 1).otherwise(0))
    rows = rows.withColumn("stretch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("store_id", "order_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch")


def store_peak_deliveries(orders: DataFrame) -> DataFrame:
    """(store_id, day, peak_deliveries, peak_at) for each day on which a delivery starts.

    An order is under way from the start of its delivery up to, but not at, its end or
    cancellation. Deliveries are cut at midnight, so each store and day is worked out by
    itself, also for a store with a large share of all orders. An order without an id
    counts at no moment.
    """
    rows = orders.select("store_id", "order_id", F.col("delivery_started_at").alias("start"), F.coalesce("delivered_at", "canceled_at").alias("end"))
    rows = rows.where("store_id IS NOT NULL AND `end` > start")
    starting = rows.select("store_id", F.to_date("start").alias("day")).distinct()

    # The last moment lies before the end, so a delivery that ends at midnight doesn't reach the next day.
    last = F.to_date(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))
    times = _merged_times(rows.where("order_id IS NOT NULL"))
    days = times.select("*", F.explode(F.sequence(F.to_date("start"), last)).alias("day"))
    days = days.join(starting, ["store_id", "day"], "left_semi")
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    changes = F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("end") < next_midnight, F.col("end")).alias("at"), F.lit(-1).alias("change")),
    )
    moments = days.select("store_id", "day", F.inline(changes)).where("at IS NOT NULL")
    moments = moments.groupBy("store_id", "day", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("store_id", "day").orderBy("at")
    counted = moments.withColumn("under_way", F.sum("change").over(so_far))
    # The most deliveries, and of several such moments the first.
    best = F.min_by(F.struct("under_way", "at"), F.struct(-F.col("under_way"), "at"))
    peaks = counted.groupBy("store_id", "day").agg(best.alias("peak"))
    return peaks.select("store_id", "day", F.col("peak.under_way").alias("peak_deliveries"), F.col("peak.at").alias("peak_at"))
