"""Customers and couriers active in any period, from one stored summary per store and day.

People who order on several days count once in a period, so daily counts can't be
added up. Each day is therefore summarized in sketches, which can be merged: a
period's estimate is that of its merged sketches, and the orders are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a sketch as a power of two. The error stays well below 5%.
SKETCH_BITS = 12
SUMMARY_SCHEMA = "store_id bigint, day date, customers binary, couriers binary"


def daily_summaries(orders: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(store_id, day, customers, couriers): sketches of the users and couriers of each store's headers of a day."""
    rows = orders.where("store_id IS NOT NULL AND created_at IS NOT NULL")
    return rows.groupBy("store_id", F.to_date("created_at").alias("day")).agg(
        F.hll_sketch_agg("user_id", sketch_bits).alias("customers"),
        F.hll_sketch_agg("driver_id", sketch_bits).alias("couriers"),
    )


def active_in_period(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """(store_id, customers, couriers): estimates for the days from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = (F.hll_sketch_estimate(F.hll_union_agg(who)).alias(who) for who in ("customers", "couriers"))
    return days.groupBy("store_id").agg(*merged)


def trailing_active(summaries: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per store and day with orders, estimates for the ``spans`` of days that end with it.

    Every summary is handed on to the days whose longest span contains it, so the work
    is that of the summaries times the span, whatever the number of orders.
    """
    ends = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    handed_on = summaries.select("store_id", F.col("day").alias("of"), "customers", "couriers", ends)
    handed_on = handed_on.withColumn("day", F.date_add("of", F.col("age")))
    asked = summaries.select("store_id", "day")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < span, F.col(who)))).alias(f"{who}_{span}")
        for who in ("customers", "couriers")
        for span in spans
    ]
    return handed_on.join(asked, ["store_id", "day"], "left_semi").groupBy("store_id", "day").agg(*estimates)
