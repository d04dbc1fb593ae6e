"""Which items are bought together.

Pairs are counted by joining an order's items with themselves. The work for an
order grows with the square of its items, so large orders are cut: each part of
their items meets all of them in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one order that meet all its items in one task.
ITEMS_PER_PART = 500


def pair_counts(order_item: DataFrame, items_per_part: int = ITEMS_PER_PART) -> DataFrame:
    """(low_id, high_id, orders): in how many orders two different items stand together."""
    held = order_item.where("order_id IS NOT NULL AND item_id IS NOT NULL").select("order_id", "item_id").distinct()
    sizes = held.groupBy("order_id").agg((F.count("*") / items_per_part).cast("int").alias("last_part"))
    large = sizes.where("last_part > 0")
    # Few orders are large, so most items join nothing here and stay in part 0.
    rows = held.join(large, "order_id", "left").fillna(0, ["last_part"])
    one = rows.select(
        "order_id",
        F.pmod(F.xxhash64("item_id"), F.col("last_part") + 1).cast("int").alias("part"),
        F.col("item_id").alias("low_id"),
    )
    all_of_them = rows.select(
        "order_id", F.explode(F.sequence(F.lit(0), "last_part")).alias("part"), F.col("item_id").alias("high_id")
    )
    pairs = one.join(all_of_them, ["order_id", "part"]).where("low_id < high_id")
    return pairs.groupBy("low_id", "high_id").agg(F.count("*").alias("orders"))


def items_bought_together(order_item: DataFrame, top: int = 10) -> DataFrame:
    """Each item's ``top`` most frequent companions, by the number of orders that hold both.

    Ties go to the smaller companion id. Repeated lines of an order count once, and
    quantities don't matter. Items never ordered with another have no row.
    """
    pairs = pair_counts(order_item)
    both_ways = pairs.select(F.col("low_id").alias("item_id"), F.col("high_id").alias("other_item_id"), "orders").unionByName(
        pairs.select(F.col("high_id").alias("item_id"), F.col("low_id").alias("other_item_id"), "orders")
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("orders"), "other_item_id")
    best = both_ways.withColumn("companion_rank", F.row_number().over(order)).where(F.col("companion_rank") <= top)
    lines = order_item.where("order_id IS NOT NULL AND item_id IS NOT NULL")
    with_item = lines.groupBy("item_id").agg(F.count_distinct("order_id").alias("orders_with_item"))
    return best.join(with_item, "item_id").select(
        "item_id", "companion_rank", "other_item_id", F.col("orders").alias("orders_together"), "orders_with_item"
    )
