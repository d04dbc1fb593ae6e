"""Per-order turnover and revenue.

Each line pairs with every header row of its order, so an order with k header
rows counts its lines k times. Because the arithmetic is exact, the sum over
(line, header) pairs factors into

    sum over lines of price x qty x keep(item_discount)
  x sum over headers of keep(order_discount)

where terms with a NULL factor drop out on either side. Both sums are
aggregated *before* the join, so the join is one row per order on each side
rather than the full line x header fan-out, and each order is rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.money import fitted, keep_factor, line_value, round2

# Widths that keep the factored product exact: decimal(27,6) x decimal(10,4)
# is decimal(38,10). Larger per-order sums fail the job.
_LINE_SUM_TYPE = "decimal(27,6)"
_FACTOR_SUM_TYPE = "decimal(10,4)"


def line_sums(order_item: DataFrame) -> DataFrame:
    """Per order: exact value of ordered and of kept (not canceled) units after item discounts."""
    kept_units = F.col("item_quantity") - F.col("item_canceled_quantity")
    return order_item.groupBy("order_id").agg(
        F.sum(line_value("item_price", "item_quantity", "item_discount")).alias("ordered_value"),
        F.sum(line_value("item_price", kept_units, "item_discount")).alias("kept_value"),
    )


def header_factors(orders: DataFrame) -> DataFrame:
    """Per order: sum over its header rows of the order-discount multiplier."""
    return orders.groupBy("order_id").agg(F.sum(keep_factor("order_discount")).alias("order_factor"))


def order_financials(orders: DataFrame, order_item: DataFrame) -> DataFrame:
    """One row per order with at least one (line, header) pair.

    ``order_turnover`` and ``order_revenue`` are decimal(38,2), rounded once
    per order, halves away from zero; NULL when every term has a NULL factor.
    """
    joined = line_sums(order_item).join(header_factors(orders), "order_id")
    factor = fitted("order_factor", _FACTOR_SUM_TYPE)
    return joined.select(
        "order_id",
        round2(fitted("ordered_value", _LINE_SUM_TYPE) * factor)
        .cast("decimal(38,2)")
        .alias("order_turnover"),
        round2(fitted("kept_value", _LINE_SUM_TYPE) * factor)
        .cast("decimal(38,2)")
        .alias("order_revenue"),
    )
