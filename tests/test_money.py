"""Exact money arithmetic: product precision, single rounding and ties."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dropmart.functions import city, city_or_null, ratio2, round2
from dropmart.functions.money import fitted
from dropmart.operators import marts
from dropmart.operators.financials import order_financials
from dropmart.schemas import ORDER_ITEM_SCHEMA, ORDERS_SCHEMA, STORE_SCHEMA
from dropmart.sources.tables import Tables


def _header(order_id, discount=D("0"), user_id=1, created=datetime(2025, 1, 5, 9, 0), cost=D("0")):
    return (order_id, user_id, 1, None, created, None, None, None, None, None, None, discount, None, cost)


def test_product_keeps_all_places(spark):
    orders = spark.createDataFrame([_header(1, D("7.77"))], ORDERS_SCHEMA)
    lines = spark.createDataFrame([(1, 10, 1, D("1203.08"), D("12.35"), 0, None)], ORDER_ITEM_SCHEMA)
    row = order_financials(orders, lines).first()
    assert row["order_turnover"] == D("972.56")
    assert row["order_revenue"] == D("972.56")


def test_financials_equal_pairwise_sum_with_fanout_and_nulls(spark):
    # Two headers (one with a NULL discount) and three lines, one with a NULL price.
    orders = spark.createDataFrame([_header(1, D("10")), _header(1, None), _header(1, D("33.33"))], ORDERS_SCHEMA)
    lines = spark.createDataFrame(
        [
            (1, 10, 3, D("19.99"), D("5"), 1, None),
            (1, 11, 2, None, D("0"), 0, None),
            (1, 12, 7, D("0.07"), D("12.5"), 7, None),
        ],
        ORDER_ITEM_SCHEMA,
    )
    got = order_financials(orders, lines).first()
    expected_t = D(0)
    expected_r = D(0)
    for disc in (D("10"), D("33.33")):
        for qty, price, idisc, canceled in ((3, D("19.99"), D("5"), 1), (7, D("0.07"), D("12.5"), 7)):
            keep = (1 - idisc / 100) * (1 - disc / 100)
            expected_t += price * qty * keep
            expected_r += price * (qty - canceled) * keep
    assert got["order_turnover"] == expected_t.quantize(D("0.01"), rounding="ROUND_HALF_UP")
    assert got["order_revenue"] == expected_r.quantize(D("0.01"), rounding="ROUND_HALF_UP")


def test_all_null_terms_give_null(spark):
    orders = spark.createDataFrame([_header(1, None)], ORDERS_SCHEMA)
    lines = spark.createDataFrame([(1, 10, 1, D("5"), D("0"), 0, None)], ORDER_ITEM_SCHEMA)
    row = order_financials(orders, lines).first()
    assert row["order_turnover"] is None and row["order_revenue"] is None


def test_average_rounds_once(spark):
    # 20,001 orders: one with revenue 100.00, the rest 0.00. The mean is 0.0049998 -> 0.00.
    n = 20_001
    orders = spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        F.col("id").alias("user_id"),
        F.lit(1).cast("bigint").alias("store_id"),
    )
    orders = orders.select(
        *[
            (F.col(f.name) if f.name in orders.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in ORDERS_SCHEMA.fields
        ]
    ).withColumns(
        {
            "created_at": F.lit(datetime(2025, 1, 5)).cast("timestamp_ntz"),
            "order_discount": F.lit(D("0")).cast("decimal(5,2)"),
        }
    )
    lines = spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        F.lit(10).cast("bigint").alias("item_id"),
        F.lit(1).cast("bigint").alias("item_quantity"),
        F.when(F.col("id") == 1, F.lit(D("100.00"))).otherwise(F.lit(D("0.00"))).cast("decimal(10,2)").alias("item_price"),
        F.lit(D("0")).cast("decimal(5,2)").alias("item_discount"),
        F.lit(0).cast("bigint").alias("item_canceled_quantity"),
        F.lit(None).cast("bigint").alias("item_replaced_id"),
    )
    store = spark.createDataFrame([(1, "Shop, Town, Street")], STORE_SCHEMA)
    row = marts.mart_orders(Tables(orders=orders, order_item=lines, store=store, item=store)).first()
    assert row["avg_check"] == D("0.00")
    assert row["revenue_per_customer"] == D("0.00")
    assert row["orders_per_customer"] == D("1.00")


def test_ties_round_away_from_zero(spark):
    row = spark.range(1).select(
        round2(F.lit(D("0.025"))).alias("a"),
        round2(F.lit(D("-0.025"))).alias("b"),
        ratio2(F.lit(D("0.05")), F.lit(2)).alias("c"),
        ratio2(F.lit(D("1.00")), F.lit(0)).alias("d"),
    ).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == (D("0.03"), D("-0.03"), D("0.03"), None)


def test_city_forms(spark):
    rows = spark.createDataFrame(
        [("Shop A,  Moscow , Main 1",), ("Kiosk",), ("Stall 6,",), (None,), ("Hub 3,\tLakeside, Quarry",), ("a,b",)],
        "address string",
    ).select(city("address").alias("c"), city_or_null("address").alias("n")).collect()
    assert [(r["c"], r["n"]) for r in rows] == [
        ("Moscow", "Moscow"),
        ("", None),
        ("", ""),
        (None, None),
        ("\tLakeside", "\tLakeside"),
        ("b", "b"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_wide_quantities_are_exact_and_overflow_fails(spark, ansi):
    orders = spark.createDataFrame([_header(1, D("0"))], ORDERS_SCHEMA)
    line = lambda quantity: spark.createDataFrame([(1, 10, quantity, D("4.00"), D("0"), 0, None)], ORDER_ITEM_SCHEMA)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert order_financials(orders, line(10_000_000_000)).first()["order_turnover"] == D("40000000000.00")
        with pytest.raises(Exception, match="does not fit"):
            spark.sql("SELECT 1000000000000.00BD AS x").select(fitted("x", "decimal(14,2)")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
