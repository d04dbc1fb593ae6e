from __future__ import annotations

from decimal import Decimal as D

import pytest

from dropmart.operators import marts
from dropmart.operators.normalize import normalize
from dropmart.sources.tables import Tables
from edge_export import edge_export, rows_of


@pytest.fixture(scope="module")
def tables(spark):
    t = normalize(edge_export(spark))
    return Tables(orders=t["orders"], order_item=t["order_item"], store=t["store"], item=t["item"],
                  users=t["users"], drivers=t["drivers"])


def test_normalized_row_counts(tables):
    counts = {n: getattr(tables, n).count() for n in ("users", "drivers", "store", "item", "orders", "order_item")}
    assert counts == {"users": 6, "drivers": 3, "store": 5, "item": 2, "orders": 10, "order_item": 10}


STORE_DAILY = [
    (2025, 1, 1, "Moscow", 1, D("388.03"), D("352.03"), D("272.03"), 3, 2, 2, 1, 1, 2, D("117.34"), D("1.50"), D("176.02"), 2, 0),
    (2025, 1, 2, "Moscow", 1, D("1600.00"), D("800.00"), D("760.00"), 1, 2, 0, 0, 0, 1, D("400.00"), D("1.00"), D("800.00"), 2, 0),
    (2025, 1, 2, "", 2, None, None, None, 1, 0, 0, 0, 1, 0, None, None, None, 0, 0),
    (2025, 1, 3, "Kazan", 3, D("100.00"), D("100.00"), D("90.00"), 1, 2, 0, 0, 0, 1, D("50.00"), D("1.00"), D("100.00"), 1, 0),
    (None, None, None, None, 4, D("100.00"), None, None, 1, 0, 0, 0, 0, 1, None, D("1.00"), None, 0, 0),
]

ITEM_DAILY = [
    (2025, 1, 1, "Moscow", 1, 10, "Milk", "Dairy", D("300.00"), 3, 0, 2, 0),
    (2025, 1, 1, "Moscow", 1, 11, "Bread", "Bakery", D("120.03"), 4, 1, 2, 1),
    (2025, 1, 2, "Moscow", 1, 10, "Milk", "Dairy", D("800.00"), 8, 4, 1, 4),
    (2025, 1, 2, "", 2, 10, "Milk", "Dairy", D("100.00"), 1, 0, 1, 0),
    (2025, 1, 3, "Kazan", 3, 11, "Bread", "Bakery", D("100.00"), 2, 0, 1, 0),
    (None, None, None, None, 4, 10, "Milk", "Dairy", D("100.00"), 1, None, 1, 0),
]


def _sorted(rows):
    return sorted(rows, key=lambda t: [(v is not None, v) for v in t])


def test_mart_orders_edges(tables):
    out = marts.mart_orders(tables)
    assert out.schema.simpleString() == (
        "struct<year:int,month:int,day:int,city:string,store_id:bigint,turnover:decimal(14,2),"
        "revenue:decimal(14,2),profit:decimal(14,2),orders_created:bigint,orders_delivered:bigint,"
        "orders_canceled:bigint,orders_canceled_after_delivery:bigint,orders_canceled_service_error:bigint,"
        "unique_customers:bigint,avg_check:decimal(14,2),orders_per_customer:decimal(10,2),"
        "revenue_per_customer:decimal(14,2),active_couriers:bigint,courier_changes:int>"
    )
    assert rows_of(out) == _sorted(STORE_DAILY)


def test_mart_items_edges(tables):
    assert rows_of(marts.mart_items(tables)) == _sorted(ITEM_DAILY)


def test_mart_orders_keep_unmatched_edges(tables):
    expected = [r if r[4] != 2 else r[:3] + (None,) + r[4:] for r in STORE_DAILY] + [
        (2025, 1, 3, "Moscow", 1, None, None, None, 1, 0, 0, 0, 0, 1, None, D("1.00"), None, 0, 0),
        (2025, 1, 3, None, None, D("100.00"), D("100.00"), D("95.00"), 1, 0, 0, 0, 0, 1, D("100.00"), D("1.00"), D("100.00"), 0, 0),
    ]
    assert rows_of(marts.mart_orders(tables, keep_unmatched=True)) == _sorted(expected)


def test_mart_items_keep_unmatched_edges(tables):
    expected = [r if r[4] != 2 else r[:3] + (None,) + r[4:] for r in ITEM_DAILY] + [
        (2025, 1, 3, None, None, 10, "Milk", "Dairy", D("100.00"), 1, 0, 1, 0),
    ]
    assert rows_of(marts.mart_items(tables, keep_unmatched=True)) == _sorted(expected)


def test_keep_unmatched_without_broadcast_matches(spark, tables):
    spark.conf.set("spark.dropmart.broadcastMaxRows", "0")
    try:
        shuffled = rows_of(marts.mart_orders(tables, keep_unmatched=True))
        items = rows_of(marts.mart_items(tables, keep_unmatched=True))
    finally:
        spark.conf.unset("spark.dropmart.broadcastMaxRows")
    assert shuffled == rows_of(marts.mart_orders(tables, keep_unmatched=True))
    assert items == rows_of(marts.mart_items(tables, keep_unmatched=True))
