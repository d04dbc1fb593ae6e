"""Keyed load, companions, address periods, restatements and publishing, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal as D
from itertools import permutations

import pytest

from dropmart.operators import addresses, baskets, marts
from dropmart.operators.merge import merge_tables
from dropmart.operators.normalize import normalize
from dropmart.plans import keyed_load, publish, restatement
from dropmart.schemas import EXPORT_SCHEMA
from dropmart.sources.export import MissingColumnsError, read_export
from dropmart.sources.tables import Tables
from edge_export import edge_export, rows_of


def tables_of(export):
    found = normalize(export)
    return Tables(**{name: found[name] for name in ("orders", "order_item", "store", "item")})


def export_of(spark, rows):
    """An export of dicts; columns that a row doesn't name are NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in EXPORT_SCHEMA.fieldNames()) for row in rows], EXPORT_SCHEMA)


def test_keyed_load_adds_up_on_the_edge_export(spark, scratch):
    got = {row.table_name: tuple(row)[1:] for row in keyed_load.load_keyed_tables(spark, edge_export(spark), scratch).collect()}
    # Store 3 has two addresses; order 4 has two header rows, whose lines are equal.
    assert got == {
        "users": (6, 0, 0),
        "drivers": (3, 0, 0),
        "store": (3, 0, 2),
        "item": (2, 0, 0),
        "orders": (8, 0, 2),
        "order_item": (9, 0, 0),
    }
    aside = spark.read.parquet(f"{scratch}/quarantine/store")
    assert {row.store_id for row in aside.collect()} == {3}
    assert {row.reason for row in aside.collect()} == {keyed_load.CONFLICTING}
    assert {row.store_id for row in spark.read.parquet(f"{scratch}/store").collect()} == {1, 2, 4}


def test_too_long_rows_conflict_with_nothing(spark, scratch):
    rows = [
        {"user_id": 1, "user_phone": "5" * 50},
        {"user_id": 1, "user_phone": "5" * 51},
        {"user_id": 2, "user_phone": None},
        {"user_id": 2, "user_phone": "7"},
        {"user_id": 3, "user_phone": None},
        {"user_id": 3, "user_phone": None},
        {"item_id": 7, "item_title": "é" * 255, "item_category": "x" * 101},
    ]
    for _ in range(2):  # a rerun replaces everything
        result = keyed_load.load_keyed_tables(spark, export_of(spark, rows), scratch)
        got = {row.table_name: tuple(row)[1:] for row in result.collect()}
        assert got["users"] == (2, 1, 2)
        assert got["item"] == (0, 1, 0)
        assert got["orders"] == (0, 0, 0)


@pytest.mark.parametrize("items_per_part", [1, 3, 1000])
def test_companions_equal_counting_all_pairs(spark, items_per_part):
    orders = {order: [(order * k) % 17 for k in range(1, 2 + order % 9)] for order in range(40)}
    orders[99] = list(range(60))
    lines = [(order, item) for order, items in orders.items() for item in items] + [(1, None), (None, 5)]
    df = spark.createDataFrame(lines, "order_id long, item_id long")
    together = Counter(pair for items in orders.values() for pair in permutations(set(items), 2))
    got = {(r.low_id, r.high_id): r.orders for r in baskets.pair_counts(df, items_per_part).collect()}
    assert got == {pair: n for pair, n in together.items() if pair[0] < pair[1]}

    companions = defaultdict(list)
    for (item, other), n in together.items():
        companions[item].append((-n, other))
    holding = Counter(item for items in orders.values() for item in set(items))
    want = {
        (item, rank, other, -n, holding[item])
        for item, found in companions.items()
        for rank, (n, other) in enumerate(sorted(found)[:10], 1)
    }
    assert set(map(tuple, baskets.items_bought_together(df).collect())) == want


OLD, NEW = "Shop, Kazan, Old 1", "Shop, Moscow, New 2"


def order(number, day, address, hour=10, **more):
    row = {
        "order_id": number, "user_id": number, "store_id": 5, "store_address": address,
        "created_at": day and datetime(2025, 1, day, hour), "order_discount": D(0), "item_id": 1,
        "item_title": "Milk", "item_quantity": 1, "item_price": D(100), "item_discount": D(0), "item_canceled_quantity": 0,
    }
    return row | more


def test_moved_store_is_counted_once_per_order(spark):
    rows = [order(1, 1, OLD), order(2, 2, OLD), order(3, 2, NEW, hour=12), order(4, 3, NEW), order(5, None, NEW), order(6, 2, None, hour=11)]
    rows.append(order(7, 4, None, store_id=6))
    export = export_of(spark, rows)
    tables = tables_of(export)
    periods = {tuple(row) for row in addresses.address_periods(export, tables.store).collect()}
    moved = datetime(2025, 1, 2, 12)
    assert periods == {(5, OLD, None, moved), (5, NEW, moved, None), (6, None, None, None)}

    booked = {(r.day, r.city, r.store_id): r.orders_created for r in addresses.mart_orders_address_in_force(tables, export).collect()}
    assert booked == {
        (1, "Kazan", 5): 1, (2, "Kazan", 5): 2, (2, "Moscow", 5): 1, (3, "Moscow", 5): 1, (None, "Moscow", 5): 1, (4, None, 6): 1,
    }
    # The plain mart books every order under each address that the store ever had.
    plain = marts.mart_orders(tables).where("store_id = 5").groupBy().sum("orders_created").first()[0]
    assert plain == 18 and sum(booked.values()) == 7


def test_restatement_names_added_removed_and_changed_rows(spark):
    loaded = tables_of(export_of(spark, [order(1, 1, OLD), order(2, 2, OLD), order(3, 3, OLD)]))
    # Order 1 moves to day 4, order 2 gets dearer and order 3 arrives again as it was.
    batch = export_of(spark, [order(1, 4, OLD), order(2, 2, OLD, item_price=D(150)), order(3, 3, OLD)])
    report = restatement.mart_restatement_report(loaded, merge_tables(loaded, batch), batch)
    got = {(r.day, r.change, r.turnover_before, r.turnover_after, r.orders_created_before, r.orders_created_after) for r in report.collect()}
    assert got == {
        (1, "removed", D("100.00"), None, 1, None),
        (4, "added", None, D("100.00"), None, 1),
        (2, "changed", D("100.00"), D("150.00"), 1, 1),
    }
    empty = batch.limit(0)
    assert restatement.mart_restatement_report(loaded, merge_tables(loaded, empty), empty).count() == 0


def test_readers_see_both_old_marts_until_both_new_ones_are_published(spark, scratch):
    first, second = (tables_of(export_of(spark, [order(n, 1, OLD) for n in range(orders)])) for orders in (2, 5))

    def seen():
        marts_now = publish.read_published_marts(spark, scratch)
        return marts_now["mart_orders"].first().orders_created, marts_now["mart_items"].first().orders_with_item

    with pytest.raises(ValueError):
        publish.read_published_marts(spark, scratch)
    publish.refresh_published_marts(spark, first, scratch)
    opened = publish.read_published_marts(spark, scratch)
    assert seen() == (2, 2)
    stopped = publish.write_next_version(spark, second, scratch)
    assert seen() == (2, 2)
    assert publish.refresh_published_marts(spark, second, scratch) == stopped
    assert seen() == (5, 5)
    # A reader that opened the old marts can go on reading them.
    assert rows_of(opened["mart_orders"])[0][8] == 2


def test_a_column_missing_from_one_file_is_an_error(spark, scratch):
    export = edge_export(spark)
    export.coalesce(1).write.parquet(f"{scratch}/export")
    assert read_export(spark, f"{scratch}/export").count() == 12
    export.drop("item_price").coalesce(1).write.mode("append").parquet(f"{scratch}/export")
    with pytest.raises(MissingColumnsError, match="item_price"):
        read_export(spark, f"{scratch}/export")


def test_files_with_different_types_are_conformed_one_by_one(spark, scratch):
    export = edge_export(spark)
    export.coalesce(1).write.parquet(f"{scratch}/a b")
    export.withColumn("order_id", export.order_id.cast("double")).coalesce(1).write.mode("append").parquet(f"{scratch}/a b")
    both = read_export(spark, f"{scratch}/a b")
    assert both.schema["order_id"].dataType == EXPORT_SCHEMA["order_id"].dataType
    assert rows_of(both) == rows_of(export.unionByName(export))
