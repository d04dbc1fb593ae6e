"""Properties of the marts and reports: error bounds, invariance, empty input and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dropmart import entrypoints
from dropmart.operators import checks, marts
from dropmart.operators.normalize import normalize
from dropmart.schemas import EXPORT_SCHEMA, MART_ITEMS_SCHEMA, MART_ORDERS_SCHEMA
from dropmart.sources.tables import Tables, read_loaded
from edge_export import edge_export, rows_of


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _within(estimate: int, exact: int) -> bool:
    if exact == 0:
        return estimate == 0
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_mart_within_bounds(spark, folder):
    keys = list(marts.DAY_STORE_KEYS)
    exact = {tuple(r[k] for k in keys): r for r in entrypoints.mart_orders(spark, folder).collect()}
    approx = {tuple(r[k] for k in keys): r for r in entrypoints.approx_mart_orders(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        for c in ("orders_created", "unique_customers", "active_couriers"):
            assert _within(a[c], e[c]), (key, c, a[c], e[c])
        for c in ("turnover", "revenue", "profit", "orders_delivered", "avg_check", "courier_changes"):
            assert a[c] == e[c]


def test_approx_customers_by_city_within_bounds(spark, folder):
    t = read_loaded(spark, folder)
    paired = t.orders.join(marts.store_cities(t.store), "store_id").select(
        F.year("created_at").alias("year"), F.month("created_at").alias("month"), "city", "user_id"
    )
    exact = {
        (r["year"], r["month"], r["city"]): (r["c"], r["n"])
        for r in paired.groupBy("year", "month", "city")
        .agg(F.count_distinct("user_id").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = {
        (r["year"], r["month"], r["city"]): (r["customers"], r["header_rows"])
        for r in entrypoints.approx_unique_customers_by_city(spark, folder).collect()
    }
    assert got.keys() == exact.keys()
    for k, (c, n) in exact.items():
        assert _within(got[k][0], c) and got[k][1] == n, (k, got[k], (c, n))


def test_results_do_not_depend_on_partitioning_or_zone(spark, folder):
    t = read_loaded(spark, folder)
    base = rows_of(marts.mart_orders(t))
    spread = Tables(
        orders=t.orders.repartition(13), order_item=t.order_item.repartition(3), store=t.store, item=t.item
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows_of(marts.mart_orders(spread)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keep_unmatched_equals_live_when_everything_matches(spark):
    t = normalize(edge_export(spark))
    matched = Tables(
        orders=t["orders"].where("order_id IN (1, 2, 4, 6) AND store_id IS NOT NULL"),
        order_item=t["order_item"].where("order_id IN (1, 2, 4, 6)"),
        store=t["store"].where("store_id IN (1, 3)"),
        item=t["item"],
    )
    assert rows_of(marts.mart_orders(matched, keep_unmatched=True)) == rows_of(marts.mart_orders(matched))
    assert rows_of(marts.mart_items(matched, keep_unmatched=True)) == rows_of(marts.mart_items(matched))


def test_empty_input_gives_empty_typed_marts(spark):
    t = normalize(spark.createDataFrame([], EXPORT_SCHEMA))
    tables = Tables(orders=t["orders"], order_item=t["order_item"], store=t["store"], item=t["item"])
    orders, items = marts.mart_orders(tables), marts.mart_items(tables)
    assert orders.count() == 0 and items.count() == 0
    assert orders.schema.simpleString() == MART_ORDERS_SCHEMA.simpleString()
    assert items.schema.simpleString() == MART_ITEMS_SCHEMA.simpleString()
    assert checks.export_null_profile(spark.createDataFrame([], EXPORT_SCHEMA)).count() == 25


def test_key_violations_on_edge_export(spark):
    t = normalize(edge_export(spark))
    tables = Tables(orders=t["orders"], order_item=t["order_item"], store=t["store"], item=t["item"],
                    users=t["users"], drivers=t["drivers"])
    assert rows_of(checks.key_violations(tables)) == sorted(
        [("order_header", 4, None, 2), ("order_line", 4, 10, 2), ("store_address", 3, None, 2)]
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["mart_orders", "mart_items", "mart_orders_keep_unmatched", "mart_items_keep_unmatched", "key_violations",
     "export_null_profile", "unmatched_keys_report", "late_rows_report"],
)
def test_plans_stay_in_the_jvm(spark, folder, name):
    plan = _plan(getattr(entrypoints, name)(spark, folder))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_scans_are_pruned_and_filtered(spark, folder):
    plan = _plan(entrypoints.normalize_users(spark, folder))
    assert "ReadSchema: struct<user_id:bigint,user_phone:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    lines_scan = [p for p in _plan(entrypoints.mart_items(spark, folder)).split("\n") if "order_line" in p]
    assert lines_scan and all("item_replaced_id" not in p for p in lines_scan)


def test_small_dimensions_are_broadcast_behind_a_bound(spark, folder):
    broadcast = entrypoints.mart_orders(spark, folder)
    assert "BroadcastHashJoin" in _plan(broadcast)
    expected = rows_of(broadcast)
    spark.conf.set("spark.dropmart.broadcastMaxRows", "5")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = entrypoints.mart_orders(spark, folder)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert rows_of(shuffled) == expected
    finally:
        spark.conf.unset("spark.dropmart.broadcastMaxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_duplicate_report_is_the_same_without_broadcasts(spark, folder):
    export = entrypoints._export(spark, folder)
    expected = rows_of(checks.export_duplicate_report(export))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows_of(checks.export_duplicate_report(export)) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert expected
