"""Batch jobs: full replacement, safe reruns and the incremental day refresh."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dropmart.operators import marts
from dropmart.operators.normalize import normalize
from dropmart.plans import incremental, jobs
from dropmart.schemas import EXPORT_SCHEMA, MART_TABLES, NORMALIZED_TABLES
from dropmart.sources.tables import Tables, read_normalized
from edge_export import edge_export, export_rows, rows_of


def _stored(spark, target, names):
    return {n: Counter(map(tuple, spark.read.parquet(f"{target}/{n}").collect())) for n in names}


def _edge_tables(spark) -> Tables:
    t = normalize(edge_export(spark))
    return Tables(orders=t["orders"], order_item=t["order_item"], store=t["store"], item=t["item"])


def test_load_replaces_and_reruns_identically(spark, scratch):
    export = f"{scratch}/export"
    edge_export(spark).write.parquet(export)
    first = {r["table_name"]: r["row_count"] for r in jobs.load_normalized(spark, export, f"{scratch}/t").collect()}
    snapshot = _stored(spark, f"{scratch}/t", NORMALIZED_TABLES)
    second = {r["table_name"]: r["row_count"] for r in jobs.load_normalized(spark, export, f"{scratch}/t").collect()}
    assert first == second == {"users": 6, "drivers": 3, "store": 5, "item": 2, "orders": 10, "order_item": 10}
    assert _stored(spark, f"{scratch}/t", NORMALIZED_TABLES) == snapshot


def test_refresh_after_interrupted_run_equals_clean_run(spark, scratch):
    export = f"{scratch}/export"
    edge_export(spark).write.parquet(export)
    names = NORMALIZED_TABLES + MART_TABLES
    clean = f"{scratch}/clean"
    jobs.refresh_end_to_end(spark, export, clean)
    expected = _stored(spark, clean, names)

    target = f"{scratch}/target"
    jobs.refresh_end_to_end(spark, export, target)
    # Leave what an interrupted rerun would: a table holding other rows, task
    # files that were never committed and a stale partition of an older run.
    spark.read.parquet(f"{target}/order_item").select(
        F.col("order_id").alias("user_id"), F.lit("stale").alias("user_phone")
    ).write.mode("overwrite").parquet(f"{target}/users")
    spark.read.parquet(f"{target}/orders").write.parquet(f"{target}/order_item/_temporary/0/task_0")
    spark.read.parquet(f"{target}/mart_orders").withColumn("year", F.lit(1999)).write.mode("append").partitionBy(
        "year", "month"
    ).parquet(f"{target}/mart_orders")

    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_end_to_end(spark, export, target).collect()}
    assert _stored(spark, target, names) == expected
    assert counts == {n: sum(c.values()) for n, c in expected.items()}
    assert counts["mart_orders"] == 5 and counts["mart_items"] == 6


def test_partitioned_marts_replace_every_earlier_partition(spark, scratch):
    tables = _edge_tables(spark)
    target = f"{scratch}/marts"
    jobs.write_marts_partitioned(spark, tables, target)
    stale = spark.read.parquet(f"{target}/mart_items").withColumn("month", F.lit(12))
    stale.write.mode("append").partitionBy("year", "month").parquet(f"{target}/mart_items")
    listed = rows_of(jobs.write_marts_partitioned(spark, tables, target))
    assert listed == sorted(
        [("mart_orders", 2025, 1, 4), ("mart_orders", None, None, 1), ("mart_items", 2025, 1, 5), ("mart_items", None, None, 1)],
        key=lambda t: [(v is not None, v) for v in t],
    )
    assert not [d for d in os.listdir(f"{target}/mart_items") if d.endswith("month=12")]


def _batch(spark, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def test_incremental_refresh_equals_rebuild_and_keeps_other_days(spark, scratch):
    state = f"{scratch}/state"
    incremental.initialize_state(spark, _edge_tables(spark), state)
    day3 = f"{state}/mart_orders/year=2025/month=1/day=3"
    day3_files = sorted(os.listdir(day3))

    rows = export_rows()
    # Order 2 (day 1) is finished again with a new courier; order 4 moves to day 5,
    # leaving day 2 with only store 2's order; order 5 is re-sent unchanged.
    order2 = [r for r in rows if r[0] == 2]
    moved = [r[:3] + (9,) + r[4:] for r in order2]
    order4 = [r for r in rows if r[0] == 4]
    shifted = [r[:7] + (datetime(2025, 1, 5, 10, 0),) + r[8:] for r in order4]
    resent = [r for r in rows if r[0] == 5]
    batch = _batch(spark, moved + shifted + resent)

    refreshed = incremental.refresh_incremental(spark, state, batch)
    merged = incremental.read_state(spark, state)
    assert rows_of(refreshed) == rows_of(marts.mart_orders(merged))
    # Day 3 holds none of the changed orders, so its files were not rewritten.
    assert sorted(os.listdir(day3)) == day3_files
    days = {(r["year"], r["month"], r["day"]) for r in refreshed.collect()}
    assert (2025, 1, 5) in days and (2025, 1, 2) in days


def test_incremental_refresh_clears_a_day_left_empty(spark, scratch):
    state = f"{scratch}/state"
    incremental.initialize_state(spark, _edge_tables(spark), state)
    rows = export_rows()
    # Every order of day 3 that reaches the mart (order 6) moves to day 9.
    order6 = [r[:7] + (datetime(2025, 1, 9, 10, 0),) + r[8:] for r in rows if r[0] == 6]
    refreshed = incremental.refresh_incremental(spark, state, _batch(spark, order6))
    merged = incremental.read_state(spark, state)
    assert rows_of(refreshed) == rows_of(marts.mart_orders(merged))
    assert (2025, 1, 3) not in {(r["year"], r["month"], r["day"]) for r in refreshed.collect()}
    assert any(r["day"] == 9 and r["turnover"] == D("100.00") for r in refreshed.collect())


def test_marts_from_written_tables_equal_in_memory_marts(spark, scratch):
    export = f"{scratch}/export"
    edge_export(spark).write.parquet(export)
    jobs.load_normalized(spark, export, f"{scratch}/t")
    stored = read_normalized(spark, f"{scratch}/t")
    assert rows_of(marts.mart_items(stored)) == rows_of(marts.mart_items(_edge_tables(spark)))


def test_incremental_refresh_rerun_after_partial_state_write(spark, scratch):
    tables = _edge_tables(spark)
    rows = export_rows()
    order2 = [r[:3] + (9,) + r[4:] for r in rows if r[0] == 2]
    order4 = [r[:7] + (datetime(2025, 1, 5, 10, 0),) + r[8:] for r in rows if r[0] == 4]
    batch = _batch(spark, order2 + order4)
    clean = f"{scratch}/clean"
    incremental.initialize_state(spark, tables, clean)
    expected = rows_of(incremental.refresh_incremental(spark, clean, batch))

    # A run that refreshed the mart days and replaced the headers, then stopped
    # before replacing the lines and stores.
    state = f"{scratch}/state"
    incremental.initialize_state(spark, tables, state)
    spark.read.parquet(f"{clean}/mart_orders").write.mode("overwrite").partitionBy("year", "month", "day").parquet(
        f"{state}/mart_orders"
    )
    spark.read.parquet(f"{clean}/orders").write.mode("overwrite").partitionBy("home").parquet(f"{state}/orders")
    rerun = incremental.refresh_incremental(spark, state, batch)
    assert rows_of(rerun) == expected
    assert rows_of(rerun) == rows_of(marts.mart_orders(incremental.read_state(spark, state)))


def test_incremental_refresh_clears_the_null_day(spark, scratch):
    state = f"{scratch}/state"
    incremental.initialize_state(spark, _edge_tables(spark), state)
    before = incremental.read_state_mart(spark, state)
    assert before.where("year IS NULL").count() == 1
    # Order 9, the only order without a creation time, now has one.
    order9 = [r[:7] + (datetime(2025, 1, 10, 10, 0),) + r[8:] for r in export_rows() if r[0] == 9]
    refreshed = incremental.refresh_incremental(spark, state, _batch(spark, order9))
    assert refreshed.where("year IS NULL").count() == 0
    assert rows_of(refreshed) == rows_of(marts.mart_orders(incremental.read_state(spark, state)))


def _order2_batch(spark):
    return _batch(spark, [r[:3] + (9,) + r[4:] for r in export_rows() if r[0] == 2])


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory):
    """A state folder before a refresh, and a copy after it."""
    before, after = (str(tmp_path_factory.mktemp("states") / name) for name in ("before", "after"))
    incremental.initialize_state(spark, _edge_tables(spark), before)
    shutil.copytree(before, after)
    incremental.refresh_incremental(spark, after, _order2_batch(spark))
    return before, after


@pytest.mark.parametrize("stopped_at", ["orders", "order_item", "store", "mart_items"])
def test_incremental_refresh_recovers_from_a_stop_inside_a_table_write(spark, scratch, monkeypatch, states, stopped_at):
    batch, state, (before, clean) = _order2_batch(spark), f"{scratch}/state", states
    shutil.copytree(before, state)
    write, replace = incremental.write_table, incremental.replace_partitions

    def stopping(df, path, *partitions):
        if path == f"{state}/{stopped_at}":
            write(df.limit(0), path)  # what a stop between the delete and the commit leaves
            raise KeyboardInterrupt
        write(df, path, *partitions)

    def stopping_partitions(rows, path, keys, touched):
        if path == f"{state}/{stopped_at}":
            empty = rows.drop(*keys).limit(0)
            for day in touched.collect():
                write(empty, path + "".join(f"/{key}={day[key]}" for key in keys))
            raise KeyboardInterrupt
        replace(rows, path, keys, touched)

    monkeypatch.setattr(incremental, "write_table", stopping)
    monkeypatch.setattr(incremental, "replace_partitions", stopping_partitions)
    with pytest.raises(KeyboardInterrupt):
        incremental.refresh_incremental(spark, state, batch)
    monkeypatch.undo()
    incremental.refresh_incremental(spark, state, batch)
    for name in incremental.STATE_TABLES + MART_TABLES:
        assert rows_of(spark.read.parquet(f"{state}/{name}")) == rows_of(spark.read.parquet(f"{clean}/{name}"))


def _files(state, table):
    return {os.path.join(path, file) for path, _, files in os.walk(f"{state}/{table}") for file in files if file.endswith(".parquet")}


def test_both_marts_follow_a_batch_and_other_files_stay(spark, scratch):
    state = f"{scratch}/state"
    incremental.initialize_state(spark, _edge_tables(spark), state)
    before = {name: _files(state, name) for name in ("orders", "order_item", *MART_TABLES)}
    # Order 6 of day 3 has more units now, and item 10 (sold on days 1, 2 and unknown) a new title.
    more = [r[:20] + (5,) + r[21:] for r in export_rows() if r[0] == 6]
    titled = [(None,) * 17 + (10, "Whole milk", "Dairy") + (None,) * 5]
    batch = _batch(spark, more + titled)
    incremental.refresh_incremental(spark, state, batch)
    merged = incremental.read_state(spark, state)
    for mart in MART_TABLES:
        assert rows_of(incremental.read_state_mart(spark, state, mart)) == rows_of(getattr(marts, mart)(merged))
    after = {name: _files(state, name) for name in before}
    for name in ("orders", "order_item"):
        assert {path for path in before[name] - after[name] if "home=2025-01-03" not in path} == set()
    assert all("day=3" in path for path in before["mart_orders"] - after["mart_orders"])
    # The same batch again finds nothing to rewrite.
    incremental.refresh_incremental(spark, state, batch)
    assert {name: _files(state, name) for name in before} == after


def test_incremental_refresh_takes_lines_that_came_before_their_header(spark, scratch):
    tables, state = _edge_tables(spark), f"{scratch}/state"
    loose = Tables(tables.orders.where("order_id != 6"), tables.order_item, tables.store, tables.item)
    incremental.initialize_state(spark, loose, state)
    incremental.refresh_incremental(spark, state, _batch(spark, [r for r in export_rows() if r[0] == 6]))
    for mart in MART_TABLES:
        assert rows_of(incremental.read_state_mart(spark, state, mart)) == rows_of(getattr(marts, mart)(tables))
