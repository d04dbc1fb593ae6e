"""One hot order with many couriers and lines: results equal the SQL that joins every pair.

The rows are made up for the test: one order is exported under 50 couriers
with 40 items each (2,000 export rows, so 2,000 order lines and 50 header
rows, or 100,000 line x header pairs), next to a few ordinary orders.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F
from dropmart.operators.joins import HOT_ROWS_KEY, spread_join
from dropmart.operators.normalize import normalize


def _row(order, driver, item, qty, price, canceled, store=1):
    created = datetime(2025, 2, 3, 8, 15)
    return (
        order, 500 + order, None, driver, None, store, "Hub, Northgate, Dock 4", created, None, None, None,
        created.replace(hour=9) if driver % 3 else None, None, "card", D("5.50"), None, D("99.50"),
        item, f"Item {item}", "Grocery", qty, price, D("12.35"), canceled, None,
    )


def _rows():
    hot = [
        _row(1, driver, item, 1 + item % 4, D("19.99") + item, 1 if item % 7 == 0 else 0)
        for driver in range(1, 51)
        for item in range(1, 41)
    ]
    others = [_row(order, 1, order, 2, D("3.10"), 0, store=2) for order in range(2, 6)]
    return hot + others


def _norm(row):
    return tuple((v.normalize() if v != 0 else D(0)) if isinstance(v, D) else v for v in row)


@pytest.fixture(params=["1000000", "7"])
def most_rows(spark, request):
    """The usual bound on the rows of one key in a task, and one that the hot order exceeds."""
    spark.conf.set(HOT_ROWS_KEY, request.param)
    yield
    spark.conf.unset(HOT_ROWS_KEY)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_key_is_spread_over_tasks(spark, how):
    headers = spark.range(400_000).select(F.when(F.col("id") % 10 > 0, F.lit(5)).alias("order_id"), "id")
    headers = headers.unionByName(spark.range(20).select((F.col("id") + 10).alias("order_id"), "id"))
    # Totals per order are already partitioned by order_id.
    totals = headers.where("order_id != 12").groupBy("order_id").agg(F.count("*").alias("n"))
    settings = {HOT_ROWS_KEY: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = spread_join(headers, totals, "order_id", how)
        assert joined.columns == ["order_id", "id", "n"]
        tasks = joined.groupBy("order_id", F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.max("n").alias("n"))
        rows = tasks.collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    hot = [row for row in rows if row.order_id == 5]
    assert sum(row.rows for row in hot) == 360_000 and {row.n for row in hot} == {360_000}
    assert len(hot) > 2 and max(row.rows for row in hot) < 250_000
    without_key = [row for row in rows if row.order_id is None]
    assert (len(without_key) > 4 and sum(row.rows for row in without_key) == 40_000) if how == "left" else not without_key
    assert sum(row.rows for row in rows if row.order_id == 12) == (how == "left")
