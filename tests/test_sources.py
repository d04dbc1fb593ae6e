"""Export scan and type conformance."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dropmart.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA
from dropmart.sources.export import MissingColumnsError, conform, read_export
from edge_export import edge_export


def test_scan_drops_extra_columns_and_keeps_values(spark, scratch):
    path = f"{scratch}/export"
    edge_export(spark).withColumn("exported_at", F.lit(datetime(2025, 2, 1)).cast("timestamp_ntz")).write.parquet(path)
    df = read_export(spark, path)
    assert df.columns == EXPORT_COLUMNS
    assert df.schema == EXPORT_SCHEMA
    assert df.count() == 12
    assert sorted(r[0] for r in df.select("order_cancellation_reason").distinct().collect() if r[0]) == sorted(
        ["Changed mind", "Ошибка приложения", "Проблемы с оплатой"]
    )


def test_scan_rejects_missing_column(spark, scratch):
    path = f"{scratch}/export"
    edge_export(spark).drop("item_replaced_id").write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_export(spark, path)


def test_conform_identity_on_declared_types(spark):
    df = edge_export(spark)
    assert sorted(conform(df).collect(), key=str) == sorted(df.collect(), key=str)


def _raw(spark, **overrides):
    """A one-row export with loose types (doubles, text) for the given columns."""
    values = {c: F.lit(None).cast(EXPORT_SCHEMA[c].dataType) for c in EXPORT_COLUMNS}
    values.update(overrides)
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


def test_conform_rounds_and_maps_nan(spark):
    raw = _raw(
        spark,
        order_id=F.lit(7.0),
        user_id=F.lit(float("nan")),
        item_quantity=F.lit(2.5),
        item_canceled_quantity=F.lit(-2.5),
        item_price=F.lit(1.005),
        delivery_cost=F.lit(D("99.995")).cast("decimal(10,3)"),
        order_discount=F.lit(12.345),
        created_at=F.lit("2025-03-01 10:11:12.123456"),
        item_id=F.lit(3).cast("int"),
    )
    row = conform(raw).first()
    assert row["order_id"] == 7 and row["user_id"] is None
    assert row["item_quantity"] == 3 and row["item_canceled_quantity"] == -3
    assert row["item_price"] == D("1.01")
    assert row["delivery_cost"] == D("100.00")
    assert row["order_discount"] == D("12.35")
    assert row["created_at"] == datetime(2025, 3, 1, 10, 11, 12, 123456)
    assert row["item_id"] == 3
    assert conform(raw).schema.simpleString() == EXPORT_SCHEMA.simpleString()


def test_conform_fails_on_overflow(spark):
    with pytest.raises(PySparkException):
        conform(_raw(spark, item_price=F.lit(100_000_000.0))).collect()
    with pytest.raises(PySparkException):
        conform(_raw(spark, order_id=F.lit(math.inf))).collect()


def test_conform_keeps_utc_wall_clock_of_zoned_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        # 1735691400 s after the epoch is 2025-01-01 00:30 UTC.
        raw = _raw(spark, paid_at=F.timestamp_seconds(F.lit(1735691400)))
        got = conform(raw).first()["paid_at"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime(2025, 1, 1, 0, 30)


def test_conform_fails_on_overflow_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            conform(_raw(spark, item_price=F.lit(100_000_000.0))).collect()
        with pytest.raises(PySparkException):
            conform(_raw(spark, order_id=F.lit(1e20))).collect()
        with pytest.raises(PySparkException):
            conform(_raw(spark, created_at=F.lit("not a time"))).collect()
        row = conform(_raw(spark, user_id=F.lit(float("nan")), item_quantity=F.lit(2.5))).first()
        assert row["user_id"] is None and row["item_quantity"] == 3
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_export_with_inferred_types_loads(spark, scratch):
    """Ids stored as floating-point numbers with NaN for missing ones, and zoned times around a clock change."""
    row = edge_export(spark).limit(1)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stored = row.withColumns(
            {"user_id": F.lit(float("nan")), "created_at": F.timestamp_micros(F.lit(1762065000000000))}
        )
        stored.write.parquet(f"{scratch}/inferred")
        got = read_export(spark, f"{scratch}/inferred").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["user_id"] is None
    assert got["created_at"] == datetime(2025, 11, 2, 6, 30)
