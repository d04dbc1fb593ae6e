"""Split bounds for parallel JDBC reads, computed without a database."""

from __future__ import annotations

from dropmart.sources.jdbc import partition_bounds


def test_bounds_span_the_column(spark):
    df = spark.createDataFrame([(5,), (None,), (-3,), (12,)], "order_id bigint")
    assert partition_bounds(df, "order_id") == (-3, 12)


def test_bounds_of_an_empty_or_all_null_column(spark):
    assert partition_bounds(spark.createDataFrame([], "order_id bigint"), "order_id") == (0, 0)
    assert partition_bounds(spark.createDataFrame([(None,)], "order_id bigint"), "order_id") == (0, 0)
