"""Headers and lines stored in buckets by order, so that joining them moves neither.

The load job's plain files are shuffled by order_id every time a mart is built. Stored
in buckets, an order's headers and lines lie in files of the same number, and Spark
aggregates and joins them where they are. Only the catalog knows about buckets, so
these tables are read by name.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dropmart.sources.tables import Tables

BUCKETED = ("orders", "order_item")


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Replace the catalog table ``table`` at ``path`` by ``df`` in ``buckets`` buckets of ``key``, one sorted file each."""
    writer = df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def store_in_buckets(spark: SparkSession, tables: Tables, target: str, buckets: int, prefix: str = "") -> Tables:
    """Store headers and lines under ``target`` as catalog tables ``<prefix>orders`` and ``<prefix>order_item``.

    Returns ``tables`` with these two read from their buckets. Choose ``buckets`` so that one
    bucket of lines fits a task; all tables joined by order need the same number.
    """
    for name in BUCKETED:
        write_bucketed(getattr(tables, name), f"{prefix}{name}", f"{target.rstrip('/')}/{name}", "order_id", buckets)
    return replace(tables, **{name: spark.table(f"{prefix}{name}") for name in BUCKETED})
