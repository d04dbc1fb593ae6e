"""Typed access to the loaded tables.

A loaded data folder holds one Parquet table per name: ``order_header``,
``order_line``, ``store_address``, ``catalog_item``, ``customer_phone`` and
``courier_phone``. The load job's own output folder uses the load's names
instead (``orders``, ``order_item``, ``store``, ``item``, ``users``,
``drivers``). Either way the marts see the same :class:`Tables`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dropmart.schemas import LOADED_TABLE_FILES, NORMALIZED_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The normalized tables under their load names."""

    orders: DataFrame
    order_item: DataFrame
    store: DataFrame
    item: DataFrame
    users: DataFrame | None = None
    drivers: DataFrame | None = None


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one normalized table (by its load name) with its declared schema."""
    return spark.read.schema(NORMALIZED_SCHEMAS[name]).parquet(path)


def read_loaded(spark: SparkSession, folder: str) -> Tables:
    """Read a folder of loaded tables stored as ``<loaded name>.parquet``."""
    folder = folder.rstrip("/")
    frames = {
        name: read_table(spark, f"{folder}/{file}.parquet", name)
        for name, file in LOADED_TABLE_FILES.items()
    }
    return Tables(**frames)


def read_normalized(spark: SparkSession, folder: str) -> Tables:
    """Read the six tables the load job wrote under ``folder/<load name>``."""
    folder = folder.rstrip("/")
    frames = {name: read_table(spark, f"{folder}/{name}", name) for name in LOADED_TABLE_FILES}
    return Tables(**frames)


def loaded_path(folder: str, loaded_name: str) -> str:
    """Path of one loaded table in a loaded data folder."""
    return f"{folder.rstrip('/')}/{loaded_name}.parquet"
