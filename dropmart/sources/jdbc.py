"""JDBC connector: parallel reads, appends and overwrites of database tables.

Thin helpers over Spark's JDBC data source. Reads split on a numeric column
into ``num_partitions`` ranges; Spark leaves the first and last range open,
so rows outside the bounds are still read. Zone-free timestamps are read back
as ``timestamp_ntz`` so no value depends on the session time zone. Row counts
are computed by the database, not by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropmart.operators import marts
from dropmart.operators.normalize import normalize
from dropmart.schemas import MART_TABLES, NORMALIZED_SCHEMAS, NORMALIZED_TABLES
from dropmart.sources.export import read_export
from dropmart.sources.tables import Tables


def partition_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and largest value of ``column`` (one global aggregate)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo = 0 if row["lo"] is None else int(row["lo"])
    hi = lo if row["hi"] is None else int(row["hi"])
    return lo, hi


def read_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    bounds: tuple[int, int],
    num_partitions: int,
    properties: dict[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel range queries on ``column``."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def recreate_empty(spark: SparkSession, url: str, tables: dict[str, StructType], properties: dict[str, str]) -> None:
    """Drop and recreate each table empty, with the declared column types and no keys."""
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.jdbc(url, name, mode="overwrite", properties=properties)


def append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url, table, mode="append", properties=properties)


def overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def database_row_counts(
    spark: SparkSession, url: str, tables: tuple[str, ...], properties: dict[str, str]
) -> DataFrame:
    """(table_name, row_count) per table, each count computed by the database."""
    frames = [
        spark.read.jdbc(url, f"(SELECT COUNT(*) AS row_count FROM {name}) counted", properties=properties).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count")
        )
        for name in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_normalized_jdbc(spark: SparkSession, export_path: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Load job with a database sink: recreate the six tables empty, append the normalized export."""
    recreate_empty(spark, url, NORMALIZED_SCHEMAS, properties)
    for name, table in normalize(read_export(spark, export_path)).items():
        append(table, url, name, properties)
    return database_row_counts(spark, url, NORMALIZED_TABLES, properties)


def overwrite_marts_jdbc(spark: SparkSession, tables: Tables, url: str, properties: dict[str, str]) -> DataFrame:
    """Replace both mart tables in the database and count their rows there."""
    overwrite(marts.mart_orders(tables), url, "mart_orders", properties)
    overwrite(marts.mart_items(tables), url, "mart_items", properties)
    return database_row_counts(spark, url, MART_TABLES, properties)
