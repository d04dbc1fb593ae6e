"""Maintain the daily store and item marts from the export stream.

A ``foreachBatch`` query does three things per micro-batch:

1. stages the batch's normalized rows under ``staged/<table>/batch_id=<n>``,
   replacing that batch's folder, so a batch replayed after a failure
   rewrites the same rows instead of adding them again. A header that an
   earlier batch staged is left out. Headers and lines are
   partitioned by the range of their order's id, and the small table ``appearances``
   tells in which ranges each day, store and item appears;
2. works out the creation days the batch can change: every day holding a
   header of an order that has rows in the batch, and every day holding a
   header at a store or (for the item mart) a line of an item that received
   a new dimension row;
3. recomputes just those days from the staged tables (stores and items read as
   distinct unions over all batches) and overwrites only their partitions
   of the marts, stored by year, month and day.

Both steps read only the ranges of orders that they need. Order ids mostly grow with
time, so a batch of recent orders doesn't read the history.

A late row therefore updates the day it was created on, however late it
arrives, and the final marts equal a full build over the whole export
whatever the batch split. Progress is checkpointed, so a restart resumes
after the last committed batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from dropmart.functions.calendar import day_parts
from dropmart.operators.normalize import normalize_table
from dropmart.plans.incremental import DAY_PARTITIONS, on_days, refresh_days
from dropmart.schemas import MART_TABLES, NORMALIZED_SCHEMAS, struct
from dropmart.sources.storage import materialize, write_table
from dropmart.sources.tables import Tables
from dropmart.streaming.ingest import read_export_stream

BATCH_COLUMN = "batch_id"
# The normalized tables the marts read; customers and couriers feed no mart.
BY_ORDER = ("orders", "order_item")
ENTITIES = ("store", "item")
RANGE_COLUMN = "id_range"
# So many consecutive order ids share a partition. Ids far apart share one too, so that there are at most ``RANGES``.
RANGE_IDS = 1_000_000
RANGES = 1000
APPEARANCES_SCHEMA = struct(f"kind string, id bigint, year int, month int, day int, {RANGE_COLUMN} int")


def _staged_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/staged/{name}"


def _id_range() -> Column:
    return F.pmod(F.expr(f"order_id DIV {RANGE_IDS}"), F.lit(RANGES)).cast("int").alias(RANGE_COLUMN)


def read_staged(
    spark: SparkSession, target: str, name: str, before_batch: int | None = None, ranges: list[int] | None = None
) -> DataFrame:
    """A staged normalized table over all batches (or those before ``before_batch``).

    ``ranges`` limits headers and lines to the orders of these ranges of ids.
    """
    schema = NORMALIZED_SCHEMAS[name]
    partitions = [StructField(BATCH_COLUMN, LongType(), True)]
    if name in BY_ORDER:
        partitions.append(StructField(RANGE_COLUMN, IntegerType(), True))
    stored = spark.read.schema(StructType(schema.fields + partitions)).parquet(_staged_path(target, name))
    if before_batch is not None:
        stored = stored.where(F.col(BATCH_COLUMN) < before_batch)
    if ranges is not None:
        stored = stored.where(F.col(RANGE_COLUMN).isin(ranges))
    table = stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return table.distinct() if name in ENTITIES else table


def staged_tables(spark: SparkSession, target: str, ranges: list[int] | None = None) -> Tables:
    """The tables that the marts read, with the orders of some ``ranges`` of ids or all."""
    return Tables(
        **{name: read_staged(spark, target, name, ranges=ranges) for name in BY_ORDER},
        **{name: read_staged(spark, target, name) for name in ENTITIES},
    )


def _appearances(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """In which ranges of order ids each creation day, store and item appears."""
    no_day = {name: F.lit(None).cast("int") for name in DAY_PARTITIONS}
    found = {
        "day": (headers, F.lit(None).cast("bigint"), day_parts("created_at")),
        "store": (headers, F.col("store_id"), no_day),
        "item": (lines, F.col("item_id"), no_day),
    }
    seen = [
        rows.select(F.lit(kind).alias("kind"), key.alias("id"), *[c.alias(k) for k, c in day.items()], _id_range()).distinct()
        for kind, (rows, key, day) in found.items()
    ]
    return reduce(DataFrame.unionByName, seen)


def _new_headers(batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """The batch's distinct headers that no earlier batch staged."""
    ranges = _collected_ranges(batch.where("order_id IS NOT NULL").select(_id_range()))
    try:
        staged = read_staged(batch.sparkSession, target, "orders", before_batch=batch_id, ranges=ranges)
    except AnalysisException:  # no batch was staged yet
        return normalize_table(batch, "orders")
    # Repeats go before the shuffle, unlike in a join of the two sides.
    both = normalize_table(batch, "orders", repeats=True).withColumn("_new", F.lit(True)).unionByName(staged.withColumn("_new", F.lit(False)))
    return both.groupBy(*staged.columns).agg(F.min("_new").alias("_new")).where("_new").drop("_new")


def _stage(batch: DataFrame, batch_id: int, target: str) -> None:
    def write(rows: DataFrame, name: str, *partitions: str) -> None:
        write_table(rows, f"{_staged_path(target, name)}/{BATCH_COLUMN}={batch_id}", partitions)

    lines = normalize_table(batch, "order_item")
    write(lines.select("*", _id_range()), "order_item", RANGE_COLUMN)
    write(_new_headers(batch, batch_id, target).select("*", _id_range()), "orders", RANGE_COLUMN)
    for name in ENTITIES:
        write(normalize_table(batch, name), name)
    write(_appearances(normalize_table(batch, "orders", repeats=True), lines), "appearances")


def _new_ids(spark: SparkSession, target: str, batch: DataFrame, name: str, batch_id: int) -> DataFrame:
    """Ids of the stores or items that have a row in this batch that no earlier batch staged."""
    rows = normalize_table(batch, name).exceptAll(read_staged(spark, target, name, before_batch=batch_id))
    return materialize(rows.select(f"{name}_id").distinct(), f"{_staged_path(target, f'new_{name}')}/{BATCH_COLUMN}={batch_id}")


def _collected_ranges(rows: DataFrame) -> list[int]:
    """The distinct ranges of order ids in ``rows``, at most ``RANGES``."""
    return sorted(row[0] for row in rows.select(RANGE_COLUMN).distinct().collect())


def batch_days(batch: DataFrame, new_stores: DataFrame, new_items: DataFrame, tables: Tables) -> DataFrame:
    """Creation days whose mart rows this micro-batch can change."""
    ids = batch.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    orders_with_new_items = tables.order_item.join(new_items, "item_id", "left_semi").select("order_id").distinct()
    sources = [
        tables.orders.join(ids, "order_id", "left_semi"),
        tables.orders.join(new_stores, "store_id", "left_semi"),
        tables.orders.join(orders_with_new_items, "order_id", "left_semi"),
    ]
    days = [s.select(*[c.alias(k) for k, c in day_parts("created_at").items()]) for s in sources]
    return reduce(lambda a, b: a.unionByName(b), days).distinct()


def process_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, target: str, marts: tuple[str, ...] = MART_TABLES
) -> None:
    """Stage one micro-batch and refresh the mart days it affects."""
    batch = batch.persist()
    try:
        _stage(batch, batch_id, target)
        seen = spark.read.schema(APPEARANCES_SCHEMA).parquet(_staged_path(target, "appearances"))
        new = {name: _new_ids(spark, target, batch, name, batch_id) for name in ENTITIES}
        touched = batch.where("order_id IS NOT NULL").select(_id_range())
        for name, ids in new.items():
            shown = seen.where(F.col("kind") == name).join(ids.toDF("id"), "id", "left_semi")
            touched = touched.unionByName(shown.select(RANGE_COLUMN))
        tables = staged_tables(spark, target, _collected_ranges(touched))
        days = materialize(
            batch_days(batch, new["store"], new["item"], tables),
            f"{_staged_path(target, 'days')}/{BATCH_COLUMN}={batch_id}",
        )
        tables = staged_tables(spark, target, _collected_ranges(on_days(seen.where("kind = 'day'"), days, "left_semi")))
        for mart in marts:
            staging = f"{target.rstrip('/')}/staged/{mart}_rows/{BATCH_COLUMN}={batch_id}"
            refresh_days(spark, tables, days, f"{target.rstrip('/')}/{mart}", mart, staging)
    finally:
        batch.unpersist()


def start_mart_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    marts: tuple[str, ...] = MART_TABLES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``target/mart_orders`` and ``target/mart_items`` current."""
    export = read_export_stream(spark, source, max_files_per_trigger)
    writer = export.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(spark, batch, batch_id, target, marts)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
