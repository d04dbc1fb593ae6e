"""Incremental refresh of the daily marts after merging an export batch.

State lives in one folder: the normalized ``orders``, ``order_item``, ``store``
and ``item`` tables and the two daily marts. Headers and lines are stored by the
``home`` day of their order, the day of its first header. The small table
``appearances`` tells on which days the orders of a home day, each store and each
item appear.

A refresh therefore reads and rewrites only what a batch touches: the home days of
orders that really changed, and the mart days that hold such an order, a store with
a new address or an item with a new title, before or after the merge. Every other
file stays as it was, and the marts equal a full rebuild.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.functions.calendar import day_parts
from dropmart.operators import marts
from dropmart.operators.joins import fits_broadcast
from dropmart.operators.merge import batch_order_ids, merge_entity
from dropmart.operators.normalize import normalize_table
from dropmart.schemas import MART_ITEMS_SCHEMA, MART_ORDERS_SCHEMA, MART_TABLES, NORMALIZED_SCHEMAS, struct
from dropmart.sources.storage import materialize, new_run_folder, overwrite_partitions, write_table
from dropmart.sources.tables import Tables, read_table

DAY_PARTITIONS = ("year", "month", "day")
HOME = "home"
BY_HOME = ("orders", "order_item", "appearances")
ENTITIES = ("store", "item")
STATE_TABLES = BY_HOME + ENTITIES
APPEARANCES_SCHEMA = struct("kind string, id bigint, year int, month int, day int")
PENDING_SCHEMA = "staging string"
MART_SCHEMAS = {"mart_orders": MART_ORDERS_SCHEMA, "mart_items": MART_ITEMS_SCHEMA}
# Directory name Spark gives a partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _path(state: str, name: str) -> str:
    return f"{state.rstrip('/')}/{name}"


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _by_home(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table with the ``home`` day of each row's order."""
    schema = APPEARANCES_SCHEMA if name == "appearances" else NORMALIZED_SCHEMAS[name]
    return spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, {HOME} date").parquet(
        _path(folder, name)
    )


def read_state(spark: SparkSession, state: str) -> Tables:
    """The normalized tables of an incremental state folder."""
    return Tables(
        **{name: _by_home(spark, state, name).drop(HOME) for name in ("orders", "order_item")},
        **{name: read_table(spark, _path(state, name), name) for name in ENTITIES},
    )


def read_day_partitioned(spark: SparkSession, path: str, mart: str = "mart_orders") -> DataFrame:
    """A mart stored by day partitions, with its declared types and column order."""
    schema = MART_SCHEMAS[mart]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_state_mart(spark: SparkSession, state: str, mart: str = "mart_orders") -> DataFrame:
    """A stored daily mart with its declared types and column order."""
    return read_day_partitioned(spark, _path(state, mart), mart)


def replace_partitions(rows: DataFrame, path: str, keys: tuple[str, ...], touched: DataFrame) -> None:
    """Replace the partitions of ``path`` that ``touched`` names by ``rows``, which lie in those partitions only.

    Both are stored tables. A touched partition without rows becomes an empty one, by a
    small write of its own, since Spark replaces only partitions that it has rows for.
    """
    overwrite_partitions(rows, path, keys)
    spark, filled = rows.sparkSession, rows.select(*keys).distinct()
    empty = spark.createDataFrame([], rows.drop(*keys).schema)
    for left in on_days(touched, filled, "left_anti", keys).collect():
        parts = "/".join(f"{key}={NULL_PARTITION if left[key] is None else left[key]}" for key in keys)
        write_table(empty, f"{path.rstrip('/')}/{parts}")


def _set_pending(spark: SparkSession, state: str, staging: list[str]) -> None:
    """Note the folder whose tables are about to replace the stored ones; an empty list clears the note."""
    write_table(spark.createDataFrame([(path,) for path in staging], PENDING_SCHEMA), _path(state, "pending"))


def finish_pending(spark: SparkSession, state: str) -> None:
    """Put in place what a refresh has prepared and noted, also when it was stopped while doing so."""
    try:
        noted = spark.read.schema(PENDING_SCHEMA).parquet(_path(state, "pending")).collect()
    except AnalysisException:  # no refresh has run yet
        return
    for staging, *_ in noted:
        homes = spark.read.parquet(_path(staging, "homes"))
        for name in BY_HOME:
            replace_partitions(_by_home(spark, staging, name), _path(state, name), (HOME,), homes)
        for name in ENTITIES:
            write_table(read_table(spark, _path(staging, name), name), _path(state, name))
        for mart in MART_TABLES:
            try:
                days = spark.read.parquet(_path(staging, f"{mart}_days"))
            except AnalysisException:  # this mart is not kept here
                continue
            rows = read_day_partitioned(spark, _path(staging, mart), mart)
            replace_partitions(rows, _path(state, mart), DAY_PARTITIONS, days)
    _set_pending(spark, state, [])


def _homes_of(orders: DataFrame) -> DataFrame:
    """(order_id, home) of the orders with headers."""
    return orders.groupBy("order_id").agg(F.min(F.to_date("created_at")).alias(HOME))


def _appearances(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """On which creation days home days, stores and items appear, of headers and lines with their ``home``."""
    headers = orders.withColumns(day_parts("created_at"))
    days_of_orders = headers.select("order_id", *DAY_PARTITIONS).distinct()
    found = {
        "day": headers.withColumn("id", F.lit(None).cast("bigint")),
        "store": headers.withColumnRenamed("store_id", "id"),
        "item": lines.select("order_id", F.col("item_id").alias("id"), HOME).join(days_of_orders, "order_id"),
    }
    return _union(rows.select(F.lit(kind).alias("kind"), "id", *DAY_PARTITIONS, HOME).distinct() for kind, rows in found.items())


def initialize_state(spark: SparkSession, tables: Tables, state: str, kept_marts: tuple[str, ...] = MART_TABLES) -> None:
    """Store the loaded tables and the daily marts built from them."""
    _set_pending(spark, state, [])
    homes = _homes_of(tables.orders)
    for name in ("orders", "order_item"):
        write_table(getattr(tables, name).join(homes, "order_id", "left"), _path(state, name), (HOME,))
    for name in ENTITIES:
        write_table(getattr(tables, name), _path(state, name))
    seen = _appearances(_by_home(spark, state, "orders"), _by_home(spark, state, "order_item"))
    write_table(seen, _path(state, "appearances"), (HOME,))
    stored = read_state(spark, state)
    for mart in kept_marts:
        write_table(getattr(marts, mart)(stored), _path(state, mart), DAY_PARTITIONS)


def on_days(df: DataFrame, days: DataFrame, how: str, keys: tuple[str, ...] = DAY_PARTITIONS) -> DataFrame:
    """Semi or anti join on the day columns, NULL matching NULL."""
    d = F.broadcast(days) if fits_broadcast(days) else days
    left, right = df.alias("l"), d.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return left.join(right, cond, how).select("l.*")


def _days_of(headers: DataFrame) -> DataFrame:
    return headers.select(*[c.alias(k) for k, c in day_parts("created_at").items()])


def _changed_order_ids(old: DataFrame, new: DataFrame, ids: DataFrame) -> DataFrame:
    """Order ids (among ``ids``) whose rows differ as multisets between ``old`` and ``new``.

    Both sides are counted per distinct row and full-outer joined on every
    column (NULL matching NULL); a row whose counts differ marks its order.
    """
    columns = old.columns
    before = old.join(ids, "order_id", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("before"))
    after = (
        new.select(*columns).join(ids, "order_id", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("after"))
    )
    b, a = before.alias("b"), after.alias("a")
    on = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in columns]
    differing = F.coalesce(F.col("b.before"), F.lit(0)) != F.coalesce(F.col("a.after"), F.lit(0))
    return (
        b.join(a, on, "full")
        .where(differing)
        .select(F.coalesce(F.col("b.order_id"), F.col("a.order_id")).alias("order_id"))
    )


def affected_days(current: Tables, merged: Tables, batch: DataFrame) -> DataFrame:
    """Distinct (year, month, day) keys whose mart rows the batch can change."""
    ids = batch_order_ids(batch)
    batch_headers = normalize_table(batch, "orders")
    batch_lines = normalize_table(batch, "order_item")
    current_touched = current.orders.join(ids, "order_id", "left_semi")
    current_lines = current.order_item.join(ids, "order_id", "left_semi")
    changed = (
        _changed_order_ids(current_touched, batch_headers, ids)
        .unionByName(_changed_order_ids(current_lines, batch_lines, ids))
        .distinct()
    )
    new_store_rows = merged.store.exceptAll(current.store).select("store_id").distinct()
    sources = [
        current.orders.join(changed, "order_id", "left_semi"),
        merged.orders.join(changed, "order_id", "left_semi"),
        merged.orders.join(new_store_rows, "store_id", "left_semi"),
    ]
    return reduce(lambda a, b: a.unionByName(b), [_days_of(s) for s in sources]).distinct()


def day_rows(tables: Tables, days: DataFrame, mart: str = "mart_orders") -> DataFrame:
    """Rows of the daily store or item mart for ``days`` only, computed from ``tables``.

    Only headers created on those days feed rows; their orders' other headers
    and lines still count where the mart's joins use them.
    """
    day_headers = on_days(tables.orders.withColumns(day_parts("created_at")), days, "left_semi").drop(
        *DAY_PARTITIONS
    )
    touched = day_headers.select("order_id").distinct()
    lines = tables.order_item.join(touched, "order_id", "left_semi")
    if mart == "mart_items":
        scoped = Tables(orders=day_headers, order_item=lines, store=tables.store, item=tables.item)
        return marts.item_measures(marts.item_rows(scoped), marts.DAY_STORE_KEYS + marts.ITEM_KEYS)
    scoped = Tables(
        orders=tables.orders.join(touched, "order_id", "left_semi"),
        order_item=lines,
        store=tables.store,
        item=tables.item,
    )
    return marts.store_measures(marts.store_rows(scoped, headers=day_headers), marts.DAY_STORE_KEYS)


def refresh_days(
    spark: SparkSession,
    tables: Tables,
    days: DataFrame,
    mart_path: str,
    mart: str = "mart_orders",
    staging: str | None = None,
) -> None:
    """Recompute a daily mart for ``days`` only and overwrite just those partitions.

    The recomputed rows are first stored under ``staging`` (by default a
    fresh folder under the shared checkpoint folder).
    """
    staging = staging or f"{new_run_folder(spark, 'mart-days')}/{mart}"
    replace_partitions(materialize(day_rows(tables, days, mart), staging), mart_path, DAY_PARTITIONS, days)


def _is_among(column: str, days: set[date | None]) -> Column:
    """A filter that Spark applies to the partitions of a table, NULL included."""
    known = sorted(day for day in days if day is not None)
    among = F.col(column).isin(known) if known else F.lit(False)
    return among | F.col(column).isNull() if None in days else among


def _collected_homes(rows: DataFrame) -> set[date | None]:
    """The distinct home days of ``rows``, at most as many as the calendar has."""
    return {row[0] for row in rows.select(HOME).distinct().collect()}


def refresh_incremental(
    spark: SparkSession, state: str, batch: DataFrame, kept_marts: tuple[str, ...] = MART_TABLES
) -> DataFrame:
    """Merge ``batch`` into the state folder and refresh only the affected days of its marts.

    Returns the first mart as stored afterwards. All new contents are first written to a
    fresh folder under the shared checkpoint folder. Until that folder is noted in the
    state, a stopped run has changed nothing. From then on the next run first puts the
    noted contents in place, so the folder must be kept until then. Merging the same
    batch again rewrites no order and no mart day.
    """
    finish_pending(spark, state)
    staging = new_run_folder(spark, "incremental-staging")
    orders, lines, seen = (_by_home(spark, state, name) for name in BY_HOME)
    sent = materialize(batch_order_ids(batch), f"{staging}/sent")

    # Ids mostly grow with time, so their range lets the scan skip most files' rows.
    low, high = sent.agg(F.min("order_id"), F.max("order_id")).first()
    near = F.lit(False) if low is None else F.col("order_id").between(low, high)
    stored_homes = _union(t.where(near).select("order_id", HOME) for t in (orders, lines))
    old_homes = _is_among(HOME, _collected_homes(stored_homes.join(sent, "order_id", "left_semi")))
    old_orders, old_lines = (t.where(old_homes).drop(HOME).join(sent, "order_id", "left_semi") for t in (orders, lines))
    new_orders, new_lines = (normalize_table(batch, name) for name in ("orders", "order_item"))
    changed = _changed_order_ids(old_orders, new_orders, sent).unionByName(_changed_order_ids(old_lines, new_lines, sent))
    changed = materialize(changed.distinct(), f"{staging}/changed")

    new_orders = materialize(new_orders.join(changed, "order_id", "left_semi"), f"{staging}/new_orders")
    homes = _homes_of(new_orders)
    before, lines_before = (t.where(old_homes).join(changed, "order_id", "left_semi") for t in (orders, lines))
    touched = _collected_homes(_union(t.select(HOME) for t in (before, lines_before, homes)))
    write_table(spark.createDataFrame([(day,) for day in touched], f"{HOME} date"), f"{staging}/homes")
    for name, stored, new in (("orders", orders, new_orders), ("order_item", lines, new_lines)):
        kept = stored.where(_is_among(HOME, touched)).join(changed, "order_id", "left_anti")
        write_table(kept.unionByName(new.join(homes, "order_id")), f"{staging}/{name}")
    staged_orders, staged_lines = (_by_home(spark, staging, name) for name in ("orders", "order_item"))
    staged_seen = materialize(_appearances(staged_orders, staged_lines), f"{staging}/appearances")

    entities, new_ids = {}, {}
    for name in ENTITIES:
        current = read_table(spark, _path(state, name), name)
        entities[name] = materialize(merge_entity(current, batch, name), f"{staging}/{name}")
        new_ids[name] = entities[name].exceptAll(current).select(F.col(f"{name}_id").alias("id")).distinct()
    seen = seen.unionByName(staged_seen)
    days = _union([_days_of(before), _days_of(new_orders)])
    for mart, entity in (("mart_orders", "store"), ("mart_items", "item")):
        shown = seen.where(F.col("kind") == entity).join(new_ids[entity], "id", "left_semi")
        days = days.unionByName(shown.select(*DAY_PARTITIONS))
        if mart not in kept_marts:
            continue
        mart_days = materialize(days.distinct(), f"{staging}/{mart}_days")
        needed = _collected_homes(on_days(seen.where("kind = 'day'"), mart_days, "left_semi"))
        scoped = {
            name: stored.where(_is_among(HOME, needed - touched)).unionByName(staged.where(_is_among(HOME, needed & touched))).drop(HOME)
            for name, stored, staged in (("orders", orders, staged_orders), ("order_item", lines, staged_lines))
        }
        write_table(day_rows(Tables(**scoped, **entities), mart_days, mart), f"{staging}/{mart}")
    _set_pending(spark, state, [staging])
    finish_pending(spark, state)
    return read_state_mart(spark, state, kept_marts[0])
