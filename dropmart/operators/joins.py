"""Joins of fact rows with dimension tables.

A dimension (stores, catalog items) is broadcast only after a bounded count
proves it small: ``dim.limit(n + 1).count()`` reads at most ``n + 1`` rows.
Beyond the bound the join is a shuffle join, where Spark's adaptive skew-join
handling splits hot keys (one store may hold a large share of all orders).
Spark can't split a key whose other side is already partitioned by it, nor rows
without a key in left joins; ``spread_join`` does both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_KEY = "spark.dropmart.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 100_000
HOT_ROWS_KEY = "spark.dropmart.hotKeyRows"
DEFAULT_HOT_ROWS = 1_000_000
# Into how many parts the rows without a key are split.
NULL_PARTS = 1000


def broadcast_bound(df: DataFrame) -> int:
    """Largest dimension row count that is broadcast (session setting)."""
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows, checked with a bounded scan."""
    bound = broadcast_bound(dim) if max_rows is None else max_rows
    if bound <= 0:
        return False
    return dim.limit(bound + 1).count() <= bound


def if_small(dim: DataFrame) -> DataFrame:
    """``dim``, marked for broadcasting if a bounded count proves it small."""
    return F.broadcast(dim) if fits_broadcast(dim) else dim


def hot_keys(fact: DataFrame, key: str) -> DataFrame | None:
    """(key, _parts) of the keys that more rows hold than one task should get; None if there are none.

    Such keys are at most as many as ``fact`` has rows over the bound.
    """
    most = int(fact.sparkSession.conf.get(HOT_ROWS_KEY, str(DEFAULT_HOT_ROWS)))
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > most)
    rows = [(value, -(-count // most)) for value, count in counts.collect()]
    schema = f"{key} {fact.schema[key].dataType.simpleString()}, _parts bigint"
    return fact.sparkSession.createDataFrame(rows, schema) if rows else None


def _row_part(fact: DataFrame, parts: Column) -> Column:
    # By the row's contents, so that a recomputed task puts each row where it was.
    return F.pmod(F.xxhash64(*fact.columns), parts)


def spread_join(fact: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Shuffle join (``inner`` or ``left``) that gives no task more than its share of a hot key.

    The rows of a hot key are split into parts by a hash of their contents, and the
    key's few rows in ``other`` are copied to each part. Without hot keys an inner join
    stays as it is. In a left join, rows with a NULL key match nothing and are spread as well.
    """
    hot = hot_keys(fact, key)
    if hot is None and how == "inner":
        return fact.join(other, key)
    columns = fact.columns
    # One part has the number 0. The hash keeps Spark from taking it for a constant, which is no join key.
    single = F.pmod(F.xxhash64(key), F.lit(1))
    part, parts_there = single, F.array(single)
    if hot is not None:
        fact, other = (side.join(F.broadcast(hot), key, "left") for side in (fact, other))
        part = F.coalesce(_row_part(fact.select(*columns), F.col("_parts")), single)
        parts_there = F.when(F.col("_parts").isNull(), F.array(single)).otherwise(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))
    if how == "left":
        part = F.when(F.col(key).isNull(), _row_part(fact.select(*columns), F.lit(NULL_PARTS))).otherwise(part)
    fact = fact.withColumn("_part", part).drop("_parts")
    other = other.withColumn("_part", F.explode(parts_there)).drop("_parts")
    return fact.join(other, [key, "_part"], how).drop("_part")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``fact`` with a dimension on ``key`` (``inner`` or ``left``).

    Every matching dimension row repeats the fact row, as a plain join does.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported dimension join: {how}")
    if fits_broadcast(dim, max_rows):
        return fact.join(F.broadcast(dim), key, how)
    return fact.join(dim, key) if how == "inner" else spread_join(fact, dim, key, how)
