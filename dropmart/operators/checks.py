"""Data-quality checks on the export and the loaded tables.

Stored tables declare no keys or limits, so the stricter declared schema's
constraints run here as distributed checks that return the violations. Each
check is one aggregation pass per table; reports that must always list every
rule or issue build their rows from global aggregates, which yield one row
even over empty input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropmart.operators.joins import fits_broadcast
from dropmart.schemas import (
    DECLARED_KEYS,
    EXPORT_COLUMNS,
    INT32_COLUMNS,
    LOAD_KEYS,
    LOADED_TABLE_FILES,
    MAX_TEXT_LENGTH,
    NORMALIZED_TABLES,
)
from dropmart.sources.storage import materialize, new_run_folder
from dropmart.sources.tables import Tables

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def loaded_frames(tables: Tables) -> dict[str, DataFrame]:
    """The loaded tables keyed by their stored names."""
    return {file: getattr(tables, name) for name, file in LOADED_TABLE_FILES.items()}


def key_violations(tables: Tables) -> DataFrame:
    """Key values that repeat or have a NULL component, per loaded table.

    Columns: table_name, key1, key2 (second key column or NULL), row_count.
    """
    frames = loaded_frames(tables)
    out = []
    for table_name, keys in DECLARED_KEYS:
        counted = frames[table_name].groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        out.append(
            counted.where((F.col("row_count") > 1) | any_null).select(
                F.lit(table_name).alias("table_name"),
                F.col(keys[0]).cast("bigint").alias("key1"),
                (F.col(keys[1]) if len(keys) > 1 else F.lit(None)).cast("bigint").alias("key2"),
                "row_count",
            )
        )
    return _union_all(out)


def _rule_rows(table: DataFrame, table_name: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One global aggregate over ``table`` turned into one row per rule."""
    totals = table.agg(
        *[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(rules)]
    )
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(f"v{i}").cast("bigint").alias("violations"),
        )
        for i, (column, rule, _) in enumerate(rules)
    ]
    return totals.select(F.inline(F.array(*structs)))


def column_limit_violations(tables: Tables) -> DataFrame:
    """Values that would not fit the declared text lengths or 32-bit integers.

    One row per rule, always present: table_name, column_name, rule
    ('max_length' or 'int32') and violations. NULLs never violate.
    """
    frames = loaded_frames(tables)
    rules: dict[str, list] = {}
    for table_name, column, limit in MAX_TEXT_LENGTH:
        rules.setdefault(table_name, []).append((column, "max_length", F.char_length(column) > limit))
    for table_name, column in INT32_COLUMNS:
        c = F.col(column)
        rules.setdefault(table_name, []).append((column, "int32", (c < INT32_MIN) | (c > INT32_MAX)))
    return _union_all([_rule_rows(frames[t], t, r) for t, r in rules.items()])


def _without(rows: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` no row of the dimension has. A small dimension goes to the rows, which then stay in place."""
    known = dim.select(key).distinct()
    if fits_broadcast(known):
        return rows.join(F.broadcast(known), key, "left_anti")
    # NULL keys can never match; they bypass the anti join's shuffle.
    return rows.where(F.col(key).isNull()).unionByName(rows.where(F.col(key).isNotNull()).join(known, key, "left_anti"))


def unmatched_keys_report(tables: Tables) -> DataFrame:
    """Headers and lines the inner-join marts drop for lack of a matching row.

    Four rows by issue, with rows (repeats included) and distinct orders.
    """
    headers, lines = tables.orders, tables.order_item
    # The probe sides are reduced to distinct keys first, which collapses a hot
    # order's many rows before the anti join's shuffle.
    line_orders = lines.select("order_id").distinct()
    header_orders = headers.select("order_id").distinct()
    issues = {
        "header_without_line": headers.join(line_orders, "order_id", "left_anti"),
        "header_without_store": _without(headers, tables.store, "store_id"),
        "line_without_header": lines.join(header_orders, "order_id", "left_anti"),
        "line_without_item": _without(lines, tables.item, "item_id"),
    }
    return _union_all(
        [
            rows.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col("order_id")).alias("orders"),
            ).select(F.lit(issue).alias("issue"), "rows", "orders")
            for issue, rows in issues.items()
        ]
    )


def _is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def dropped_rows_report(export: DataFrame) -> DataFrame:
    """Export rows the load skips per target table because the table's key is NULL."""
    skip = {
        name: reduce(lambda a, b: a | b, [_is_missing(export, k) for k in LOAD_KEYS[name]])
        for name in NORMALIZED_TABLES
    }
    return _rule_table(export, [(name, cond) for name, cond in skip.items()], "table_name", "skipped_rows")


def _rule_table(df: DataFrame, conds: list[tuple[str, Column]], label: str, value: str) -> DataFrame:
    totals = df.agg(*[F.count_if(c).alias(f"v{i}") for i, (_, c) in enumerate(conds)])
    structs = [
        F.struct(F.lit(name).alias(label), F.col(f"v{i}").cast("bigint").alias(value))
        for i, (name, _) in enumerate(conds)
    ]
    return totals.select(F.inline(F.array(*structs)))


def export_null_profile(export: DataFrame) -> DataFrame:
    """Per load column: NULL rows (NaN counts as NULL), all rows and distinct non-NULL values.

    The export is unpivoted into (column, value) pairs and aggregated twice:
    per (column, value), which collapses repeats before the shuffle, then per
    column. Values keep their types: each pair has one value slot per column
    type, filled only for its own column, so values compare exactly as
    stored. Every column has a seed row, so all 25 rows appear even for an
    empty export.
    """
    columns = list(EXPORT_COLUMNS)
    types: list[T.DataType] = []
    for c in columns:
        if export.schema[c].dataType not in types:
            types.append(export.schema[c].dataType)
    slots = [f"v{i}" for i in range(len(types))]

    def pair(i: int, c: str) -> Column:
        own = types.index(export.schema[c].dataType)
        value = F.when(~_is_missing(export, c), F.col(c))
        return F.struct(
            F.lit(i).alias("column_index"),
            *[(value if k == own else F.lit(None)).cast(types[k]).alias(slots[k]) for k in range(len(types))],
        )

    seed_schema = T.StructType(
        [T.StructField("column_index", T.IntegerType(), False)]
        + [T.StructField(slot, dt, True) for slot, dt in zip(slots, types)]
        + [T.StructField("rows", T.LongType(), False)]
    )
    seeds = export.sparkSession.createDataFrame(
        [(i, *([None] * len(types)), 0) for i in range(len(columns))], seed_schema
    )
    per_value = (
        export.select(F.inline(F.array(*[pair(i, c) for i, c in enumerate(columns)])))
        .groupBy("column_index", *slots)
        .agg(F.count(F.lit(1)).alias("rows"))
        .unionByName(seeds)
    )
    present = reduce(lambda a, b: a | b, [F.col(slot).isNotNull() for slot in slots])
    names = F.array(*[F.lit(c) for c in columns])
    return (
        per_value.groupBy("column_index")
        .agg(
            F.coalesce(F.sum(F.when(~present, F.col("rows"))), F.lit(0)).alias("null_rows"),
            F.sum("rows").alias("total_rows"),
            F.count_if(present).alias("distinct_values"),
        )
        .select(
            F.element_at(names, F.col("column_index") + 1).alias("column_name"),
            F.col("null_rows").cast("bigint").alias("null_rows"),
            F.col("total_rows").cast("bigint").alias("total_rows"),
            F.col("distinct_values").cast("bigint").alias("distinct_values"),
        )
    )


def export_duplicate_report(export: DataFrame) -> DataFrame:
    """Per order_id (NULL included): distinct row values present more than once, and surplus copies.

    Rows are copies when all 25 load columns are equal, NULL equal to NULL.
    Only a small share of rows repeat, so the rows are first fingerprinted
    with a 64-bit hash and only fingerprints seen twice are kept: that
    shuffle moves 8 bytes per row instead of whole rows. Rows with such a
    fingerprint are then grouped on all their columns, which is exact (a
    hash collision only adds a candidate that the exact grouping rejects).
    The repeated fingerprints are written to the shared checkpoint folder, so
    the fingerprint pass runs once, and Spark picks the join by their size.
    """
    rows = export.select(*EXPORT_COLUMNS)
    hashed = rows.withColumn("fingerprint", F.xxhash64(*EXPORT_COLUMNS))
    repeated = materialize(
        hashed.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("fingerprint"),
        new_run_folder(export.sparkSession, "repeated-fingerprints"),
    )
    candidates = hashed.join(repeated, "fingerprint", "left_semi")
    copies = (
        candidates.groupBy(*EXPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return copies.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copy_groups"),
        F.sum(F.col("occurrences") - 1).cast("bigint").alias("surplus_rows"),
    )


def table_row_counts(tables: Tables) -> DataFrame:
    """All rows of each loaded table, repeats and NULLs included."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in loaded_frames(tables).items()
        ]
    )
