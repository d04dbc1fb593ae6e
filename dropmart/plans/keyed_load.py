"""Load the export into tables that keep the stricter schema's keys and text lengths.

A database with primary keys would refuse some of the export's rows. Here they
go to a quarantine next to the tables, with the reason, so that a load never
fails on them and nothing is lost. No row is preferred over another: of rows
that share a key, none is loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.operators.normalize import normalize_table
from dropmart.schemas import DECLARED_KEYS, LOADED_TABLE_FILES, MAX_TEXT_LENGTH, NORMALIZED_SCHEMAS, NORMALIZED_TABLES
from dropmart.sources.storage import write_table

TOO_LONG = "text too long"
CONFLICTING = "key not unique"
QUARANTINE = "quarantine"


def table_keys(name: str) -> tuple[str, ...]:
    """The primary key of a normalized table in the stricter schema."""
    return dict(DECLARED_KEYS)[LOADED_TABLE_FILES[name]]


def _too_long(name: str) -> Column:
    limits = [(column, limit) for table, column, limit in MAX_TEXT_LENGTH if table == LOADED_TABLE_FILES[name]]
    checks = [F.coalesce(F.char_length(column) > limit, F.lit(False)) for column, limit in limits]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def split_by_key(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, keys of different rows) of a normalized table, both with one row per key.

    The smallest and the largest row of a key are equal only if all its rows are.
    Both are kept per task before the shuffle, so repeated rows cost nothing there.
    """
    keys = table_keys(name)
    others = F.struct(*(column for column in rows.columns if column not in keys))
    ends = rows.groupBy(*keys).agg(F.min(others).alias("low"), F.max(others).alias("high"))
    same = F.col("low").eqNullSafe(F.col("high"))
    unique = ends.where(same).select(*keys, "low.*").select(*rows.columns)
    return unique, ends.where(~same).select(*keys)


def load_keyed_tables(spark: SparkSession, export: DataFrame, target: str) -> DataFrame:
    """Replace the six tables under ``target``, with unique keys, and their quarantine.

    ``target/<table>`` holds the loaded rows, ``target/quarantine/<table>`` the rows set
    aside with their ``reason``. Fully equal rows count as one. Returns a row per
    table: table_name, loaded_rows, too_long_rows and conflicting_rows, counted on the
    stored tables. A rerun replaces everything.
    """
    counts = []
    for name in NORMALIZED_TABLES:
        schema, path, aside_path = NORMALIZED_SCHEMAS[name], f"{target}/{name}", f"{target}/{QUARANTINE}/{name}"
        rows = normalize_table(export, name)
        fitting = rows.where(~_too_long(name))
        unique, contested = split_by_key(fitting, name)
        write_table(unique, path)
        conflicting = fitting.join(contested, list(table_keys(name)), "left_semi").select(*rows.columns)
        reasons = [(rows.where(_too_long(name)), TOO_LONG), (conflicting, CONFLICTING)]
        aside = reduce(DataFrame.unionByName, [found.distinct().withColumn("reason", F.lit(why)) for found, why in reasons])
        write_table(aside, aside_path)

        loaded = spark.read.schema(schema).parquet(path).select(F.lit(None).cast("string").alias("reason"))
        outcome = loaded.unionByName(spark.read.schema(aside.schema).parquet(aside_path).select("reason"))
        counts.append(
            outcome.agg(
                F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
                F.count_if(F.col("reason") == TOO_LONG).alias("too_long_rows"),
                F.count_if(F.col("reason") == CONFLICTING).alias("conflicting_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, counts)
