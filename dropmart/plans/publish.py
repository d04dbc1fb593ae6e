"""Publish both marts in one step.

Every refresh writes both marts to folders of a new version. Readers look up the
published version first, so they keep the old marts until one small file names
the new version, and then get both new ones. A refresh that stops before that
leaves no trace for readers, and its rerun replaces what it wrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dropmart.plans.jobs import read_mart, write_marts
from dropmart.schemas import MART_TABLES
from dropmart.sources.tables import Tables

PUBLISHED_SCHEMA = "version bigint"


def published_version(spark: SparkSession, target: str) -> int:
    """The version that readers see; 0 before the first one."""
    try:
        versions = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{target}/published")
    except AnalysisException:  # the folder comes with the first version
        return 0
    return versions.agg({"version": "max"}).first()[0] or 0


def version_folder(target: str, version: int) -> str:
    return f"{target}/versions/{version}"


def write_next_version(spark: SparkSession, tables: Tables, target: str) -> int:
    """Write both marts beside the published ones and return their version, which nobody reads yet."""
    version = published_version(spark, target) + 1
    write_marts(tables, version_folder(target, version))
    return version


def publish_version(spark: SparkSession, target: str, version: int) -> None:
    """Let readers see a version. Its number arrives in one file, which Spark's committer renames into place."""
    spark.createDataFrame([(version,)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/published")


def refresh_published_marts(spark: SparkSession, tables: Tables, target: str) -> int:
    """Build both marts from ``tables`` and publish them together; returns the version.

    One refresh may run at a time. Earlier versions stay for readers that have already
    opened them, and can be deleted once those are done.
    """
    version = write_next_version(spark, tables, target)
    publish_version(spark, target, version)
    return version


def read_published_marts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """``mart_orders`` and ``mart_items`` by name, both of the same published version."""
    version = published_version(spark, target)
    if not version:
        raise ValueError(f"no marts have been published under {target}")
    folder = version_folder(target, version)
    return {name: read_mart(spark, f"{folder}/{name}", name) for name in MART_TABLES}
