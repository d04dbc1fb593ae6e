"""Parquet storage: full replacement of tables and counts read back from storage.

Jobs write to a location the caller names. Every write replaces the whole
table (static overwrite), so a rerun never accumulates rows and no partition
of an earlier run survives. Files are published by Spark's output committer
only when a job commits; while a table is being replaced, readers see it empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    SparkContext). Jobs never fall back to a machine-local folder, which
    executors on other hosts could not see.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder all executors share")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder for one run."""
    return f"{shared_folder(spark)}/dropmart/{purpose}-{uuid.uuid4().hex}"


def _clustered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    # Gathers each partition's rows into few files, and splits partitions too large for one task.
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` with ``df`` (all partitions, not only new ones)."""
    if partition_by:
        df = _clustered(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table, cutting its lineage.

    Later plans read the stored files instead of recomputing ``df`` or
    holding on to the tables it was derived from.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        _clustered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def row_counts(spark: SparkSession, tables: dict[str, str], schemas: dict | None = None) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` read back from storage.

    The counts of all tables run as one Spark job over a union of per-table
    global aggregates.
    """
    frames = []
    for name, path in tables.items():
        reader = spark.read
        if schemas and name in schemas:
            reader = reader.schema(schemas[name])
        frames.append(
            reader.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
