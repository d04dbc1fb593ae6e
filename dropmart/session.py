"""Session settings for running the jobs on a cluster.

The jobs rely on Spark's adaptive execution: shuffle partitions are coalesced
to an advisory size at runtime, skewed join partitions (a hot store) are
split, and small shuffled sides turn into broadcasts. Set
``spark.sql.shuffle.partitions`` high enough for the largest shuffle (for
about 100 TB of export, a few thousand) and let adaptive execution shrink it
for smaller stages. ``spark.checkpoint.dir`` must name a folder every
executor can reach; the jobs write their intermediate tables there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Streams keep every entity row seen, which must not have to fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configured(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def apply(spark: SparkSession) -> None:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
