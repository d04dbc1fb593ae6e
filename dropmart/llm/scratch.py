"""Intermediate tables in the cluster's shared folder, and bounded samples.

A stored table cuts lineage: later jobs reread files that every executor can
reach, so a lost executor costs only its running tasks. The folders belong to
the run that made them and are removed when its JVM ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.sources.storage import materialize, new_run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def claim_folder(spark: SparkSession, path: str) -> None:
    """Have Hadoop remove ``path``, which this run has just made, when the session's JVM ends."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table stored at ``path``. Spark removes its shuffle files as soon as it is written."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table = materialize(df, path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    claim_folder(spark, path)
    return table


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored table."""
    return _written(df, new_run_folder(df.sparkSession, purpose))


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored``, whose tables are removed at the end of the ``with`` block."""
    made = []

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        made.append(new_run_folder(spark, purpose))
        return _written(df, made[-1])

    try:
        yield stored
    finally:
        for path in made:
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def hashed_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows, spread evenly by the hash of ``key``, and never more than twice as many.

    Which rows are taken depends on the data alone. Each task hands on only its share.
    """
    stride = max(1, df.count() // rows)
    return df.where(F.pmod(F.xxhash64(*key), F.lit(stride)) == 0).limit(2 * rows)
