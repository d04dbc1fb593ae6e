"""What a new export batch changes in figures that were already reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.operators.marts import DAY_STORE_KEYS
from dropmart.plans.incremental import affected_days, day_rows
from dropmart.sources.storage import materialize, new_run_folder
from dropmart.sources.tables import Tables

SHOWN = ("turnover", "revenue", "orders_created")


def compare_marts(before: DataFrame, after: DataFrame, keys: tuple[str, ...], shown: tuple[str, ...]) -> DataFrame:
    """Rows of two versions of a mart that differ: the keys, ``change`` and the ``shown`` columns of both.

    ``change`` is 'added', 'removed' or 'changed'. NULL keys match each other. Any
    column may make a row count as changed, also one that is not shown.
    """
    b, a = (df.withColumn("present", F.lit(True)).alias(side) for df, side in ((before, "b"), (after, "a")))
    measures = [column for column in before.columns if column not in keys]
    same = reduce(lambda x, y: x & y, [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in measures])
    change = (
        F.when(F.col("b.present").isNull(), "added").when(F.col("a.present").isNull(), "removed").when(~same, "changed")
    )
    joined = a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "full")
    sides = [F.col(f"{side}.{c}").alias(f"{c}_{when}") for c in shown for side, when in (("b", "before"), ("a", "after"))]
    return joined.select(
        *(F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys), change.alias("change"), *sides
    ).where("change IS NOT NULL")


def mart_restatement_report(current: Tables, merged: Tables, batch: DataFrame) -> DataFrame:
    """Store mart rows that merging ``batch`` into ``current`` adds, removes or changes.

    Both versions of the mart are computed only for the days that the batch can change.
    """
    days = materialize(affected_days(current, merged, batch), new_run_folder(batch.sparkSession, "affected-days"))
    return compare_marts(day_rows(current, days), day_rows(merged, days), DAY_STORE_KEYS, SHOWN)
