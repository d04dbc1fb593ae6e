"""Customer accounts that belong together because they share phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.sources.storage import materialize, new_run_folder


def _step(links: DataFrame, spark: SparkSession, larger: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest of them and itself, written to the shared folder.

    ``larger`` moves only neighbours above the node; the other kind of step moves those below
    it and the node itself. Alternating both keeps all groups connected and ends with every
    group as a star around its smallest node.
    """
    if larger:
        both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        around = both.groupBy(F.col("low").alias("node")).agg(F.min("high").alias("least"))
        around = around.select("node", F.least("node", "least").alias("least"))
        moved = both.join(around, F.col("low") == F.col("node")).where("high > node").select("least", F.col("high").alias("node"))
    else:
        around = links.groupBy("high").agg(F.min("low").alias("least"))
        joined = links.join(around, "high")
        moved = joined.select("least", F.col("low").alias("node")).unionByName(joined.select("least", F.col("high").alias("node")))
    found = moved.where("least != node").select(F.col("least").alias("low"), F.col("node").alias("high")).distinct()
    return materialize(found, new_run_folder(spark, "customer-links"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(low, high): each node above the smallest of its connected group, with that smallest one.

    ``links`` holds pairs with ``low`` < ``high``. The number of rounds grows with the
    logarithm of the longest chain.
    """
    spark = links.sparkSession
    links, before = materialize(links.distinct(), new_run_folder(spark, "customer-links")), None
    while True:
        links = _step(_step(links, spark, larger=True), spark, larger=False)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state


def linked_customers(users: DataFrame) -> DataFrame:
    """(user_id, group_id, group_users) of the customers who share a phone, directly or through others.

    Phones are compared by their digits. A phone without digits links nobody. A group's
    id is its smallest user_id.
    """
    phones = users.select("user_id", F.regexp_replace("user_phone", "[^0-9]", "").alias("digits"))
    phones = phones.where("user_id IS NOT NULL AND digits != ''")
    # All users of a phone are linked to its smallest one, not to each other.
    first = phones.groupBy("digits").agg(F.min("user_id").alias("low"), F.max("user_id").alias("last")).where("low < last")
    links = phones.join(first.drop("last"), "digits").where("user_id > low").select("low", F.col("user_id").alias("high"))
    stars = smallest_reachable(links)
    sizes = stars.groupBy("low").agg((F.count("*") + 1).alias("group_users"))
    members = stars.select("low", F.col("high").alias("user_id")).unionByName(sizes.select("low", F.col("low").alias("user_id")))
    return members.join(sizes, "low").select("user_id", F.col("low").alias("group_id"), "group_users")
