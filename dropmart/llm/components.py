"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., 2014) rewire every
node to the smallest node it can reach. Each step is a grouped minimum and a
join; no component, however large, is gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.llm.scratch import stored


def _with_minimum(links: DataFrame) -> DataFrame:
    """Links with ``low``, the smallest neighbour of ``a`` (or ``a`` itself).

    The minima are stored first, so that both join sides are shuffled afresh
    and adaptive execution can split a node holding much of the graph.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(stored(low, "component-minima"), "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = _with_minimum(down)
    moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
    return joined.select(moved.alias("a"), F.col("low").alias("b"))


def _state(links: DataFrame) -> tuple:
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) per node that is not its component's smallest.

    ``links`` has two columns of one orderable type. NULL ends and links of a
    node to itself are ignored; repeated links count once. No links give no rows.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = stored(links.distinct(), "component-links")
    before = _state(links)
    while before[0]:
        links = stored(_large_star(links).distinct(), "component-links")
        links = stored(_small_star(links).where("a != b").distinct(), "component-links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
