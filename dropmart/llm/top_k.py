"""Exact search for the vectors with the largest inner products, by an impact-ordered index.

Vectors are dealt into shards. A shard lists, per dimension, its vectors in
segments of near-equal component. A query reads segments in descending order of
what they add to a score, and keeps a lower bound per vector. It stops when the
bounds prove that all but a few vectors can't be among the best; those few are
scored exactly, so results never depend on when it stops.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.llm.scratch import stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
SEGMENTS = 16
RESCORED_SHARE = 0.03


class ImpactIndex:
    """Posting segments of integer ``vectors`` (one per row), each with its smallest and largest component."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        count, dimensions = vectors.shape
        self.postings = np.argsort(vectors, axis=0, kind="stable").T.copy()
        cuts = np.unique(np.linspace(0, count, SEGMENTS + 1).astype(int))
        self.starts, self.ends = cuts[:-1], cuts[1:]
        ordered = np.take_along_axis(vectors.T, self.postings, axis=1)
        self.low, self.high = ordered[:, self.starts], ordered[:, self.ends - 1]
        self.dimensions = np.repeat(np.arange(dimensions), len(self.starts))

    def search(self, query: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
        """Positions of all vectors that may be among the ``k`` best of ``query``, without those in the mask ``own``."""
        count, dimensions = self.vectors.shape
        if count <= k or not dimensions:
            return np.nonzero(~own)[0]
        ends = np.stack([query[:, None] * self.low, query[:, None] * self.high])
        least, most = ends.min(axis=0), ends.max(axis=0)
        floor = least.min(axis=1, keepdims=True)
        least, most = least - floor, most - floor
        order = np.argsort(-most, axis=None, kind="stable")
        bound = np.where(own, -1, 0).astype(np.int64)
        unread, spread = most.copy(), np.zeros(dimensions, dtype=np.int64)
        for at in range(0, len(order), dimensions):
            read = order[at : at + dimensions]
            rows, columns = np.unravel_index(read, most.shape)
            found = [self.postings[d, self.starts[s] : self.ends[s]] for d, s in zip(rows, columns, strict=True)]
            gains = np.repeat(least[rows, columns], self.ends[columns] - self.starts[columns])
            bound += np.bincount(np.concatenate(found), gains, count).astype(np.int64)
            unread[rows, columns] = 0
            np.maximum.at(spread, rows, (most - least)[rows, columns])
            # A vector gains at most this beyond its lower bound, whether its segment of a dimension was read or not.
            slack = int(np.maximum(unread.max(axis=1), spread).sum())
            bound[own] = -1 - slack
            kth = max(0, int(np.partition(bound, -k)[-k]))
            possible = (bound + slack >= kth) & ~own
            if possible.sum() <= max(k, RESCORED_SHARE * count):
                break
        return np.nonzero(possible)[0]


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; NULL if the vector or a component is NULL or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    held = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(held, vectors, strict=True):
        row[: len(vector)] = vector
    return held


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best ``vectors`` of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and an array ``values`` of integers. A query's own
    id is not among its results, and ties go to the smaller id. Rows with a NULL id or array
    take no part, and shorter vectors count as ending in zeros. Of repeated rows each is a result of its own.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("values").cast("array<long>").alias("values")]
    vectors = stored(vectors.select(*columns).dropna(), "vectors")
    queries = stored(queries.select(*columns).dropna(), "queries")
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def best(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(candidates) and len(asked):
            width = max(candidates["values"].map(len).max(), asked["values"].map(len).max())
            index, ids = ImpactIndex(_matrix(candidates["values"], width)), candidates["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"], _matrix(asked["values"], width), strict=True):
                possible = index.search(query, k, ids == query_id)
                scores = index.vectors[possible] @ query
                first = np.lexsort((ids[possible], -scores))[:k]
                results.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[possible][first], "score": scores[first]}))
        return pd.concat(results) if results else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def dealt(rows: DataFrame, own: str, parts: int, other: str, times: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", "values"), F.lit(parts)).cast("int").alias(own)
        return rows.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    left = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInPandas(best, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
