"""Near-duplicate groups of SimHash fingerprints, found with vantage-point trees.

Fingerprints that differ in at most ``2r + 1`` of 64 bits differ in at most r bits
in one 32-bit half. So each half is a metric space of its own, in which all
pairs within the small radius r are sought. A vantage-point tree divides the
space by Hamming distance from chosen points. By the triangle inequality only
fingerprints less than r from a boundary belong to both of its sides; all others
go to one shard. Pairs in a shard are checked exactly over all 64 bits.

The upper tree is planned on a bounded sample, which affects only how evenly the
shards are filled. Inside a shard the same division goes on in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.llm.components import connected_components
from dropmart.llm.scratch import hashed_sample, stored
from dropmart.llm.simhash import fingerprints

PLAN_SAMPLE = 1 << 16
SHARD_ROWS = 4096
COMPARED_ROWS = 512
VANTAGE_TRIALS = 8


@dataclass
class Node:
    """Points within ``limit`` of ``vantage`` lie in ``inner``, the others in ``outer``; a leaf has a ``shard`` only."""

    shard: int = -1
    vantage: int = 0
    limit: int = 0
    inner: Node | None = None
    outer: Node | None = None


def _distance(points: np.ndarray, other) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(other))


def _best_division(points: np.ndarray, radius: int) -> tuple[int, int, int]:
    """The vantage point and limit whose larger side is smallest, and that side's size."""
    best = (0, 0, len(points))
    for at in np.linspace(0, len(points) - 1, VANTAGE_TRIALS).astype(int):
        distance = _distance(points, points[at])
        limit = int(np.median(distance))
        for cut in (limit - 1, limit):
            larger = max(int((distance <= cut).sum()), int((distance > cut - radius).sum()))
            if larger < best[2]:
                best = (int(points[at]), cut, larger)
    return best


def _sides(points: np.ndarray, vantage: int, limit: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the two sides. Any two points within ``radius`` of each other share one."""
    distance = _distance(points, vantage).astype(np.int16)
    return distance <= limit, distance > limit - radius


def plan_tree(points: np.ndarray, radius: int, leaf_points: int) -> tuple[Node, int]:
    """A tree over sampled ``points`` and its number of shards.

    Points too dense to divide, so that most would belong to both sides, stay together.
    """
    root, shards = Node(), 0
    open_nodes = [(root, points)]
    while open_nodes:
        node, held = open_nodes.pop()
        vantage, limit, larger = _best_division(held, radius) if len(held) > leaf_points else (0, 0, len(held))
        if larger >= 0.85 * len(held):
            node.shard, shards = shards, shards + 1
            continue
        node.vantage, node.limit, node.inner, node.outer = vantage, limit, Node(), Node()
        inner, outer = _sides(held, vantage, limit, radius)
        open_nodes += [(node.inner, held[inner]), (node.outer, held[outer])]
    return root, shards


def route(root: Node, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the positions of the points that belong to it."""
    open_nodes = [(root, np.arange(len(points)))]
    while open_nodes:
        node, held = open_nodes.pop()
        if not len(held):
            continue
        if node.inner is None:
            yield node.shard, held
            continue
        inner, outer = _sides(points[held], node.vantage, node.limit, radius)
        open_nodes += [(node.inner, held[inner]), (node.outer, held[outer])]


def _merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions one label, the smallest position in their group."""
    while True:
        a, b = label[left], label[right]
        open_links = a != b
        if not open_links.any():
            return
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def link_shard(prints: np.ndarray, half_shift: int, max_bits: int) -> np.ndarray:
    """For each fingerprint of a shard, the position of the first one it is linked to, directly or by a chain.

    Memory is bounded by ``COMPARED_ROWS`` times the shard's rows, however many pairs are close.
    """
    label, radius = np.arange(len(prints)), max_bits // 2
    halves = (prints >> np.uint64(half_shift)) & np.uint64(0xFFFFFFFF)
    root, _ = plan_tree(halves, radius, COMPARED_ROWS)
    for _, held in route(root, halves, radius):
        group = prints[held]
        for at in range(0, len(group), COMPARED_ROWS):
            block = group[at : at + COMPARED_ROWS]
            near = np.bitwise_count(block[:, None] ^ group[None, at:]) <= max_bits
            left, right = np.nonzero(near)
            _merge(label, held[at + left], held[at + right])
    return label


def link_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at ``max_bits`` or fewer differing bits into their groups.

    ``distinct`` has one long column without repeats. Within a shard each
    fingerprint is linked to its group's first one, so links never outnumber
    the shard's rows.
    """
    sample = hashed_sample(distinct, PLAN_SAMPLE, "fingerprint").collect()
    sampled = np.array([row[0] for row in sample], dtype=np.int64).view(np.uint64)
    radius, leaf_points = max_bits // 2, max(16, SHARD_ROWS * len(sampled) // max(1, distinct.count()))
    trees = {
        shift: plan_tree((sampled >> np.uint64(shift)) & np.uint64(0xFFFFFFFF), radius, leaf_points)[0]
        for shift in (0, 32)
    }

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            for shift, tree in trees.items():
                halves = (prints.view(np.uint64) >> np.uint64(shift)) & np.uint64(0xFFFFFFFF)
                for shard, held in route(tree, halves, radius):
                    yield pd.DataFrame({"half": shift, "shard": shard, "fingerprint": prints[held]})

    def linked(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        prints = shard["fingerprint"].to_numpy()
        first = prints[link_shard(prints.view(np.uint64), int(key[0]), max_bits)]
        moved = first != prints
        return pd.DataFrame({"a": prints[moved], "b": first[moved]})

    shards = distinct.mapInPandas(spread, "half int, shard int, fingerprint long")
    return shards.groupBy("half", "shard").applyInPandas(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: its id, its ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that a chain of links reaches. Texts
    without words have fingerprint zero and are linked like any others. Repeated
    rows give repeated rows. NULL ids take part, but name no component unless
    a component has no other id.
    """
    prints = stored(fingerprints(docs, id_column, text_column, words_per_shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("_first")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_root")
    )
    rooted = stored(rooted, "fingerprint-groups")
    smallest = stored(rooted.groupBy("_root").agg(F.min("_first").alias("component_id")), "group-ids")
    named = stored(rooted.join(smallest, "_root").select("fingerprint", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents whose id names their component, with all their columns: one of each group of near copies."""
    found = near_duplicates(docs, id_column, text_column)
    kept = found.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("_kept"))
    kept = stored(kept.distinct(), "kept-documents")
    return docs.join(kept, docs[id_column].eqNullSafe(kept["_kept"]), "left_semi")
