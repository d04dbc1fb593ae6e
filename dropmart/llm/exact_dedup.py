"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are equal only if their lengths are, so a length that occurs once settles
its document. Of the rest, only documents whose length and first characters
recur have their whole text hashed. Texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.llm.scratch import stored

PREFIX_CHARACTERS = 256
SLOTS = 1 << 20


def _mark_recurring(rows: DataFrame, key: Column, among: Column, mark: str) -> DataFrame:
    """Add the boolean ``mark``: whether ``key`` may recur among the rows where ``among`` holds.

    Keys are folded into a fixed number of slots, which bounds the broadcast
    table at any input size. Keys that share a slot are only hashed needlessly.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    recurring = rows.where(among).groupBy(slot.alias("_slot")).count().where("count > 1")
    recurring = stored(recurring.select("_slot", F.lit(True).alias("_recurs")), "recurring-slots")
    marked = rows.join(F.broadcast(recurring), slot == F.col("_slot"), "left")
    return marked.withColumn(mark, among & F.coalesce("_recurs", F.lit(False))).drop("_slot", "_recurs")


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: dict[str, Column] | None = None
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Of documents with equal text, the one with the largest id is kept. A NULL
    text counts as empty. A NULL id loses to any other. Repeated rows of one id
    are members of their group and are kept or dropped together.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    carried = [column.alias(name) for name, column in (carry or {}).items()]
    rows = docs.select(F.col(id_column).alias("_id"), text.alias("_text"), *carried)
    rows = _mark_recurring(rows, F.octet_length("_text"), F.lit(True), "_same_length")
    prefix = F.struct(F.octet_length("_text"), F.substring("_text", 1, PREFIX_CHARACTERS))
    rows = _mark_recurring(rows, prefix, F.col("_same_length"), "_same_prefix")
    full = F.when(F.col("_same_prefix"), F.sha2("_text", 256))
    rows = stored(rows.select("_id", full.alias("_full"), *(carry or {})), "document-hashes")

    groups = rows.where("_full IS NOT NULL").groupBy("_full").agg(F.max("_id").alias("_last"), F.count("*").alias("_n"))
    groups = stored(groups.where("_n > 1"), "duplicate-groups")
    alone = rows.where("_full IS NULL").withColumns({"_last": F.col("_id"), "_n": F.lit(1).cast("long")})
    shared = rows.where("_full IS NOT NULL").join(groups, "_full", "left")
    found = shared.unionByName(alone)
    keep = F.when(F.col("_n") > 1, F.col("_last")).otherwise(F.col("_id"))
    return found.select(
        F.col("_id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"),
        *(carry or {}),
    )
