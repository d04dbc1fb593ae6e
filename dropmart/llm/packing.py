"""Packing of tokenized documents into training sequences of a fixed length.

How many pieces have which length fully describes the packing problem, and there
are no more lengths than a sequence has tokens. So the plan is made on this small
histogram, by bin completion, and applies to any number of documents. Spark then
ranks the pieces of each length and deals them out to the planned places.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dropmart.llm import word_caches
from dropmart.llm.bpe import byte_level, plain_words
from dropmart.llm.scratch import stored

KEPT_CHUNKS = 1_000_000
WIDE_SPACE = re.compile(r"\s\s")


class _Chunks(dict):
    """The ids of chunks of text after ``lead``, each encoded when first looked up."""

    def __init__(self, tokenizer: Tokenizer, lead: str) -> None:
        super().__init__()
        self.tokenizer, self.model, self.lead = tokenizer, tokenizer.model, lead

    def __missing__(self, chunk: str) -> bytes:
        words = plain_words(chunk)
        if words:
            words[0] = self.lead + words[0]
            ids = [token.id for word in words for token in self.model.tokenize(byte_level(word))]
        else:
            ids = self.tokenizer.encode(self.lead + chunk, add_special_tokens=False).ids
        self[chunk] = encoded = np.array(ids, dtype="<u4").tobytes()
        return encoded


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer and remembers the ids of recurring chunks.

    Such a tokenizer always starts a new word at a single white-space character between
    two others. A space goes with the word after it and a line break is a word of
    its own, so the parts between them can be encoded apart.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.first, self.later = _Chunks(self.tokenizer, ""), _Chunks(self.tokenizer, " ")

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if WIDE_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        for chunks in (self.first, self.later):
            if len(chunks) > KEPT_CHUNKS:
                chunks.clear()
        return self.first["\n"].join(map(self._line, text.split("\n")))

    def _line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


_encoders: dict[str, ChunkEncoder] = {}


def _shared_encoder(definition: str) -> ChunkEncoder:
    if definition not in _encoders:
        _encoders[definition] = ChunkEncoder(definition)
    encoder = _encoders[definition]
    word_caches.only(encoder.first, encoder.later)
    return encoder


def cut(length: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: itself if it fits, else full pieces after a first one that may be shorter."""
    full, first = divmod(length, capacity)
    return [first] * (first > 0) + [capacity] * full


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id_column, piece, start, length, ids_crc32)`` for each piece of each tokenized document.

    Every document ends with ``end_id``, so an empty or NULL text has one piece of
    length 1. ``start`` counts the document's ids before the piece.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shared_encoder(shipped.value)
        for batch in batches:
            rows, origin = [], []
            for at, text in enumerate(batch.column(1)):
                ids, start = encoder.encode(text.as_py() or "") + end, 0
                for piece, length in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    origin.append(at)
                    start += length
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            names = ["id", "piece", "start", "length", "ids_crc32"]
            values = [pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])]
            yield pa.record_batch([batch.column(0).take(pa.array(origin, pa.int64())), *values], names=names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    fields = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(pieces, fields).withColumnRenamed("id", id_column)


def fillings(counts: dict[int, int], room: int, effort: int = 2000) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill ``room``: ``(waste, lengths)`` from least to most waste.

    The first one tried is the best fit: always the longest piece that still fits, as
    often as it does. Each step settles one length, first with all copies that fit and
    later with fewer. A branch is cut if all shorter pieces together can't beat the
    least waste so far, and the search ends at a perfect filling or after ``effort`` steps.
    """
    lengths = sorted(counts)
    below = np.cumsum([0] + [length * counts[length] for length in lengths]).tolist()
    found: list[tuple[int, tuple[tuple[int, int], ...]]] = []
    least = room + 1
    # Room left, how many lengths may still be used, and the most copies of the longest of them.
    stack: list[tuple[int, int, int, tuple[tuple[int, int], ...]]] = [(room, len(lengths), room, ())]
    while stack and effort and least:
        effort -= 1
        left, top, most, chosen = stack.pop()
        at = bisect_right(lengths, left, hi=top) - 1
        if at < 0:
            if left < least or (left == least and len(found) < 8):
                least = left
                found.append((left, chosen))
            continue
        length = lengths[at]
        copies = min(counts[length], left // length, most if at == top - 1 else room)
        if copies and left - below[at] - (copies - 1) * length < least:
            stack.append((left, at + 1, copies - 1, chosen))
        stack.append((left - copies * length, at, room, (*chosen, (length, copies)) if copies else chosen))
    return sorted((waste, tuple(length for length, copies in chosen for _ in range(copies))) for waste, chosen in found)


def plan_sequences(histogram: dict[int, int], capacity: int, effort: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in a sequence, number of such sequences)`` for all pieces of ``histogram``, in few sequences.

    Bin completion: the longest piece left gets the filling with the least waste,
    as often as the counts allow. Where every filling wastes room, the others are
    tried as well, unless even perfect fillings of the rest couldn't beat the best
    plan so far. The first dive gives a full plan, the best fit; ``effort`` bounds all steps after it.
    """
    counts = {length: n for length, n in histogram.items() if n}
    left = sum(length * count for length, count in counts.items())
    enough, used, fewest = -(-left // capacity), 0, None
    best: list[tuple[tuple[int, ...], int]] = []
    chosen: list[tuple[tuple[int, ...], int]] = []

    def completions() -> Iterator[tuple[int, ...]]:
        """The sequences to try next around the longest piece left, none where the plan can't get better."""
        if not counts or (fewest is not None and used - (-left // capacity) >= fewest):
            return iter(())
        longest = max(counts)
        others = {length: n - (length == longest) for length, n in counts.items() if n > (length == longest)}
        options = fillings(others, capacity - longest)
        return iter([(longest, *filling) for _, filling in (options[:1] if options[0][0] == 0 else options)])

    levels = [completions()]
    while levels and (fewest is None or (effort > 0 and fewest > enough)):
        effort -= fewest is not None
        lengths = next(levels[-1], None)
        if lengths is None:
            levels.pop()
            if chosen:
                lengths, times = chosen.pop()
                for length in lengths:
                    counts[length] = counts.get(length, 0) + times
                used, left = used - times, left + times * sum(lengths)
            continue
        need = Counter(lengths)
        times = min(counts[length] // n for length, n in need.items())
        for length, n in need.items():
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
        used, left = used + times, left - times * sum(lengths)
        chosen.append((lengths, times))
        if not counts and (fewest is None or used < fewest):
            fewest, best = used, chosen.copy()
        levels.append(completions())
    return best


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by the rank at which each stretch of places starts."""
    taken: Counter = Counter()
    rows, first = [], 0
    for lengths, times in plan:
        offset = 0
        for length, copies in Counter(lengths).items():
            rows.append((length, taken[length], first, copies, offset))
            taken[length] += copies * times
            offset += copies * length
        first += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "copies", "offset"), table, strict=True))


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed without gaps into few sequences of ``capacity`` tokens.

    ``length`` must be from 1 to ``capacity``. Pieces of one length are ranked by
    hash bucket and then by ``order``, so that a common length is spread over many tasks.
    """
    pieces = stored(pieces, "pieces")
    buckets = max(1, isqrt(pieces.count()))
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = stored(pieces.groupBy("length", "_bucket").count(), "piece-counts")
    histogram = {row[0]: row[1] for row in sizes.groupBy("length").agg(F.sum("count")).collect()}
    places = _places(plan_sequences(histogram, capacity))

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order)) - 1
    ranked = pieces.withColumn("_within", within).join(starts, ["length", "_bucket"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        at, sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        for one in np.unique(length):
            rows = np.nonzero(length == one)[0]
            low, high = np.searchsorted(places["length"], [one, one + 1])
            at = low + np.searchsorted(places["rank"][low:high], rank[rows], side="right") - 1
            local, copies = rank[rows] - places["rank"][at], places["copies"][at]
            sequence[rows] = places["sequence"][at] + local // copies
            offset[rows] = places["offset"][at] + local % copies * one
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_within")))
    kept = [column for column in pieces.columns if column != "_bucket"]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")
