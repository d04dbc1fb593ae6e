"""Plans for packing against the fewest sequences that any plan needs."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dropmart.llm import bpe, packing

CAPACITY = 12


@cache
def fewest_sequences(pieces: tuple[int, ...]) -> int:
    """The least number of sequences, by trying everything that fits around the longest piece."""
    if not pieces:
        return 0

    def rests(room, others, start=0):
        yield others
        for i in range(start, len(others)):
            if others[i] <= room and (i == start or others[i] != others[i - 1]):
                yield from rests(room - others[i], others[:i] + others[i + 1 :], i)

    return 1 + min(fewest_sequences(rest) for rest in set(rests(CAPACITY - pieces[0], pieces[1:])))


def check_plan(histogram, capacity):
    plan = packing.plan_sequences(histogram, capacity)
    placed = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= capacity and times > 0
        placed.update({length: n * times for length, n in Counter(lengths).items()})
    assert placed == Counter({length: n for length, n in histogram.items() if n})
    return sum(times for _, times in plan)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=9))
def test_small_plans_need_the_fewest_sequences(pieces):
    assert check_plan(Counter(pieces), CAPACITY) == fewest_sequences(tuple(sorted(pieces, reverse=True)))


@pytest.mark.parametrize(
    "histogram", [{}, {1: 5_000}, {1500: 10, 1: 20_000}, {2048: 3, 1: 1}, {700: 4, 1: 3_000}, {1025: 9, 1023: 4, 2: 9_000}]
)
def test_many_tiny_pieces_fill_every_gap(histogram):
    total = sum(length * n for length, n in histogram.items())
    most = max(-(-total // 2048), sum(n for length, n in histogram.items() if length > 1024))
    assert check_plan(histogram, 2048) == most


def test_many_lengths_stay_close_to_the_bound():
    lengths = np.random.default_rng(5).lognormal(5.5, 1.1, 20_000).clip(1, 2048).astype(int)
    used = check_plan(Counter(lengths.tolist()), 2048)
    assert used <= -(-int(lengths.sum()) // 2048) + 1


def test_a_table_of_empty_documents_is_packed(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "CAST(NULL AS string) AS text")
    packed = packing.pack(packing.token_pieces(docs, bpe.tokenizer_definition("byte_bpe_50k.json")))
    rows = packed.select("sequence_id", "offset").collect()
    assert len(set(rows)) == 5_000
    assert len({row.sequence_id for row in rows}) == 3
