"""Periodic runs against a direct search at every period."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dropmart.llm import periodic_runs


def direct_runs(words):
    """Every maximal stretch that repeats four times or more, found by comparing at each lag."""
    periods = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end - start + lag >= max(6, 4 * lag):
                periods.setdefault((start, end - start + lag), lag)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in periods.items())


word = st.integers(0, 3)
loop = st.tuples(st.lists(word, min_size=1, max_size=40), st.integers(1, 7)).map(lambda part: part[0] * part[1])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(word, max_size=20) | loop, max_size=5))
def test_runs_equal_a_search_at_every_period(parts):
    words = [word for part in parts for word in part]
    assert periodic_runs.find_runs(np.array(words, np.int64)) == direct_runs(words)


@pytest.mark.parametrize("period", [1, 2, 8, 9, 13, 14, 100, 777, 5000])
def test_one_loop_of_any_period_is_found_exactly(period):
    words = np.concatenate([[-1, -2], np.tile(np.arange(period), 7)[: 6 * period + 1], [-3]])
    assert periodic_runs.find_runs(words) == [(2, 6 * period + 1, period)]


def test_odd_rows_and_clashing_columns(spark):
    loop = "\t".join(["a b c"] * 5)
    long = " ".join(f"w{i % 30_011}" for i in range(150_000))
    rows = [(1, f"x {loop} y"), (1, f"x {loop} y"), (2, None), (3, ""), (4, " \n "), (None, "one two"), (5, long)]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, runs string")
    found = {row.doc_id: row for row in periodic_runs.collapse_runs(docs).collect()}
    assert periodic_runs.collapse_runs(docs).count() == len(rows)
    assert [tuple(run) for run in found[1].runs] == [(1, 15, 3)] and found[1].collapsed == "x a b c y"
    assert all(found[i].runs == [] and found[i].collapsed == "" for i in (2, 3, 4))
    assert found[None].collapsed == "one two"
    # 150,000 words are just under five periods.
    assert [tuple(run) for run in found[5].runs] == [(0, 150_000, 30_011)]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_digests_name_the_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b c b c b c b c b c b c b c b c y d d d d d d"), (2, None)], "doc_id long, text string")
    first, second = periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).orderBy("doc_id").collect()
    # Length 16 over period 2 is 8 times; the stretches of one word repeat 6 times.
    assert first[:6] == (1, 3, 7, 16, 2, 8000)
    assert second[:6] == (2, 0, None, None, None, None)
