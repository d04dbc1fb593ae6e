"""The search for like lines against comparing all pairs. The lines are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from dropmart.llm.line_dedup import (
    MIN_WORDS,
    drop_repeated_lines,
    edit_similarity,
    have_neighbours,
    line_rows,
    shared_hashes,
    word_hashes,
    word_parities,
)


def test_every_line_with_a_neighbour_of_its_key_is_found():
    random = np.random.default_rng(0)
    parities = random.integers(0, 2**63, 500, dtype=np.uint64)
    masks = random.integers(0, 2**63, (2, 500), dtype=np.uint64)
    parities = np.concatenate([parities, parities ^ (masks[0] & masks[1])])
    keys = np.tile(random.integers(0, 100, 500), 2)
    # Of 50 words, 10 may differ, each in two bits.
    close = (np.bitwise_count(parities[:, None] ^ parities[None]) <= 20) & (keys[:, None] == keys[None])
    assert (have_neighbours(parities[:, None], keys, np.full(1000, 50), 0.8) == (close.sum(axis=1) > 1)).all()


@pytest.mark.parametrize("size", [5, 8, 10, 15, 16, 27, 60, 100])
def test_lines_with_a_fifth_of_their_words_replaced_meet(size):
    random, met = np.random.default_rng(size), 0
    for trial in range(200):
        words = [f"w{trial}x{''.join(chr(97 + int(d)) for d in str(i))}" for i in range(size)]
        changed = list(words)
        for at in random.choice(size, size // 5, replace=False):
            changed[at] = f"other{words[at]}"
        assert edit_similarity(words, changed) >= 0.8
        (one,), (two,) = (line_rows(" ".join(line), shared_hashes(), MIN_WORDS) for line in (words, changed))
        hashes = np.array([*word_hashes(" ".join(words)), *word_hashes(" ".join(changed))], np.uint64)
        near = have_neighbours(word_parities(hashes, np.array([size, size])), np.zeros(2), np.array([size, size]), 0.8)
        met += bool(set(one[4]) & set(two[4])) and near.all()
    assert met == 200


def test_like_lines_with_far_apart_simhashes_are_one_group(spark):
    random, rows, far = np.random.default_rng(1), [], 0
    for trial in range(3000):
        words = [f"t{chr(97 + trial % 26)}{''.join(map(chr, random.integers(97, 123, 8)))}" for _ in range(10)]
        changed = [f"other{word}" if at in (3, 7) else word for at, word in enumerate(words)]
        (one,), (two,) = (line_rows(" ".join(line), shared_hashes(), MIN_WORDS) for line in (words, changed))
        if (one[3] ^ two[3]).bit_count() > 20:
            far += 1
            rows += [(2 * trial, " ".join(words)), (2 * trial + 1, " ".join(changed))]
    assert far > 3
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((row["text"] == "") == (row["doc_id"] % 2 == 1) for row in found)


def test_edit_similarity_counts_changed_words():
    assert edit_similarity("a b c d e".split(), "a b x d e".split()) == 0.8
    assert edit_similarity([], []) == 1.0
    assert edit_similarity(["a"], []) == 0.0


def test_long_lines_meet_however_their_changed_words_lie():
    """Every fifth word differs, so that few runs of words are the same in both lines."""
    hashes, letters = shared_hashes(), str.maketrans("0123456789", "abcdefghij")
    for trial in range(100):
        words = [f"t{trial}x{i}".translate(letters) for i in range(100)]
        changed = [f"other{word}" if i % 5 == 4 else word for i, word in enumerate(words)]
        (one,), (two,) = (line_rows(" ".join(line), hashes, MIN_WORDS) for line in (words, changed))
        assert set(one[4]) & set(two[4])
