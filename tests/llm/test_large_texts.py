"""Texts as large as what is worked on at once. They are made up for the tests."""

from __future__ import annotations

from dropmart.llm.line_dedup import CHUNK_WORDS, drop_repeated_lines


def test_a_last_text_that_fills_a_chunk_keeps_one_of_its_repeated_lines(spark):
    line = "the same five words again"
    text = "\n".join([line] * (6 * CHUNK_WORDS // len(line) + 1))
    (row,) = drop_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row["text"] == line
