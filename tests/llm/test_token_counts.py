"""Token counts against the library that the model file belongs to."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dropmart.llm import queries, token_counts

MODEL = token_counts.tokenizer_model("piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_proto=MODEL)

part = st.sampled_from([" ", "  ", "▁", "\n", "\t", "\0", "the", "ing", "<s>", "</s>", "<0x0A>", "é", "日本", "𝒳", "1000", "...."])


@settings(max_examples=500, deadline=None)
@given(st.lists(part | st.text(max_size=8), max_size=12).map("".join))
def test_counts_equal_the_library(text):
    assert token_counts.shared_counter(MODEL).count(text) == len(LIBRARY.encode(text))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents_are_counted_whole(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} data folder")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = set()
    for doc_id, text in rows:
        tokens = len(LIBRARY.encode(text or ""))
        want.add((doc_id, len((text or "").encode()), tokens, tokens > 4096))
    assert set(map(tuple, queries.document_token_counts(spark, folder).collect())) == want


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "x" * 50_000), (3, " ")]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, n_bytes string")
    got = sorted(map(tuple, token_counts.token_counts(docs, MODEL, limit=1).collect()), key=repr)
    long = len(LIBRARY.encode("x" * 50_000))
    assert got == sorted([(1, 0, 0, False), (2, 0, 0, False), (2, 0, 0, False), (None, 50_000, long, True), (3, 1, 1, False)], key=repr)
    assert token_counts.token_counts(docs.limit(0), MODEL, limit=1).count() == 0
