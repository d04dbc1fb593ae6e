"""The corpus queries against their SQL and against plain Python on the small tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from dropmart.llm import expected_sql, queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data folder")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in rows}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_documents, expected_sql.EXACT_DUPLICATE_DOCUMENTS),
        (queries.archived_pages, expected_sql.ARCHIVED_PAGES),
        (queries.nearest_embeddings, expected_sql.NEAREST_EMBEDDINGS),
    ],
)
def test_query_matches_sql(spark, folder, query, sql):
    con = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.sql(sql)
    got = query(spark, folder)
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(want.fetchall())


def test_encoding_equals_the_tokenizers_library(spark, folder, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for doc_id, text in documents.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want.add((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert set(map(tuple, queries.encoded_documents(spark, folder).collect())) == want


def test_packing_covers_all_tokens_without_gaps(spark, folder, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_documents(spark, folder).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert pieces.keys() == documents.keys()
    for doc_id, text in documents.items():
        ids, start = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4"), 0
        for number, row in enumerate(sorted(pieces[doc_id], key=lambda row: row.piece)):
            assert (row.piece, row.start) == (number, start)
            assert row.ids_crc32 == zlib.crc32(ids[start : start + row.length].tobytes())
            assert row.length == 2048 or number == 0
            start += row.length
        assert start == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    # One sequence above the least possible number is allowed for.
    assert len(sequences) <= -(-sum(row.length for row in rows) // 2048) + 1
