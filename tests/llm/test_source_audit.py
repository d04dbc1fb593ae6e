"""The source audit against the same figures computed term by term in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dropmart.llm import queries, source_audit
from dropmart.llm.transducer import compile_keys

TERMS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@given(st.sets(st.binary(max_size=5)), st.binary(max_size=5))
def test_transducer_ranks_its_keys_in_byte_order(keys, other):
    ordered = sorted(keys)
    table = compile_keys(ordered)
    assert [table.ordinal(key) for key in ordered] == list(range(len(ordered)))
    assert [table.key(i) for i in range(len(ordered))] == ordered
    assert (table.ordinal(other) is not None) == (other in keys)


def test_transducer_shares_endings():
    table = compile_keys(sorted(start + b"ation" for start in (b"n", b"st", b"rel", b"cre")))
    assert len(table.final) < 15


def plain_audit(docs, top):
    """All rows of the audit of (lang, source, text) documents."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [term.translate(LOWER) for term in TERMS.findall(text)]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    rows = []
    for lang, seen in documents.items():
        kept = [term for term, n in seen.items() if n >= 3]

        def shares(count):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        p = {source: shares(count) for (of, source), count in counts.items() if of == lang}
        q = shares(sum((count for (of, _), count in counts.items() if of == lang), Counter()))
        for source, own in p.items():
            pairs = [(-sum((own[t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in p if o != source]
            more = [t for t in kept if counts[lang, source][t] and own[t] > q[t]]
            terms = [(-((own[t] - q[t]) ** 2 // q[t]), t.encode()) for t in more]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return Counter(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_query_equals_plain_audit(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} data folder")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
    want = plain_audit([[value or "" for value in row] for row in rows], top=200)
    assert Counter(map(tuple, queries.audited_sources(spark, folder).collect())) == want


ROWS = [
    ("en", "a", "Tea and bread, tea and butter"),
    ("en", "a", "tea and Ärger"),
    ("en", "b", "bread and tea"),
    ("en", "b", "bread and bread"),
    ("en", None, "zebra"),
    ("en", "c", None),
    ("en\0x", "a", "and tea"),
    (None, "a", "one"),
    (None, "b", "two"),
    ("de", "a", "tee " * 30_000),
    ("de", "a", "tee"),
    ("de", "a", "tee"),
]


def test_passes_and_tiles_change_nothing(spark, monkeypatch):
    """Made-up rows with NULLs and repeats, with every limit so small that all ways of splitting the work are taken."""
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 2)
    monkeypatch.setattr(source_audit, "ORDINALS_AT_ONCE", 1)
    monkeypatch.setattr(source_audit, "SOURCES_AT_ONCE", 2)
    docs = spark.createDataFrame([(*row, "other") for row in ROWS], "lang string, source string, text string, ordinal string")
    want = plain_audit([[value or "" for value in row] for row in ROWS], top=1)
    assert Counter(map(tuple, source_audit.audit_sources(docs, top=1, loaded_bytes=1).collect())) == want
    assert source_audit.audit_sources(docs.limit(0)).count() == 0
