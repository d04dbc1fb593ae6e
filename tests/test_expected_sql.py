"""Every query against its DuckDB SQL statement of the expected result, compared as multisets of rows."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from dropmart import entrypoints
from dropmart.expected_sql import available, expected_sql

FOLDERS = ["sf0.01", "odd"]
NAMES = [n for n in available() if hasattr(entrypoints, n)]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    return v


def _multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(folder: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data folder")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, folder, name):
    con = duck(folder)
    expected = con.sql(expected_sql(name))
    expected_columns, expected_rows = expected.columns, expected.fetchall()
    df = getattr(entrypoints, name)(spark, folder)
    assert df.columns == expected_columns
    got = _multiset(df.collect())
    want = _multiset(expected_rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
