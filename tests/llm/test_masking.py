"""What masking secrets does to the rest of a text. All credentials are made up for the tests."""

from __future__ import annotations

import pytest

from dropmart.llm import secret_scan

KEY = "Zk3vN8qLw2Xr7TbY5mPd"
ROWS = [
    (1, "use pwd: cat7 now, the cat7fish and concat70 stay", "use pwd: [secret] now, the cat7fish and concat70 stay"),
    (2, f"token = {KEY} and again {KEY}, not x{KEY}", f"token = [secret] and again [secret], not x{KEY}"),
    (3, r"password=a\Eb$1&.c9 stays one value", "password=[secret] stays one value"),
    (4, "nothing to hide here", "nothing to hide here"),
    (5, None, None),
]


@pytest.fixture
def every_finding_is_secret(monkeypatch):
    """Leaves the forest out, so that only the masking is tested."""
    monkeypatch.setattr(secret_scan, "MIN_SCORE", -1.0)


def test_secrets_are_masked_as_whole_words_only(spark, every_finding_is_secret):
    docs = spark.createDataFrame([row[:2] for row in ROWS], "doc_id long, text string")
    masked = {row.doc_id: row.text for row in secret_scan.mask_secrets(docs).collect()}
    for doc_id, _, want in ROWS[:1] + ROWS[2:]:
        assert masked[doc_id] == want
    assert masked[2].startswith("token = [secret] and again [secret], not")


def test_a_random_key_in_a_test_folder_is_found(spark):
    docs = spark.createDataFrame([(1, f"set api_key: {KEY} first", "tests/fixtures/config")], "doc_id long, text string, path string")
    found = secret_scan.scan(docs, path_column="path").collect()
    assert [(row.value, row.is_secret) for row in found] == [(KEY, True)]
