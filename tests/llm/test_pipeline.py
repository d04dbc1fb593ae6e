"""All stages from raw documents to training sequences. The documents and the password are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from dropmart.llm.scratch import stored


def test_each_stage_works_on_what_the_one_before_kept(spark, scratch):
    choose = random.Random(1)
    sentence = lambda: " ".join("".join(choose.choices("aeioustrn", k=choose.randrange(2, 8))) for _ in range(25))
    texts = ["\n".join(sentence() for _ in range(4)) for _ in range(12)]
    repeated = texts[0].split("\n")[1]
    texts += [None, "", texts[3], f"{repeated}\n{sentence()}", f"{sentence()}\nthe admin password: xK9vQ2mZr7Lp4w is new"]
    rows = [(number, text, "en", "web", len(text or "")) for number, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    # No document is labelled, so the language model rejects none.
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    held = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, scratch), "stage")
        held[name] = docs.collect()
        if name != "packing":
            assert docs.columns == before.columns
        assert {row.doc_id for row in held[name]} <= {row.doc_id for row in before.collect()}
    assert len(held["quality classifier"]) == len(texts)

    lines = {row.doc_id: row.text for row in held["line dedup"]}
    assert lines[0] == texts[0] and lines[12] is None and lines[13] == ""
    assert repeated not in lines[15] and lines[15].split("\n")[-1] == texts[15].split("\n")[1]

    kept = [row.text or "" for row in held["near dedup"]]
    assert len(kept) == len(set(kept)) and set(kept) >= {texts[number] for number in range(12)}
    masked = {row.doc_id: row.text for row in held["secret scans"]}
    assert "xK9vQ2mZr7Lp4w" not in masked[16] and masked[0] == texts[0]
    assert {row.doc_id for row in held["packing"]} == set(masked)
