"""The corpus operators on few rows with NULLs, repeats, empty and long texts, and columns named like their own.

All texts, ids and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from dropmart.llm import (
    bpe,
    exact_dedup,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    top_k,
    warc,
)

# Names that the operators use for columns of their own.
EXTRA = ["_id", "id", "_hash", "_lines", "_kept", "_secrets", "_rejected", "_trusted", "fingerprint", "place", "words", "count"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
LONG = " ".join(f"word{i % 977} part{i % 1009}" for i in range(50_000))
SHARED = "the shop on the corner opens at nine every day"
SECRET = "password=9f8a7c6b5d4e3f2a1b"


def table(spark, rows):
    return spark.createDataFrame([(*row, None, *("x" for _ in EXTRA)) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, f"{SHARED}\nfirst text about apples and pears in autumn", "en", "a"),
        (2, f"{SHARED}\nsecond text on ships that sail over cold seas", "en", None),
        (2, f"{SHARED}\nsecond text on ships that sail over cold seas", "en", None),
        (3, None, None, None),
        (4, "", "de", "b"),
        (None, "a text without any number that names it at all", None, "b"),
        (5, LONG, "en", "a"),
        (6, f"set {SECRET} before the first start", "en", "a"),
        (7, " \n\t ", "en", "a"),
    ]
    return table(spark, rows).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, 0) for i in (1, 2, 5, 6, None)], "doc_id long, quality int, toxic int")


FILTERS = {
    "quality": lambda docs, labels: quality.drop_rejected(docs, labels),
    "lines": lambda docs, labels: line_dedup.drop_repeated_lines(docs),
    "near copies": lambda docs, labels: near_dedup.drop_near_duplicates(docs),
    "secrets": lambda docs, labels: secret_scan.mask_secrets(docs, path_column="source"),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns_and_take_empty_tables(spark, docs, labels, name):
    assert FILTERS[name](docs, labels).columns == docs.columns
    none = FILTERS[name](docs.limit(0), labels.limit(0))
    assert none.columns == docs.columns and none.count() == 0


def texts(df):
    return sorted(((row.doc_id, row.text) for row in df.collect()), key=repr)


def test_quality_without_trusted_text_keeps_everything(docs, labels):
    assert texts(quality.drop_rejected(docs, labels.limit(0))) == texts(docs)


def test_shared_line_stays_in_the_first_document_only(docs):
    kept = texts(line_dedup.drop_repeated_lines(docs))
    second = "second text on ships that sail over cold seas"
    want = [(i, second if i == 2 else text) for i, text in texts(docs)]
    assert kept == sorted(want, key=repr)


def test_nearly_equal_lines_are_linked(spark):
    base = " ".join(f"common{i}" for i in range(60))
    rows = [(1, base), (2, f"{base} more"), (3, "an unrelated line with enough words in it")]
    kept = texts(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert kept == [(1, base), (2, ""), rows[2]]


def test_exact_repeats_of_short_lines_are_removed(spark):
    rows = [(1, "All rights reserved.\n\n***\none"), (2, "All rights reserved.\n\n***\ntwo"), (3, "版权所有\n甲"), (4, "版权所有\n乙")]
    kept = texts(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert kept == [rows[0], (2, "\ntwo"), rows[2], (4, "乙")]


def test_near_copies_match_comparing_all_pairs(spark, docs):
    base = [f"w{i}" for i in range(400)]
    rows = [(10 + i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(0, 40, 2)]
    rows += [(row.doc_id, row.text) for row in docs.collect()]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {(doc_id, simhash.text_fingerprint(text or "")) for doc_id, text in rows}
    group = {doc: {doc} for doc in prints}
    for a in prints:
        for b in prints:
            if (a[1] ^ b[1]).bit_count() <= 3 and group[a] is not group[b]:
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
    want = {doc: min((d[0] for d in members if d[0] is not None), default=None) for doc, members in group.items()}
    assert len(found) == len(rows)
    assert {((row.doc_id, row.fingerprint % 2**64), row.component_id) for row in found} == set(want.items())


def test_one_of_each_group_of_near_copies_stays(docs):
    kept = texts(near_dedup.drop_near_duplicates(docs))
    # Documents 3, 4 and 7 have no words and form one group.
    assert [doc_id for doc_id, _ in kept] == [1, 2, 2, 3, 5, 6, None]


def test_secrets_are_masked_and_the_rest_stays(docs):
    masked = texts(secret_scan.mask_secrets(docs, path_column="source"))
    want = [(i, text and text.replace(SECRET.partition("=")[2], secret_scan.MASK)) for i, text in texts(docs)]
    assert masked == sorted(want, key=repr)


def test_announced_secrets_of_any_form_are_masked(spark):
    secrets = ["hunter2024", "Tr0ub4dor&3", "correct-horse-battery-staple"]
    forms = ["use password=hunter2024 here", 'set "password": "Tr0ub4dor&3", then go', "passphrase = correct-horse-battery-staple."]
    rows = [*enumerate(forms), (3, "the password: required for all users"), (4, "author: river stone")]
    masked = texts(secret_scan.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    hidden = [text.replace(secret, secret_scan.MASK) for text, secret in zip(forms, secrets, strict=True)]
    assert masked == [*enumerate(hidden), *rows[3:]]


def test_paths_and_labelled_findings_change_the_verdict(spark):
    # A short password in a test folder is taken for a placeholder, a long random one is not.
    short = "password=k3Vn8qLw2"
    rows = [(1, f"set {short} first", "src/latest.py"), (2, f"set {short} first", "tests/fixtures/a.py")]
    rows += [(3, f"set {SECRET} first", "src/latest.py"), (4, f"set {SECRET} first", "tests/fixtures/a.py")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    verdicts = lambda **given: {row.doc_id: row.is_secret for row in secret_scan.scan(docs, path_column="path", **given).collect()}
    assert verdicts() == {1: True, 2: False, 3: True, 4: True}
    harmless = [(f"password=9f8a7c6b5d4e{i}", 0.0) for i in range(20)] + [(f"commit {i}abcdefabcdef", 1.0) for i in range(20)]
    assert verdicts(labelled=spark.createDataFrame(harmless, "text string, label double")) == dict.fromkeys(range(1, 5), False)


def test_forest_tells_held_out_findings_apart(spark):
    dictionary = ["apple", "river", "stone", "market", "window"]
    labelled = secret_scan.labelled_findings(spark, dictionary, 3000)
    train, held_out = labelled.randomSplit([0.7, 0.3], seed=1)
    model = secret_scan.train(train, dictionary)
    found = secret_scan.find_candidates(held_out, "label")
    rows = secret_scan.score_findings(found, model, dictionary).select("label", "score").collect()
    right = sum((row.score >= secret_scan.MIN_SCORE) == (row.label == 1.0) for row in rows)
    assert right / len(rows) > 0.95


def test_quality_model_finds_shuffled_words_improbable(spark):
    sentences = ["the cat sat on the mat", "the dog sat on the rug", "a bird sang in the tree", "the cat saw a bird"]
    good = [(i, " ".join(sentences[(i + j) % 4] for j in range(6)), "en") for i in range(60)]
    bad = [(100 + i, " ".join(f"qz{i}x{j}" for j in range(30)), "en") for i in range(10)]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    kept = {row.doc_id for row in quality.drop_rejected(docs, labels).collect()}
    assert kept == set(range(60))


def test_languages_without_trusted_text_are_kept(spark):
    english = [(i, "the cat sat on the mat and the dog sat on the rug", "en") for i in range(40)]
    others = [(100, "der hund liegt auf dem teppich", "de"), (101, "le chat dort sur le tapis", None)]
    docs = spark.createDataFrame([*english, *others, (102, "qz1 qz2 qz3 qz4", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    kept = {row.doc_id for row in quality.drop_rejected(docs, labels).collect()}
    assert kept == {*range(40), 100, 101}


def test_quality_model_knows_the_words_of_all_trusted_documents(spark, monkeypatch):
    rows = [(i, f"only{i} here", "en") for i in range(5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models, train = [], quality.train
    monkeypatch.setattr(quality, "train", lambda trusted: models.append(train(trusted)) or models[-1])
    judged = quality.classify(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert judged.count() == 5_000
    # Half of the documents train the model, and each has a word of its own.
    assert 2_300 < models[0].probabilities["w"].count() < 2_700


def test_sharded_ngrams_give_the_same_perplexities(spark, docs, monkeypatch):
    model = quality.train(docs.where("doc_id < 3"))
    scores = lambda: {row.doc_id: row.perplexity for row in quality.perplexities(docs, model).collect()}
    small = scores()
    monkeypatch.setattr(quality, "BROADCAST_NGRAMS", 0)
    assert scores() == pytest.approx(small)


def test_probabilities_after_a_context_sum_to_one(spark):
    text = "a b a c a b d a b c d d a"
    model = quality.train(spark.createDataFrame([(text,)], "text string"))
    one = np.exp([row.value for row in model.probabilities["w"].collect()]).sum()
    assert one + np.exp(model.unknown) == pytest.approx(1, abs=1e-4)


def test_license_words_and_labels(spark):
    rows = [
        (1, "Released under the MIT License. See the mit license!"),
        (2, "gnu general public"),
        (3, None),
        (4, "Apache  License\nCC-BY"),
        (None, "licensed under the gnu general public license version 2"),
        (5, "permission to mit licenses"),
    ]
    found = licenses.find_licenses(table(spark, [(*row, None, None) for row in rows])).drop("score").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [
            (1, 9, 2, 3, 7, "mit", "mit"),
            (2, 3, 0, None, None, "", ""),
            (3, 0, 0, None, None, "", ""),
            (4, 4, 2, 0, 2, "apache,cc-by", "apache,cc-by"),
            (None, 9, 1, 3, 3, "gpl", "gpl,gpl-2.0"),
            (5, 4, 0, None, None, "", ""),
        ],
        key=repr,
    )


def test_exact_copies(docs):
    found = sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()), key=repr)
    want = [(1, 1, 1, True), (2, 2, 2, True), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True)]
    want += [(5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True), (None, None, 1, True)]
    assert found == want


def test_packing_and_encoding_take_every_row(docs):
    pieces = packing.pack(packing.token_pieces(docs, bpe.tokenizer_definition("byte_bpe_50k.json"))).collect()
    assert sum(row.piece == 0 for row in pieces) == docs.count()
    places = sorted((row.sequence_id, row.offset, row.length) for row in pieces)
    for (a, at, length), (b, then, _) in zip(places, places[1:], strict=False):
        assert then == (at + length if a == b else 0)
    encoded = bpe.encoding_digests(docs, bpe.tokenizer_definition("word_bpe_49k.json")).collect()
    assert len(encoded) == docs.count()
    empty = hashlib.sha256(b"").hexdigest()
    assert {row.doc_id for row in encoded if row.n_tokens == 0 and row.ids_sha256 == empty} == {3, 4, 7}


def test_operators_take_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    byte_level, word_final = map(bpe.tokenizer_definition, ("byte_bpe_50k.json", "word_bpe_49k.json"))
    assert near_dedup.near_duplicates(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert secret_scan.scan(none, path_column="source").count() == 0
    assert bpe.encode_documents(none, word_final).count() == 0
    assert packing.pack(packing.token_pieces(none, byte_level)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, values array<long>")
    assert top_k.top_k(vectors, vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.plan_revisits(pages), f"{scratch}/archives", warc.train_dictionary(pages))
    assert warc.read_archives(spark, f"{scratch}/archives").count() == 0


def test_top_k_with_ties_and_unusable_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, None]), (4, None), (5, [float("nan"), 1.0]), (6, [-1.0, 2.0]), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vectors.select("vec_id", top_k.quantised(vectors["embedding"]).alias("values"))
    found = sorted(map(tuple, top_k.top_k(vectors, vectors.where("vec_id < 3"), k=2).collect()))
    assert found == [(1, 1, 2, 65536), (1, 2, 6, -65536), (2, 1, 1, 65536), (2, 2, 6, -65536)]
