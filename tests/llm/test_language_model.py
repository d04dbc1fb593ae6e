"""Perplexities against an n-gram model in plain Python. The texts are made up for the test."""

from __future__ import annotations

import glob
import random
from collections import Counter, defaultdict
from math import exp, log

import pytest

from dropmart.llm import quality
from dropmart.sources.storage import shared_folder


def discounts(counts: Counter) -> list[float]:
    """What is taken off counts of 1, 2 and more."""
    n1, n2, n3, n4 = (sum(count == times for count in counts.values()) for times in range(1, 5))
    share = n1 / (n1 + 2 * n2)
    rates = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
    return [min(max(rate, 0.05), times) for times, rate in enumerate(rates, 1)]


def trigrams(text: str) -> list[tuple[str, ...]]:
    words = ["", "", *text.split()]
    return list(zip(words, words[1:], words[2:], strict=False))


def plain_model(trusted: list[str]):
    """The probability of a word after others, by interpolated modified Kneser-Ney smoothing."""
    counts = {3: Counter(gram for text in trusted for gram in trigrams(text))}
    counts[2] = Counter(gram[1:] for gram in counts[3])
    counts[1] = Counter(gram[1:] for gram in counts[2])
    taken = {size: discounts(held) for size, held in counts.items()}
    total, mass = defaultdict(int), defaultdict(float)
    for size, held in counts.items():
        for gram, count in held.items():
            total[size, gram[:-1]] += count
            mass[size, gram[:-1]] += taken[size][min(count, 3) - 1]

    def probability(gram: tuple[str, ...]) -> float:
        size, context = len(gram), gram[:-1]
        lower = probability(gram[1:]) if size > 1 else 1 / (len(counts[1]) + 1)
        if not total[size, context]:
            return lower
        count = counts[size][gram]
        seen = count - taken[size][min(count, 3) - 1] if count else 0
        return (seen + mass[size, context] * lower) / total[size, context]

    return probability


def test_perplexities_equal_a_plain_model(spark):
    choose = random.Random(5)
    vocabulary = [f"w{number}" for number in range(60)]
    weights = [1 / (number + 1) for number in range(60)]
    texts = [" ".join(choose.choices(vocabulary, weights, k=choose.randrange(1, 60))) for _ in range(80)]
    texts += ["new words w1 only", "new", "w0 w1 new w2 w3 w0  w1\nw2\t", *texts[:3]]
    trusted = texts[:50]
    probability = plain_model(trusted)
    model = quality.train(spark.createDataFrame([(text,) for text in trusted], "text string"))
    docs = spark.createDataFrame([*enumerate(texts), (-1, ""), (-2, None)], "doc_id long, text string")
    found = {row.doc_id: row.perplexity for row in quality.perplexities(docs, model).collect() if row.perplexity is not None}
    want = {number: exp(-sum(log(probability(gram)) for gram in trigrams(text)) / len(text.split())) for number, text in enumerate(texts)}
    assert found == pytest.approx(want, rel=1e-5)


def test_slices_of_ngrams_give_the_same_and_leave_no_training_tables(spark, monkeypatch):
    texts = [" ".join(f"w{number * step % 7}" for number in range(30)) for step in range(1, 9)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    tables = lambda: set(glob.glob(f"{shared_folder(spark).removeprefix('file:')}/dropmart/*-counts-*"))
    before = tables()
    model = quality.train(docs.where("doc_id < 5"))
    assert tables() == before
    scores = lambda: {row.doc_id: row.perplexity for row in quality.perplexities(docs, model).collect()}
    whole = scores()
    monkeypatch.setattr(quality, "SHARD_CHARS", 100)
    monkeypatch.setattr(quality, "BROADCAST_NGRAMS", 3)
    assert scores() == pytest.approx(whole)
