"""Quality classification by the perplexity of an n-gram language model.

An interpolated modified Kneser-Ney trigram model is trained on trusted text. All
counts and probabilities are tables keyed by the hash of an n-gram. Each n-gram has the
log-probability that it adds to what the shorter ones give, so a document's score is a plain sum
over its n-grams. A document is rejected if its perplexity is higher than nearly all trusted documents of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from dropmart.llm import word_caches
from dropmart.llm.scratch import short_lived, stored

BROADCAST_NGRAMS = 50_000
QUANTILE = 0.99
MARGIN = 1.05
KEPT_WORDS = 1_000_000
# Characters of text that are worked on at once, and whose n-grams are looked up together.
CHUNK_CHARS = 4_000_000
SHARD_CHARS = 8_000_000
# The n-grams of a slice are shuffled at once, so more slices need less disk and more time.
SLICES = 4
# The last bit of an n-gram's key is free to mark the end of a text.
EVEN = np.uint64(2**64 - 2)


class _WordKeys(dict):
    """The key of each word, computed when first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = xxhash.xxh64_intdigest(word, 42) & int(EVEN)
        return key


_word_keys = _WordKeys()
START = _word_keys[b""]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) ^ right
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(29)) & EVEN


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with words in their last column, the numbers of words, and the keys of each word, the one before, and the pair of them.

    A text's first word has the empty word before it.
    """
    word_caches.only(_word_keys)
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False))
        edges = [0, *(np.nonzero(np.diff(sizes // CHUNK_CHARS))[0] + 1).tolist(), batch.num_rows]
        for start, end in pairwise(edges):
            rows = batch.slice(start, end - start)
            texts = [(text or "").encode().split() for text in rows.column(rows.num_columns - 1).to_pylist()]
            counts = np.fromiter(map(len, texts), np.int64, len(texts))
            if not counts.any():
                continue
            if len(_word_keys) > KEPT_WORDS:
                _word_keys.clear()
            w = np.fromiter(map(_word_keys.__getitem__, chain.from_iterable(texts)), np.uint64, int(counts.sum()))
            rows, counts = rows.filter(pa.array(counts > 0)), counts[counts > 0]
            v = np.append(np.uint64(START), w[:-1])
            v[np.cumsum(counts) - counts] = START
            yield rows, counts, w, v, _pair_keys(v, w)


def _contexts(counts: np.ndarray, vw: np.ndarray) -> np.ndarray:
    """The key of the two words before each word."""
    uv = np.append(np.uint64(0), vw[:-1])
    uv[np.cumsum(counts) - counts] = _pair_keys(np.array([START], np.uint64), np.array([START], np.uint64))[0]
    return uv


def _trigram_keys(uv: np.ndarray, vw: np.ndarray) -> np.ndarray:
    return (uv << np.uint64(1) ^ uv >> np.uint64(63) ^ vw) & EVEN


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes off a count ``n``.

    The three discounts, for n-grams seen once, twice and more often, come from
    how many n-grams were seen one to four times.
    """
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col("n") == times) for times in range(1, 5))).first()
    ratio = n1 / (n1 + 2 * n2) if n1 else 0.5
    seen = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    rates = [times - (times + 1) * ratio * above / here if here else 0.5 for times, here, above in seen]
    first, second, more = (min(max(rate, 0.05), times) for times, rate in enumerate(rates, 1))
    return F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)


@dataclass
class NgramModel:
    """Tables of n-grams by the names of their words: ``key``, ``value``, ``after`` and the count ``n``.

    ``value`` is the log-probability of a word, and for longer n-grams what they add to that of their last words. ``after`` is the
    log-weight that an n-gram leaves to the next lower order as a context. ``unknown`` is the log-probability
    of a word that the trusted text lacks, ``start`` the log-weight that the start of a text leaves.
    """

    probabilities: dict[str, DataFrame]
    unknown: float
    start: float


def _with_contexts(counts: DataFrame, context: str) -> tuple[DataFrame, DataFrame]:
    """``counts`` with what is taken off each, and of each ``context`` the ``total`` and the weight ``left`` to the next lower order."""
    cut = counts.withColumn("cut", _discount(counts))
    return cut, cut.groupBy(context).agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("left"))


def train(trusted: DataFrame) -> NgramModel:
    """A trigram model of the ``text`` column of ``trusted``. Without any words, every word is unknown."""

    def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts, _, _, vw in _chunks(batches):
            yield pa.record_batch([pa.array(keys.view(np.int64)) for keys in (_contexts(counts, vw), vw)], names=["uv", "vw"])

    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, w, v, vw in _chunks(batches):
            _, first = np.unique(vw, return_index=True)
            yield pa.record_batch([pa.array(keys[first].view(np.int64)) for keys in (vw, v, w)], names=["vw", "v", "w"])

    def table(rows: DataFrame, key: str, value: Column, after: Column) -> DataFrame:
        values = (value.cast("float").alias("value"), after.cast("float").alias("after"))
        return stored(rows.select(F.col(key).alias("key"), *values, F.col("n").cast("int")), "ngram-model")

    texts, no_weight = trusted.select("text"), F.lit(0.0)
    seen, p = (F.col("n") - F.col("cut")) / F.col("total"), F.col("seen") + F.col("left") * F.col("q")
    gain = F.log(p) - F.log("q") - F.log("left")
    with short_lived(trusted.sparkSession) as kept:
        three = kept(texts.mapInArrow(trigrams, "uv long, vw long").groupBy("uv", "vw").agg(F.count("*").alias("n")), "trigram-counts")
        with short_lived(trusted.sparkSession) as counted:
            # Lower orders count in how many different contexts an n-gram occurs, not how often.
            words = texts.mapInArrow(bigrams, "vw long, v long, w long").groupBy("vw").agg(F.first("v").alias("v"), F.first("w").alias("w"))
            two = counted(three.groupBy("vw").agg(F.count("*").alias("n")).join(words, "vw"), "bigram-counts")
            one = kept(two.groupBy("w").agg(F.count("*").alias("n")), "word-counts")

            cut = one.withColumn("cut", _discount(one))
            types, total, mass = cut.agg(F.count("*"), F.sum("n"), F.sum("cut")).first()
            unknown = mass / total / (types + 1) if total else 1.0
            one = cut.select("w", "n", ((F.col("n") - F.col("cut")) / F.lit(total or 1) + unknown).alias("q"))

            two, after_one = _with_contexts(two, "v")
            after_one = kept(after_one, "word-contexts")
            two = two.join(after_one, "v").select("vw", "w", "n", seen.alias("seen"), "left").join(one.select("w", "q"), "w")
            two = kept(two.select("vw", "n", p.alias("p"), gain.cast("float").alias("gain")), "bigram-probabilities")

        three, after_two = _with_contexts(three, "uv")
        after_two = kept(after_two, "bigram-contexts")
        trigram = F.expr("(shiftleft(uv, 1) ^ shiftrightunsigned(uv, 63) ^ vw) & -2L")
        three = three.join(after_two, "uv").select(trigram.alias("uvw"), "vw", "n", seen.alias("seen"), "left")
        three = three.join(two.select("vw", F.col("p").alias("q")), "vw")

        start = _pair_keys(np.array([START], np.uint64), np.array([START], np.uint64)).view(np.int64)[0]
        starts = after_one.where(F.col("v") == int(np.uint64(START).astype(np.int64))).select("left")
        starts = starts.unionAll(after_two.where(F.col("uv") == int(start)).select("left")).agg(F.sum(F.log("left"))).first()[0]
        one = one.join(after_one.select(F.col("v").alias("w"), "left"), "w", "left")
        two = two.join(after_two.select(F.col("uv").alias("vw"), "left"), "vw", "left")
        after = F.coalesce(F.log("left"), no_weight)
        probabilities = {
            "uvw": table(three, "uvw", gain, no_weight),
            "vw": table(two, "vw", F.col("gain"), after),
            "w": table(one, "w", F.log("q"), after),
        }
    return NgramModel(probabilities, log(unknown), starts or 0.0)


def _looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of ``keys`` is among the sorted ``known`` ones, and what it adds to its text's score."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys & EVEN), len(known) - 1)
    found = known[at] == keys & EVEN
    return found, np.where(found, values[at] + np.where(keys & np.uint64(1), 0, after[at]), 0)


def _sorted_columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, values, after = (rows[name].to_numpy() for name in ("key", "value", "after"))
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], values[order].astype(float), after[order].astype(float)


def perplexities(docs: DataFrame, model: NgramModel, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, words, perplexity)`` per document id, without texts that have no words.

    The ``BROADCAST_NGRAMS`` most common n-grams go to the documents. The others are sharded
    by key, and the documents' n-grams are shuffled to them, packed by shard.
    """
    w, vw, uvw = (model.probabilities[words] for words in ("w", "vw", "uvw"))
    known = w.withColumn("value", F.col("value") - F.lit(model.unknown)).unionByName(vw)
    common = _sorted_columns(known.orderBy(F.desc("n"), "key").limit(BROADCAST_NGRAMS).toArrow())
    known = known.unionByName(uvw).select("key", F.col("value").cast("float"), "after")
    rows = docs.select(F.col(id_column).alias("id"), "text")
    id_type = rows.schema["id"].dataType.simpleString()
    shards = max(1, (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS)
    slices = min(shards, SLICES)
    scores = f"id {id_type}, score double, words long"

    def packed(part: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts, counts, w, _, vw in _chunks(batches):
                ends, uvw = np.cumsum(counts) - 1, _trigram_keys(_contexts(counts, vw), vw)
                w[ends] |= np.uint64(1)
                vw[ends] |= np.uint64(1)
                text, keys, shard = np.repeat(np.arange(len(counts), dtype=np.int32), counts), [], []
                of, score = [], np.zeros(len(counts))
                for found in (w, vw, uvw):
                    home = ((found >> np.uint64(1)) % np.uint64(shards)).astype(np.int32)
                    here = np.nonzero(home % slices == part)[0]
                    if found is not uvw:
                        held, values = _looked_up(found[here], *common)
                        score += np.bincount(text[here], values, len(counts))
                        here = here[~held]
                    keys.append(found[here])
                    shard.append(home[here])
                    of.append(text[here])
                keys, shard, of = map(np.concatenate, (keys, shard, of))
                order = np.argsort(of, kind="stable")
                order = order[np.argsort(shard[order].astype(np.min_scalar_type(shards)), kind="stable")]
                keys, shard, of = keys[order], shard[order], of[order]
                firsts = np.nonzero(np.append(True, (shard[1:] != shard[:-1]) | (of[1:] != of[:-1])))[0] if len(keys) else np.zeros(0, int)
                lengths = np.diff(np.append(firsts, len(keys)))
                homes = shard[firsts]
                rows = np.nonzero(np.append(True, homes[1:] != homes[:-1]))[0] if len(homes) else np.zeros(0, int)
                names = ["shard", "ids", "lengths", "keys", "scores", "words"]
                ids = texts.column(0)
                lists = lambda edges, values: pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), values)
                edges, none = np.append(rows, len(firsts)), np.zeros(len(rows) + 1)
                columns = [lists(edges, ids.take(pa.array(of[firsts]))), lists(edges, pa.array(lengths.astype(np.int32)))]
                columns += [lists(np.append(firsts, len(keys))[edges], pa.array(keys.view(np.int64)))]
                columns += [lists(none, pa.array([], pa.float64())), lists(none, pa.array([], pa.int64()))]
                yield pa.record_batch([pa.array(homes[rows]), *columns], names=names)
                # What is known here already goes along to one of the shards.
                if part == 0:
                    score += counts * model_unknown + model_start
                every, nothing = np.array([0, len(counts)]), np.zeros(2)
                columns = [lists(every, ids), lists(every, pa.array(np.zeros(len(counts), np.int32))), lists(nothing, pa.array([], pa.int64()))]
                columns += [lists(every, pa.array(score)), lists(every, pa.array(counts if part == 0 else 0 * counts))]
                home = int(w[0] >> np.uint64(1)) % (shards // slices) * slices + part
                yield pa.record_batch([pa.array([home], pa.int32()), *columns], names=names)

        return pack

    model_unknown, model_start = model.unknown, model.start

    def score(texts: pa.Table, ngrams: pa.Table) -> pa.Table:
        columns, found = _sorted_columns(ngrams), []
        for row in range(len(texts)):
            ids, lengths, keys, scores, words = (texts[name][row].values for name in ("ids", "lengths", "keys", "scores", "words"))
            if not len(scores):
                _, values = _looked_up(keys.to_numpy().view(np.uint64), *columns)
                lengths = lengths.to_numpy()
                scores = pa.array(np.bincount(np.repeat(np.arange(len(ids)), lengths), values, len(ids)))
                words = pa.array(np.zeros(len(ids), np.int64))
            found.append(pa.table({"id": ids, "score": scores, "words": words}))
        return pa.concat_tables(found) if found else pa.table({"id": pa.array([], id_arrow), "score": pa.array([], pa.float64()), "words": pa.array([], pa.int64())})

    id_arrow = to_arrow_type(rows.schema["id"].dataType)
    home = F.pmod(F.shiftrightunsigned("key", 1), F.lit(shards)).cast("int").alias("shard")
    fields = f"shard int, ids array<{id_type}>, lengths array<int>, keys array<long>, scores array<double>, words array<long>"
    sums = []
    for part in range(slices):
        of_texts = rows.mapInArrow(packed(part), fields).groupBy("shard")
        of_model = known.select(home, "*").where(F.col("shard") % slices == part).groupBy("shard")
        scored = of_texts.cogroup(of_model).applyInArrow(score, scores)
        sums.append(stored(scored.groupBy("id").agg(F.sum("score").alias("score"), F.sum("words").alias("words")), "text-scores"))
    scored = reduce(DataFrame.unionAll, sums).groupBy("id").agg(F.sum("score").alias("score"), F.sum("words").alias("words"))
    return scored.select(F.col("id").alias(id_column), "words", F.exp(-F.col("score") / F.col("words")).alias("perplexity"))


def classify(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, words, perplexity, threshold, kept)`` per document id.

    Documents that ``labels`` gives ``quality`` 1 are trusted. Half of them, by hash, train the
    model. A language's threshold is the ``QUANTILE`` of the
    perplexities of the whole other half, times ``MARGIN``. The model can't judge a language without
    trusted documents there, so its documents have no threshold and are kept. Documents without a language count
    as one more language. Documents without words are kept. Rows that share an id are judged as one document.
    """
    docs = docs.select(id_column, F.coalesce("text", F.lit("")).alias("text"), "lang")
    trusted = labels.where("quality = 1").select(F.col("doc_id").alias("_trusted")).distinct()
    order = F.xxhash64("_trusted", F.lit("train"))
    model = train(docs.join(trusted.where(order % 2 == 0), F.col(id_column) == F.col("_trusted"), "left_semi"))

    languages = docs.groupBy(id_column).agg(F.min("lang").alias("lang"))
    scored = languages.join(perplexities(docs, model, id_column), id_column, "left")
    scored = stored(scored, "perplexities")
    held_out = scored.join(trusted.where(order % 2 != 0), F.col(id_column) == F.col("_trusted"), "left_semi")
    threshold = F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN
    by_language = stored(held_out.groupBy(F.col("lang").alias("_lang")).agg(threshold.alias("threshold")), "thresholds")
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scored.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        id_column, F.coalesce("words", F.lit(0)).alias("words"), "perplexity", "threshold", kept.alias("kept")
    )


def drop_rejected(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that ``classify`` keeps, in their own columns. Documents without an id are all kept."""
    rejected = classify(docs, labels, id_column).where("NOT kept").select(F.col(id_column).alias("_rejected"))
    rejected = stored(rejected, "rejected-documents")
    return docs.join(rejected, docs[id_column] == rejected["_rejected"], "left_anti")
