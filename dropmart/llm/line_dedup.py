"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are normalised and grouped by their hash, which finds all exact repeats. Longer lines are
also compared with those that share one of their rarest words, the ones with the closest SimHashes first.
A pair is linked if its word edit similarity is high enough, and each connected group keeps its first line.
Pairs are only left out if counts of their words show that they can't be so similar.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.llm import word_caches
from dropmart.llm.components import connected_components
from dropmart.llm.scratch import hashed_sample, stored
from dropmart.llm.simhash import HASH_SEED, group_majorities

MIN_WORDS = 5
MIN_SIMILARITY = 0.8
GROUP_LINES = 5_000
SLICE_KEYS = 100_000
CHUNK_WORDS = 1 << 15
KEPT_WORDS = 1_000_000
KEPT_LINES = 1_000_000
# The ranks of common words only decide which words count as rare, so a sample does.
SAMPLED_DOCUMENTS = 4_000
RANK_BITS = 17
PARITY_CLASSES = 512
PAIR_CLASSES = 4096
NO_WORDS = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
NORMAL_FORM = str.maketrans(string.digits, "0" * 10, string.punctuation)


class _WordHashes(dict):
    """The hash of each word's normal form, computed when first looked up; 0 if nothing is left of the word.

    The normal form is in lower case, without ASCII punctuation and with every digit as 0.
    """

    def __missing__(self, word: str) -> int:
        normal = word.lower() if word.isalpha() else word.lower().translate(NORMAL_FORM)
        self[word] = value = xxhash.xxh64_intdigest(normal.encode(), HASH_SEED) if normal else 0
        return value


_word_hashes = _WordHashes()


def shared_hashes() -> _WordHashes:
    """The worker's word hashes, kept from task to task up to ``KEPT_WORDS``."""
    word_caches.only(_word_hashes)
    if len(_word_hashes) > KEPT_WORDS:
        _word_hashes.clear()
    return _word_hashes


def word_hashes(line: str) -> list[int]:
    return [found for word in line.split() if (found := shared_hashes()[word])]


def changeable(counts: np.ndarray, min_similarity: float) -> np.ndarray:
    """How many words of lines of ``counts`` words a line at least ``min_similarity`` alike can lack."""
    return np.floor(counts * (1 - min_similarity) + 1e-9).astype(np.int64)


def rare_words(
    found: np.ndarray, counts: np.ndarray, common: tuple[np.ndarray, np.ndarray], min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """The line and a key of each line's rarest different words, one more than ``changeable``.

    ``found`` holds the word hashes of lines of ``counts`` words, ``common`` sorted hashes of common words and
    their ranks. All lines order words alike. Of the words that two like lines share, the rarest one
    is among the rarest words of both, since only words that the other line lacks come before it. So all like lines share a key.
    """
    hashes, ranks = common
    order = found >> np.uint64(16 + RANK_BITS)
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        order |= np.where(hashes[at] == found, ranks[at], np.uint64(0)) << np.uint64(48 - RANK_BITS)
    keys, lines = [], []
    for first in range(0, len(counts), 1 << 16):
        here = counts[first : first + (1 << 16)]
        start = int(counts[:first].sum())
        line = np.repeat(np.arange(len(here), dtype=np.uint64), here) << np.uint64(48)
        words = np.sort(line | order[start : start + int(here.sum())])
        words = words[np.append(True, words[1:] != words[:-1])]
        line = (words >> np.uint64(48)).astype(np.int64)
        place = np.arange(len(words)) - np.searchsorted(line, np.arange(len(here)))[line]
        rare = place <= changeable(here, min_similarity)[line]
        keys.append((words[rare] << np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32))
        lines.append(line[rare] + first)
    return np.concatenate([np.zeros(0, np.int64), *lines]), np.concatenate([np.zeros(0, np.uint64), *keys])


def word_parities(found: np.ndarray, counts: np.ndarray, classes: int = PARITY_CLASSES) -> np.ndarray:
    """Whether the number of word hashes in each of the ``classes`` is odd, as bits, for lines of ``counts`` words.

    A changed word changes at most two bits, so lines that differ in more have more changed words.
    """
    places = np.repeat(np.arange(len(counts)), counts) * classes + (found & np.uint64(classes - 1)).astype(np.int64)
    odd = np.bincount(places, minlength=len(counts) * classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(len(counts), -1)


def changed_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def line_columns(
    texts: list[str], hashes: _WordHashes, min_words: int, common: tuple = NO_WORDS, min_similarity: float = MIN_SIMILARITY, seen: set | None = None
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The lines of ``texts`` that aren't blank, and the line and value of their comparison keys.

    Each line has the number of its text, its own number, two independent hashes, its SimHash, its number of words
    and its ``word_parities``. Lines of fewer than ``min_words`` words have no keys, nor have lines
    in ``seen``, which gains the others. A line of punctuation only is hashed as it is.
    """
    split = [text.split("\n") for text in texts]
    sizes = list(map(len, split))
    origin = np.repeat(np.arange(len(texts)), sizes)
    numbers = np.arange(len(origin)) - np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
    words = [line.split() for line in chain.from_iterable(split)]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    found = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), np.uint64, int(lengths.sum()))
    kept = found != 0
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths)[kept], minlength=len(words))
    found, ends = found[kept], np.cumsum(counts)
    starts, octets, digest = ends - counts, found.tobytes(), xxhash.xxh64_intdigest
    one, two = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    compared = np.zeros(len(words), bool)
    seen = set() if seen is None else seen
    for at in np.nonzero(lengths)[0].tolist():
        if counts[at]:
            line = octets[8 * starts[at] : 8 * ends[at]]
            one[at], two[at] = first, _ = digest(line, 1), digest(line, 2)
            if counts[at] >= min_words and first not in seen:
                seen.add(first)
                compared[at] = True
        else:
            line = " ".join(words[at]).encode()
            one[at], two[at] = digest(line, 4), digest(line, 5)
    prints, parities = np.zeros(len(words), np.uint64), np.zeros((len(words), PARITY_CLASSES // 64), np.uint64)
    held = np.nonzero(compared)[0]
    line, keys = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(held):
        of = found[np.repeat(compared, counts)]
        last = np.cumsum(counts[held])
        prints[held] = group_majorities(of, last - counts[held], last)
        parities[held] = word_parities(of, counts[held])
        line, keys = rare_words(of, counts[held], common, min_similarity)
    solid = np.nonzero(lengths)[0]
    place = np.cumsum(lengths > 0) - 1
    return [column[solid] for column in (origin, numbers, one, two, prints, counts, parities)], place[held[line]], keys


def line_rows(text: str, hashes: _WordHashes, min_words: int) -> list[tuple[int, int, int, int, list[int]]]:
    """Number, two independent hashes, SimHash and comparison keys of each line of ``text`` that isn't blank."""
    (_, *columns, _, _), line, keys = line_columns([text], hashes, min_words)
    return [(*map(int, row), keys[line == at].tolist()) for at, row in enumerate(zip(*columns, strict=True))]


def edit_similarity(left: list, right: list) -> float:
    """1 minus the word edit distance over the longer line's length, by bit-parallel dynamic programming."""
    if not left or not right:
        return float(left == right)
    places: dict = {}
    for at, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << at
    full, last, distance = (1 << len(left)) - 1, 1 << (len(left) - 1), len(left)
    rises, falls = full, 0
    for word in right:
        equal = places.get(word, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down, crossed = (up << 1 | 1) & full, (down << 1) & full, equal | falls
        rises, falls = down | (full & ~(crossed | up)), up & crossed
    return 1 - distance / max(len(left), len(right))


def common_words(docs: DataFrame, id_column: str, text_column: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most common words of a sample of ``docs``, and their ranks from the least common one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = chain.from_iterable(text.split() for text in batch.column(0).to_pylist())
            found, counts = np.unique(np.fromiter(map(shared_hashes().__getitem__, words), np.uint64), return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])

    texts = docs.where(F.col(text_column).isNotNull())
    sample = hashed_sample(texts, SAMPLED_DOCUMENTS, id_column).select(text_column)
    counts = sample.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    top = counts.orderBy(F.desc("n"), "word").limit((1 << RANK_BITS) - 1).toPandas()
    words = top["word"].to_numpy(np.int64)[::-1].copy().view(np.uint64)
    order = np.argsort(words)
    return words[order], order.astype(np.uint64) + np.uint64(1)


def line_table(
    docs: DataFrame, id_column: str, text_column: str, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Each line that isn't blank: its place, two hashes of its normal form, and what it is compared by.

    A place is the document's id, a hash of its text (ids may repeat) and the line's number. Of
    equal lines, at least one has comparison keys.
    """
    common = common_words(docs, id_column, text_column)

    def chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
        start, size, held = 0, 0, []
        for text in texts:
            held.append(text.as_py())
            size += len(held[-1])
            if size > 6 * CHUNK_WORDS:
                yield start, held
                start, size, held = start + len(held), 0, []
        if held:
            yield start, held

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, texts in chunks(batch.column(2)):
                if len(seen) > KEPT_LINES:
                    seen.clear()
                (origin, *columns), line, keys = line_columns(texts, shared_hashes(), min_words, common, min_similarity, seen)
                edges = np.searchsorted(line, np.arange(len(origin) + 1)).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(edges), pa.array(keys.astype(np.uint32).view(np.int32)))
                held = batch.select([0, 1]).take(pa.array(origin + start))
                *columns, parities = columns
                columns = [pa.array(column.astype(np.int64)) for column in (*columns, np.bitwise_xor.reduce(parities, axis=1))]
                parities = pa.array([row.tobytes() if keyed else None for row, keyed in zip(parities, np.diff(edges), strict=True)], pa.binary())
                names = ["id", "text_hash", "line", "hash_a", "hash_b", "fingerprint", "words", "parity", "parities", "keys"]
                yield pa.record_batch([*held.columns, *columns, parities, keys], names=names)

    text = F.col(text_column)
    rows = docs.where(text.isNotNull()).select(F.col(id_column).alias("id"), F.xxhash64(text).alias("h"), text.alias("t"))
    id_type = rows.schema["id"].dataType.simpleString()
    fields = f"id {id_type}, text_hash long, line long, hash_a long, hash_b long, fingerprint long, words long, parity long, parities binary, keys array<int>"
    return rows.mapInArrow(lines, fields).select(F.struct("id", "text_hash", "line").alias("place"), "*").drop("id", "text_hash", "line")


def have_neighbours(parities: np.ndarray, keys: np.ndarray, words: np.ndarray, min_similarity: float) -> np.ndarray:
    """Which lines have another one with the same key that may be at least ``min_similarity`` alike.

    Only pairs that their rows of ``parities`` or their numbers of ``words`` show to be less alike don't count.
    """
    found, order = np.zeros(len(keys), dtype=bool), np.lexsort((words, keys))
    key, words, parities = keys[order], words[order], parities[order]
    longest, most = np.floor(words / max(min_similarity, 1e-9) + 1e-9), 2 * changeable(words, min_similarity)
    run = np.cumsum(np.append(0, key[1:] != key[:-1]))
    starts, step = np.nonzero(run[:-1] == run[1:])[0], 1
    while len(starts):
        # In a run of equal keys, lines stand by length: the ones after a line that is too long are so too.
        starts = starts[words[starts + step] <= longest[starts]]
        near = starts[changed_bits(parities[starts], parities[starts + step]) <= most[starts + step]]
        found[order[near]] = found[order[near + step]] = True
        if step & (step - 1) == 0:
            # A run of equal keys needs no more steps once all its members have neighbours.
            is_open = np.bincount(run, ~found[order]) > 0
            starts = starts[is_open[run[starts]]]
        step += 1
        starts = starts[starts + step < len(key)]
        starts = starts[run[starts] == run[starts + step]]
    return found


def neighbourhoods(keys: np.ndarray, numbers: np.ndarray, parities: np.ndarray, words: np.ndarray, min_similarity: float) -> np.ndarray:
    """The smallest of the ``numbers`` that each line reaches over lines of its key that may be alike. Keys are in order."""
    reached, most = numbers.copy(), 2 * changeable(words, min_similarity)
    shortest, longest = words * min_similarity - 1e-9, words / max(min_similarity, 1e-9) + 1e-9
    edges = [0, *(np.nonzero(keys[1:] != keys[:-1])[0] + 1).tolist(), len(keys)]
    for start, end in pairwise(edges):
        if end - start == 2:
            reached[start:end] = numbers[start:end].min()
            continue
        rest = np.arange(start, end)
        while len(rest):
            group, open_, rest = [rest[0]], [rest[0]], rest[1:]
            while open_ and len(rest):
                at = open_.pop()
                near = (words[rest] >= shortest[at]) & (words[rest] <= longest[at])
                near &= changed_bits(parities[rest], parities[at]) <= np.maximum(most[rest], most[at])
                group += (new := rest[near].tolist())
                open_ += new
                rest = rest[~near]
            reached[group] = numbers[group].min()
    return reached


def _slices(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``rows`` with a ``slice``, the same for all rows of a ``key``; slices have about ``size`` rows."""
    return rows.withColumn("slice", F.pmod(F.xxhash64(key), F.lit(max(1, -(-rows.count() // size)))))


def _near_lines(lines: DataFrame, distinct: DataFrame, min_similarity: float) -> DataFrame:
    """``key`` and ``number`` of lines that may be alike. Any two like lines share a key here.

    The lines of each rare word are first compared by few bits, and what is left of them by more.
    """
    keyed = lines.where(F.size("keys") > 0)
    size = keyed.agg(F.sum(F.size("keys"))).first()[0] or 1
    rows = keyed.select(F.col("hash_a").alias("number"), "parity", F.col("words").cast("int"), F.explode("keys").alias("key"))
    rows = rows.withColumn("slice", F.pmod(F.hash("key"), F.lit(-(-size // SLICE_KEYS))))

    def first(held: pa.Table) -> pa.Table:
        key, number, parities, words = (held[name].to_numpy() for name in ("key", "number", "parity", "words"))
        order = np.lexsort((number, key))
        key, number = key[order], number[order]
        order = order[np.append(True, (key[1:] != key[:-1]) | (number[1:] != number[:-1]))]
        held = held.select(["key", "number"]).take(pa.array(order))
        parities = parities[order].view(np.uint64)[:, None]
        found = have_neighbours(parities, held["key"].to_numpy(), words[order].astype(np.int64), min_similarity)
        return held.filter(pa.array(found))

    rows = stored(rows.groupBy("slice").applyInArrow(first, "key int, number long"), "close-lines")
    rows = _slices(rows.join(distinct.select("number", "parities", "words"), "number"), "key", SLICE_KEYS)

    def second(held: pa.Table) -> pa.Table:
        held = held.sort_by("key")
        parities = np.frombuffer(b"".join(held["parities"].to_pylist()), np.uint64).reshape(len(held), -1)
        key, number, words = (held[name].to_numpy() for name in ("key", "number", "words"))
        found = have_neighbours(parities, key, words, min_similarity)
        number = number[found]
        near = neighbourhoods(key[found], number, parities[found], words[found], min_similarity)
        return pa.table({"key": near, "number": number})

    return rows.groupBy("slice").applyInArrow(second, "key long, number long").distinct()


def pair_parities(line: list[int]) -> np.ndarray:
    """The ``word_parities`` of a line's pairs of neighbouring words. A changed word changes at most four bits."""
    words = np.array(line, np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]) >> np.uint64(20)
    return word_parities(pairs, np.array([len(pairs)]), PAIR_CLASSES)[0]


def verified_links(prints: np.ndarray, words: list[list[int]], min_similarity: float) -> list[tuple[int, int]]:
    """Links that join the lines of one key into their groups of similar lines.

    A line is compared with those of the closest SimHash first. Lines already joined aren't
    compared again, so a group of n like lines takes about n comparisons.
    """
    group, links = np.arange(len(prints)), []
    lengths, parities = np.array(list(map(len, words))), np.array(list(map(pair_parities, words)))
    most, held = 4 * changeable(lengths, min_similarity), list(map(Counter, words))
    for at in range(1, len(prints)):
        near = np.nonzero(np.minimum(lengths[:at], lengths[at]) >= min_similarity * np.maximum(lengths[:at], lengths[at]) - 1e-9)[0]
        near = near[changed_bits(parities[near], parities[at]) <= np.maximum(most[near], most[at])]
        near = near[np.argsort(np.bitwise_count(prints[near] ^ prints[at]), kind="stable")]
        while len(near):
            other, near = int(near[0]), near[1:]
            # Text that repeats a few words has few odd counts, so the counts themselves are compared too.
            if 4 * (held[other] - held[at]).total() > max(most[other], most[at]):
                continue
            if edit_similarity(words[other], words[at]) >= min_similarity:
                links.append((other, at))
                group[group == group[at]] = group[other]
                near = near[group[near] != group[at]]
    return links


def _line_links(candidates: DataFrame, min_similarity: float) -> DataFrame:
    """Verified links between the numbers of ``candidates`` (``number``, ``fingerprint``, ``keys``, ``line``)."""
    rows = _slices(candidates.select("number", "fingerprint", "line", F.explode("keys").alias("key")), "key", GROUP_LINES)

    def linked(lines: pd.DataFrame) -> pd.DataFrame:
        lines, links = lines.sort_values("key"), []
        keys, numbers = lines["key"].to_numpy(), lines["number"].to_numpy()
        prints, split = lines["fingerprint"].to_numpy().view(np.uint64), {}
        words = [split.get(line) or split.setdefault(line, word_hashes(line)) for line in lines["line"]]
        edges = [0, *(np.nonzero(keys[1:] != keys[:-1])[0] + 1).tolist(), len(lines)]
        for start, end in pairwise(edges):
            found = verified_links(prints[start:end], words[start:end], min_similarity)
            links += [(numbers[start + a], numbers[start + b]) for a, b in found]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.groupBy("slice").applyInPandas(linked, "a long, b long")


def _with_lines(places: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``places`` with the text of the line at each."""
    of = F.collect_list(F.struct("place", "fingerprint", "number", "keys")).alias("of")
    wanted = places.groupBy(F.col("place.id").alias("_id"), F.col("place.text_hash").alias("_hash")).agg(of)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    same = texts["id"].eqNullSafe(wanted["_id"]) & (F.xxhash64(texts["text"]) == wanted["_hash"])
    held = texts.join(wanted, same).select(F.split("text", "\n").alias("lines"), F.explode("of").alias("one"))
    return held.select("one.*", F.get("lines", F.col("one.place.line").cast("int")).alias("line"))


def repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """The ``place`` of every line to remove: all lines of a group of like lines but the first.

    The first line is that of the smallest document id, then of the smallest text hash and line number.
    """
    lines = stored(line_table(docs, id_column, text_column, min_similarity=min_similarity), "lines")
    distinct = lines.groupBy(F.col("hash_a").alias("number"), "hash_b").agg(
        F.min("place").alias("place"), F.count("*").alias("n"), *(F.max(c).alias(c) for c in ("words", "parities")),
        F.max_by("fingerprint", "parities").alias("fingerprint"),
    )
    distinct = stored(distinct.withColumn("hash_a", F.col("number")), "distinct-lines")
    near = _near_lines(lines, distinct, min_similarity).groupBy("number").agg(F.collect_list("key").alias("keys"))
    near = stored(near, "near-lines")
    like = stored(distinct.join(near, "number").select("place", "fingerprint", "number", "keys"), "like-lines")
    links = _line_links(_with_lines(like, docs, id_column, text_column), min_similarity)

    groups = connected_components(links)
    members = groups.select("component", F.col("node").alias("number")).unionByName(
        groups.select("component", F.col("component").alias("number")).distinct()
    )
    members = stored(members.join(like, "number").select("component", "number", "place"), "line-groups")
    first = stored(members.groupBy("component").agg(F.min("place").alias("_first")), "first-lines")
    firsts = members.join(first, "component").select("number", "_first")
    repeated = distinct.join(firsts, "number", "left").where("n > 1 OR _first IS NOT NULL")
    repeated = repeated.select("hash_a", "hash_b", F.coalesce("_first", "place").alias("_first"))
    found = lines.join(stored(repeated, "repeated-lines"), ["hash_a", "hash_b"])
    return found.where(~F.col("place").eqNullSafe(F.col("_first"))).select("place")


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """All documents in their own columns, without the lines that repeat an earlier one.

    Of lines of fewer than ``MIN_WORDS`` words, only exact repeats are removed. Blank lines always stay, and so do
    documents, even if no line is left of them. A NULL text stays NULL. Repeated rows with the same id and text keep the same lines.
    """
    places = repeated_lines(docs, id_column, text_column, min_similarity)
    removed = places.groupBy(F.col("place.id").alias("_id"), F.col("place.text_hash").alias("_hash"))
    removed = stored(removed.agg(F.collect_set("place.line").alias("_lines")), "removed-lines")
    text = docs[text_column]

    @F.pandas_udf("string")
    def without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        kept = []
        for text, drop in zip(texts, numbers, strict=True):
            if text is not None and drop is not None:
                gone = set(drop.tolist())
                text = "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)
            kept.append(text)
        return pd.Series(kept, dtype=object)

    same = docs[id_column].eqNullSafe(removed["_id"]) & (F.xxhash64(text) == removed["_hash"])
    columns = [without(text, removed["_lines"]).alias(c) if c == text_column else docs[c] for c in docs.columns]
    return docs.join(removed, same, "left").select(*columns)
