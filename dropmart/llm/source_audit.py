"""How the sources of a language differ in their words, from exact counts.

The terms that a language uses in enough documents are sorted and compiled into
minimal acyclic transducers of bounded size, which map each term to an ordinal in
byte order. The texts then stream through the transducers to be counted again, so
that counts are kept, moved and compared by number. Ordinals also break ties.

Frequencies are smoothed and scaled to integers, p = 1 + floor(10^9 (n + 1) / (N + V))
for a term seen n times among N, with V terms. The divergence of p from q is the sum of
floor((p - q)^2 / q) over all terms.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.llm.scratch import stored
from dropmart.llm.transducer import compile_keys

KEPT_FROM = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
# Terms per transducer, and the most that one pass over the texts loads.
BLOCK_TERMS = 100_000
LOADED_BYTES = 64 << 20
# Entries that a task gathers before it hands them on.
GATHERED = 500_000
# Ordinals and sources that are compared in one group.
ORDINALS_AT_ONCE = 1 << 13
SOURCES_AT_ONCE = 1 << 8

# Everything but letters is white space; only A to Z have another case here.
_LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """The runs of letters in a UTF-8 text, A to Z in lower case. All characters beyond ASCII are letters."""
    return text.translate(_LETTERS).split()


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, docs): in how many of the task's documents a term stands, in parts."""

    def parts() -> Iterator[pa.RecordBatch]:
        for lang, terms in counts.items():
            columns = [pa.repeat(lang, len(terms)), pa.array(list(terms), pa.binary()), pa.array(terms.values(), pa.int64())]
            yield pa.record_batch(columns, names=["lang", "term", "docs"])
        counts.clear()

    counts: dict[bytes, Counter] = defaultdict(Counter)
    gathered = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            terms = counts[lang.as_py()]
            gathered -= len(terms)
            terms.update(set(terms_of(text.as_py())))
            gathered += len(terms)
            if gathered >= GATHERED:
                yield from parts()
                gathered = 0
    yield from parts()


def _compiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(first, last, size, table): transducers of the task's sorted keys, each of a limited number of keys."""

    def block() -> pa.RecordBatch:
        built = compile_keys(keys)
        row = {"first": [keys[0]], "last": [keys[-1]], "size": [built.size], "table": [pickle.dumps(built)]}
        return pa.record_batch(row)

    keys: list[bytes] = []
    for batch in batches:
        for key in batch.column(0):
            keys.append(key.as_py())
            if len(keys) == BLOCK_TERMS:
                yield block()
                keys.clear()
    if keys:
        yield block()


def vocabulary(docs: DataFrame, kept_from: int = KEPT_FROM) -> DataFrame:
    """(lang, term) of each term in at least ``kept_from`` documents of its language, both in UTF-8 bytes."""
    found = docs.mapInArrow(_document_terms, "lang binary, term binary, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= kept_from).drop("docs")


class Ordinals:
    """Consecutive transducers as one: (language, term) to ordinal and back.

    An ordinal is the number of its transducer, times 2^32, plus its rank there.
    """

    def __init__(self, number: int, blocks: list[tuple[bytes, bytes, bytes]]) -> None:
        self.number = number
        self.firsts = [first for first, _, _ in blocks]
        self.lasts = [last for _, last, _ in blocks]
        self.tables = [pickle.loads(table) for _, _, table in blocks]

    def of(self, lang: bytes, term: bytes) -> int | None:
        key = lang + b"\0" + term
        block = bisect_right(self.firsts, key) - 1
        if block < 0 or key > self.lasts[block]:
            return None
        rank = self.tables[block].ordinal(key)
        return None if rank is None else (self.number + block << 32) + rank

    def term(self, ordinal: int) -> bytes:
        # Terms hold no NUL, so the last one ends the language.
        return self.tables[(ordinal >> 32) - self.number].key(ordinal & 0xFFFFFFFF).rpartition(b"\0")[2]


class KnownPlaces(dict):
    """The ordinals of a language's terms, looked up on first use; -1 for terms that the transducers lack."""

    def __init__(self, ordinals: Ordinals, lang: bytes) -> None:
        super().__init__()
        self.ordinals, self.lang = ordinals, lang

    def __missing__(self, term: bytes) -> int:
        place = self.ordinals.of(self.lang, term)
        self[term] = place = -1 if place is None else place
        return place


def _passes(blocks: DataFrame, loaded_bytes: int, use: Callable[[Broadcast, int, int], DataFrame]) -> DataFrame:
    """All rows of ``use(transducers, first number, number beyond the last)``, called for as many as fit in memory at a time."""
    plan = sorted((bytes(first), size) for first, size in blocks.select("first", "size").collect())
    context, parts, start = blocks.sparkSession.sparkContext, [], 0
    while start < len(plan) or not parts:
        end, total = start, 0
        while end < len(plan) and (end == start or total + plan[end][1] <= loaded_bytes):
            total += plan[end][1]
            end += 1
        rows = []
        if plan:
            rows = blocks.where(F.col("first").between(F.lit(plan[start][0]), F.lit(plan[end - 1][0])))
            rows = rows.select("first", "last", "table").collect()
        shipped = context.broadcast((start, sorted(tuple(map(bytes, row)) for row in rows)))
        parts.append(stored(use(shipped, start, end), "counted-terms"))
        shipped.destroy()
        start = end
    return reduce(DataFrame.unionByName, parts)


def _recount(docs: DataFrame, shipped: Broadcast) -> DataFrame:
    """(lang, source, ordinal, n): how often each source uses the terms of the loaded transducers."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinals = Ordinals(*shipped.value)
        places: dict[bytes, KnownPlaces] = {}
        counts: dict[tuple[bytes, bytes], Counter] = defaultdict(Counter)
        gathered = 0

        def parts() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in counts.items():
                known = places.setdefault(lang, KnownPlaces(ordinals, lang))
                found = np.fromiter(map(known.__getitem__, terms), np.int64, len(terms))
                times = np.fromiter(terms.values(), np.int64, len(terms))[found >= 0]
                found = found[found >= 0]
                columns = [pa.repeat(lang, found.size), pa.repeat(source, found.size), pa.array(found), pa.array(times)]
                yield pa.record_batch(columns, names=["lang", "source", "ordinal", "n"])
            counts.clear()
            if sum(map(len, places.values())) > 2 * GATHERED:
                places.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = counts[lang.as_py(), source.as_py()]
                gathered -= len(terms)
                terms.update(terms_of(text.as_py()))
                gathered += len(terms)
                if gathered >= GATHERED:
                    yield from parts()
                    gathered = 0
        yield from parts()

    found = docs.mapInArrow(counted, "lang binary, source binary, ordinal long, n long")
    return found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _spelled(ranked: DataFrame, shipped: Broadcast) -> DataFrame:
    """``ranked`` with ``item``, the term that the transducers hold at each ``ordinal``."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinals = Ordinals(*shipped.value)
        for batch in batches:
            items = pa.array([ordinals.term(place.as_py()) for place in batch["ordinal"]], pa.binary())
            yield batch.append_column("item", items)

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in ranked.schema)
    return ranked.mapInArrow(spelled, f"{fields}, item binary")


def _share(count: str, total: str) -> Column:
    """The scaled, smoothed frequency of a term seen ``count`` times among ``total``.

    Counts whose scaled value exceeds 64 bits are divided as decimals, so that it is exact for all.
    """
    plain = f"{SCALE} * ({count} + 1) div ({total} + terms)"
    above = f"cast({SCALE} as decimal(10, 0)) * (cast({count} as decimal(19, 0)) + 1)"
    exact = f"({above}) div cast({total} + terms as decimal(19, 0))"
    return F.expr(f"1 + if({count} < {(2**63 - 1) // SCALE - 1}, {plain}, {exact})")


def _pair_values(rows: pd.DataFrame) -> pd.DataFrame:
    """The divergence of every two sources over one range of terms, both ways.

    Rows without an ordinal give each source's share of a term that it lacks and the number of terms in range.
    """
    base = rows[rows["ordinal"].isna()].sort_values("place")
    seen = rows[rows["ordinal"].notna()]
    columns, ordinals = pd.factorize(seen["ordinal"])
    shares = np.repeat(base["p"].to_numpy()[:, None], ordinals.size + 1, axis=1)
    places, tiles = base["place"].to_numpy(), base["tile"].to_numpy()
    shares[np.searchsorted(places, seen["place"].to_numpy()), columns] = seen["p"].to_numpy()
    # The last column stands for all terms that none of these sources has.
    times = np.ones(ordinals.size + 1, np.int64)
    times[-1] = base["in_range"].iloc[0] - ordinals.size
    left, right = rows["left_tile"].iloc[0], rows["right_tile"].iloc[0]
    found = []
    for i, place in enumerate(places):
        others = np.flatnonzero(tiles == (right if tiles[i] == left else left))
        value = ((shares[i] - shares[others]) ** 2 // shares[others]) @ times
        found.append(pd.DataFrame({"place": place, "other": places[others], "value": value}))
    return pd.concat(found).assign(lang=base["lang"].iloc[0])[["lang", "place", "other", "value"]]


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language."""
    spot = F.expr(f"ordinal div {ORDINALS_AT_ONCE}")
    ranges = counts.groupBy("lang", spot.alias("spot")).agg(F.count_distinct("ordinal").alias("in_range"))
    named = groups.select("lang", "source", "place", "tile", "tiles", "total", "terms")
    lacking = ranges.join(named, "lang").select(
        "lang", "spot", "in_range", "place", "tile", "tiles", F.lit(None).cast("long").alias("ordinal"), _share("0", "total").alias("p")
    )
    having = counts.join(named, ["lang", "source"]).select(
        "lang", spot.alias("spot"), F.lit(None).cast("long").alias("in_range"), "place", "tile", "tiles", "ordinal", _share("n", "total").alias("p")
    )
    # Each group compares the sources of two tiles, or of one tile among themselves.
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other_tile")
    rows = having.unionByName(lacking).select("*", other)
    rows = rows.withColumns({"left_tile": F.least("tile", "other_tile"), "right_tile": F.greatest("tile", "other_tile")})
    values = rows.groupBy("lang", "spot", "left_tile", "right_tile").applyInPandas(
        _pair_values, "lang binary, place int, other int, value long"
    )
    values = values.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    one = groups.select("lang", "source", "place")
    two = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = one.join(two, "lang").where("place != other").join(values, ["lang", "place", "other"], "left")
    return pairs.select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def _striking_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """(lang, source, ordinal, value, rank): the terms that a source uses most above its language's share."""
    of_language = Window.partitionBy("lang", "ordinal")
    rows = counts.withColumn("lang_n", F.sum("n").over(of_language))
    rows = rows.join(groups.select("lang", "source", "total", "lang_total", "terms"), ["lang", "source"])
    rows = rows.withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")}).where("p > q")
    rows = rows.select("lang", "source", "ordinal", F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def audit_sources(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    kept_from: int = KEPT_FROM,
    top: int = TOP_TERMS,
    loaded_bytes: int = LOADED_BYTES,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from the others and from its language.

    Part ``pair`` ranks a source's divergence from every other source of the language.
    Part ``term`` ranks the ``top`` terms that the source uses more than the language
    does. Equal values go to the smaller item in byte order. NULL texts, languages and
    sources count as empty. Every row is a document, repeated rows too. A source
    without terms is compared like any other; a language without terms in
    ``kept_from`` documents has divergences of zero.

    At most ``loaded_bytes`` of the vocabulary are loaded at once. A larger one takes
    several passes over the texts.
    """
    names = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(n) for n, c in names.items()))
    kept = stored(vocabulary(texts.select("lang", "text"), kept_from), "vocabulary")
    keys = kept.select(F.concat("lang", F.lit(b"\0"), "term").alias("key"))
    keys = keys.repartitionByRange(kept.count() // BLOCK_TERMS + 1, "key").sortWithinPartitions("key")
    blocks = stored(keys.mapInArrow(_compiled, "first binary, last binary, size long, table binary"), "transducers")
    counts = _passes(blocks, loaded_bytes, lambda shipped, start, end: _recount(texts, shipped))

    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    language = Window.partitionBy("lang")
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"]).withColumns(
        {
            "lang_total": F.sum("total").over(language),
            "place": F.row_number().over(language.orderBy("source")) - 1,
            "sources": F.count("*").over(language),
        }
    )
    tile = {"tile": F.expr(f"int(place div {SOURCES_AT_ONCE})"), "tiles": F.expr(f"int((sources - 1) div {SOURCES_AT_ONCE}) + 1")}
    groups = stored(groups.withColumns(tile), "sources")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(counts, groups).withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair"))
    striking = stored(_striking_terms(counts, groups, top), "striking-terms").withColumn("part", F.lit("term"))

    def spell(shipped: Broadcast, start: int, end: int) -> DataFrame:
        return _spelled(striking.where(F.col("ordinal").between(start << 32, (end << 32) - 1)), shipped)

    found = pairs.unionByName(_passes(blocks, loaded_bytes, spell).drop("ordinal"))
    text = {name: F.col(name).cast("string") for name in ("lang", "source", "item")}
    return found.withColumns(text).select("lang", "source", "part", "item", "value", "rank")
