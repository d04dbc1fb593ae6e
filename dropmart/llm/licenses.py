"""License notices in texts, found through an index of their rarest words.

The index says where each notice has its ``INDEXED_WORDS`` key words that fewest documents of the
corpus hold. Looking up a text's words there gives, for each index word, the places where a
notice could start. Places that all its index words agree on are compared with
the whole notice: its key phrases, version included, must stand word for word, and its score is the share
of its words in place.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.llm.scratch import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SCORE = 0.8
INDEXED_WORDS = 2

# Key phrases whose every occurrence counts, and the license family each names.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}



class Notice(NamedTuple):
    """Usual wording of a license notice, with the key phrases that it can't do without; the first one names the license."""

    label: str
    keys: tuple[str, ...]
    text: str


GNU_LICENSES = {
    "gpl": ("gnu general public license", ("1", "2", "3")),
    "lgpl": ("gnu lesser general public license", ("2 1", "3")),
    "agpl": ("gnu affero general public license", ("3",)),
}
CREATIVE_COMMONS = {
    "by": "attribution",
    "by nc": "attribution noncommercial",
    "by nd": "attribution noderivatives",
    "by sa": "attribution sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
    "by nc sa": "attribution noncommercial sharealike",
}
CREATIVE_COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
OTHER_NOTICES = [
    Notice("apache-2.0", ("apache license", "version 2 0"), "licensed under the apache license version 2 0"),
    Notice("boost-1.0", ("boost software license", "version 1 0"), "distributed under the boost software license version 1 0"),
    Notice(
        "bsd",
        ("source and binary forms",),
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    Notice("epl-2.0", ("eclipse public license", "2 0"), "under the terms of the eclipse public license 2 0"),
    Notice("epl-2.0", ("eclipse public license", "v 2 0"), "under the terms of the eclipse public license v 2 0"),
    Notice(
        "isc",
        ("with or without fee is hereby granted",),
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    ),
    Notice("mit", ("mit license",), "released under the mit license"),
    Notice(
        "mit",
        ("permission is hereby granted", "free of charge"),
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    Notice("mpl-2.0", ("mozilla public license", "v 2 0"), "subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", ("free and unencumbered software",), "this is free and unencumbered software released into the public domain"),
]


def notices() -> list[Notice]:
    """All known notices, those of each version of the licenses that have several included."""
    found = list(OTHER_NOTICES)
    for short, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            label = f"{short}-{version.replace(' ', '.') if ' ' in version else f'{version}.0'}"
            published = f"under the terms of the {name} as published by the free software foundation"
            found += [
                Notice(label, (name, f"version {version}"), f"licensed under the {name} version {version}"),
                Notice(label, (name, f"v{version}"), f"licensed under the {name} v{version}"),
                Notice(label, (name, f"version {version}"), f"{published} either version {version} of the license"),
                Notice(label, (name, f"version {version}"), f"{published} version {version} of the license"),
                Notice(label, (name, f"version {version}"), f"under the terms of version {version} of the {name}"),
            ]
    for short, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            label = f"cc-{short.replace(' ', '-')}-{version.replace(' ', '.')}"
            found += [
                Notice(label, (f"cc {short} {version}",), f"licensed under cc {short} {version}"),
                Notice(label, (f"creative commons {name} {version}",), f"under a creative commons {name} {version}"),
            ]
    return found


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case. NULL counts as empty."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _starts(phrase: list[str], documents: dict[str, int]) -> Column:
    """Where ``phrase`` starts in the column ``words``: NULL in texts without its rarest word."""
    offset = min(range(len(phrase)), key=lambda at: documents.get(phrase[at], 0))
    anchored = F.transform("words", lambda word, at: F.when(word == phrase[offset], at - offset))
    whole = F.filter(anchored, lambda at: (at >= 0) & (F.slice("words", at + 1, len(phrase)) == _literal(phrase)))
    return F.when(F.array_contains("words", phrase[offset]), whole)


def key_places(notice: Notice) -> list[int]:
    """Where in its text the words of a notice's key phrases stand."""
    words, places = notice.text.split(), []
    for key in notice.keys:
        phrase = key.split()
        start = next(at for at in range(len(words)) if words[at : at + len(phrase)] == phrase)
        places += range(start, start + len(phrase))
    return places


def _aligned(known: list[Notice], documents: dict[str, int]) -> Column:
    """(``notice``, ``score``) for each place in ``words`` that has all key phrases of one of the ``known`` notices.

    ``documents`` tells how many documents hold each word.
    """
    texts = [notice.text.split() for notice in known]
    longest = max(map(len, texts))
    # A notice's first words may be missing at the start of a text.
    words = F.concat(F.array_repeat(F.lit(""), longest), "words")

    postings: list[dict[str, list[tuple[int, int]]]] = [{} for _ in range(INDEXED_WORDS)]
    for number, (notice, text) in enumerate(zip(known, texts, strict=True)):
        first_places = {text[at]: at for at in reversed(key_places(notice))}
        rarest = sorted(first_places, key=lambda word: (documents.get(word, 0), word))[:INDEXED_WORDS]
        for held, word in zip(postings, rarest, strict=True):
            held.setdefault(word, []).append((number, first_places[word]))

    def starts(held: dict[str, list[tuple[int, int]]]) -> Column:
        # A notice and its start as one number, so that equal ones are found by hashing.
        places = F.filter(F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at"))), lambda x: x.word.isin(*held))
        index = F.create_map(*(
            part
            for word, found in held.items()
            for part in (F.lit(word), F.array(*(F.lit(number - place * len(known)) for number, place in found)))
        ))
        return F.flatten(F.transform(places, lambda x: F.transform(index[x.word], lambda shift: x["at"] * len(known) + shift)))

    agreed = reduce(F.array_intersect, map(starts, postings))
    wording = F.array(*map(_literal, texts))
    needed = F.array(*(F.array(*(F.lit(at in places) for at in range(len(text)))) for places, text in zip(map(key_places, known), texts, strict=True)))

    def compared(place: Column) -> Column:
        notice = F.pmod(place, F.lit(len(known)))
        text = F.get(wording, notice)
        start = F.floor(place / len(known)).cast("int")
        in_place = F.zip_with(text, F.slice(words, start + 1, F.size(text)), lambda a, b: F.coalesce(a == b, F.lit(False)))
        complete = F.forall(F.zip_with(F.get(needed, notice), in_place, lambda key, same: same | ~key), lambda fits: fits)
        share = F.size(F.filter(in_place, lambda same: same)) / F.size(text)
        return F.struct(notice.alias("notice"), F.when(complete, share).otherwise(0.0).alias("score"))

    return F.transform(F.filter(agreed, lambda place: place >= 0), compared)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its license phrases and notices.

    ``n_base`` counts the places of all ``PHRASES``; ``first_word`` and ``last_word`` are the smallest
    and largest (from 0), NULL for none. ``base_labels`` names their families and ``labels`` also the licenses of all
    ``notices`` with a score of at least ``MIN_SCORE``; both are sorted and comma-joined. ``score`` is the best score of
    any notice whose key phrases are there, 0 for none. An empty or NULL text has no words and labels. Repeated rows give repeated rows.
    """
    known = notices()
    names = list(dict.fromkeys([*PHRASES, *(notice.keys[0] for notice in known)]))
    vocabulary = sorted({word for phrase in [*names, *(key for notice in known for key in notice.keys)] for word in phrase.split()})
    rows = docs.select(F.col(id_column).alias("_id"), words_of(F.col(text_column)).alias("words"))
    rows = rows.select("*", F.array_intersect("words", _literal(vocabulary)).alias("known"))
    # Names that hold all words of a shorter one need no test of their own.
    shortest = [name for name in names if not any(set(other.split()) < set(name.split()) for other in names)]
    complete = [F.size(F.array_except(_literal(name.split()), "known")) == 0 for name in shortest]
    held = F.when(reduce(lambda a, b: a | b, complete), F.col("words"))
    rows = stored(rows.select("_id", F.size("words").cast("long").alias("n_words"), "known", held.alias("words")), "license-words")

    counts = rows.select(F.explode("known").alias("word")).groupBy("word").count().collect()
    documents = {row["word"]: row["count"] for row in counts}
    starts = {phrase: f"_at{i}" for i, phrase in enumerate(PHRASES)}
    rows = rows.select("*", *(_starts(phrase.split(), documents).alias(name) for phrase, name in starts.items()))
    rows = rows.withColumn("_found", F.coalesce(_aligned(known, documents), F.array().cast("array<struct<notice:int,score:double>>")))

    none = F.array().cast("array<int>")
    places = F.flatten(F.array(*(F.coalesce(name, none) for name in starts.values())))
    base = F.array_compact(F.array(*(F.when(F.size(starts[phrase]) > 0, F.lit(label)) for phrase, label in PHRASES.items())))
    accepted = F.filter("_found", lambda found: found.score >= MIN_SCORE)
    noticed = F.transform(accepted, lambda found: F.get(_literal([notice.label for notice in known]), found.notice))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        F.col("_id").alias(id_column),
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, noticed)).alias("labels"),
        F.coalesce(F.array_max(F.transform("_found", lambda found: found.score)), F.lit(0.0)).alias("score"),
    )
