"""License phrases and notices against a plain search of every place. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from dropmart.llm import licenses

GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
LABELS = {
    "Licensed under CC BY 3.0": "cc-by,cc-by-3.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "Licensed under the GNU General Public License, version 1": "gpl,gpl-1.0",
    "Licensed under the GNU General Public License, version 4": "gpl",
    GPL_HEADER: "gpl,gpl-2.0",
    GPL_HEADER.replace("General", "Lesser General").replace("version 2", "version 2.1"): "lgpl-2.1",
    "under the GNU General Public License v3": "gpl,gpl-3.0",
    "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this program": "mit",
    "The Apache License is long. Version 2.0 is its latest version.": "apache",
    "Released under the MIT license, or licensed under the Apache License, Version 2.0": "apache,apache-2.0,mit",
    "We publish under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
    "Permission to speak is hereby granted": "",
}


def searched(text: str | None) -> tuple:
    """What to find in ``text``, by trying every phrase and notice at every place."""
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(licenses.WORD, lowered)
    stands = lambda phrase, at: words[at : at + len(phrase)] == phrase
    places = {label: [at for at in range(len(words)) if stands(phrase.split(), at)] for phrase, label in licenses.PHRASES.items()}
    base, best, labels = {label for label, found in places.items() if found}, 0.0, set()
    for notice in licenses.notices():
        wanted = notice.text.split()
        keys = licenses.key_places(notice)
        for start in range(-len(wanted), len(words)):
            same = [0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(wanted)]
            if all(same[at] for at in keys):
                best = max(best, sum(same) / len(same))
                if sum(same) / len(same) >= licenses.MIN_SCORE:
                    labels.add(notice.label)
    every = sorted(at for found in places.values() for at in found)
    ends = (every[0], every[-1]) if every else (None, None)
    return len(words), len(every), *ends, ",".join(sorted(base)), ",".join(sorted(base | labels)), pytest.approx(best)


def test_notices_name_license_and_version(spark):
    rows = spark.createDataFrame(list(enumerate(LABELS)), "doc_id long, text string")
    found = {row.doc_id: row.labels for row in licenses.find_licenses(rows).collect()}
    assert found == dict(enumerate(LABELS.values()))


def test_everything_found_equals_a_plain_search(spark):
    choose = random.Random(3)
    vocabulary = sorted({word for notice in licenses.notices() for word in notice.text.split()} | {"x", "É"})
    texts = [None, "", "GNU", *LABELS]
    for _ in range(300):
        words = []
        for _ in range(choose.randrange(1, 5)):
            words += choose.choice(licenses.notices()).text.split() + choose.choices(vocabulary, k=choose.randrange(4))
        for _ in range(choose.randrange(4)):
            words[choose.randrange(len(words))] = choose.choice(vocabulary)
        texts.append(choose.choice([" ", "\n# ", "-"]).join(words[choose.randrange(3) :]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: tuple(row)[1:] for row in licenses.find_licenses(rows).collect()}
    for number, text in enumerate(texts):
        assert found[number] == searched(text), text
