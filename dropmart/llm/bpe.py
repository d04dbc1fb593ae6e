"""Byte-pair encoding by a tokenization automaton compiled from the merge list.

The automaton reads tokens and accepts exactly the sequences that the merges
would produce. Its states are tokens: state t means that t was read last. At
first every base symbol may follow every other. Each merge u + v = w then adds
one gadget: it closes the arc v out of state u, gives the new state w the arcs that
v has at that moment, and lets w be read wherever u can be read at that moment.
The copied arcs are links to their origin with the time of the copy. They are
followed when an arc is first used and then kept in the transition table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KEPT_WORDS = 1_000_000


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()


def byte_level(text: str) -> str:
    """``text`` as byte-level vocabularies write it: one printable character per byte of its UTF-8 form."""
    return text.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def plain_words(chunk: str) -> list[str]:
    """The words of a chunk of letters that may end in one full stop or comma; empty for any other chunk.

    All usual split patterns keep letters together and apart from punctuation,
    so such chunks, which are most of a text, need no pattern matching.
    """
    if chunk.isalpha():
        return [chunk]
    return [chunk[:-1], chunk[-1]] if chunk[-1:] in (".", ",") and chunk[:-1].isalpha() else []


class MergeAutomaton:
    """Transitions between tokens, from merges in the order in which they apply."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int]) -> None:
        self.ids = vocabulary
        self.closed: dict[tuple[str, str], int] = {}
        self.made: dict[str, tuple[int, str, str]] = {}
        for time, (left, right) in enumerate(merges):
            self.closed[left, right] = time
            self.made[left + right] = (time, left, right)
        self.arcs: dict[tuple[str, str], bool] = {}
        self.longest = max(map(len, self.made), default=1)

    def may_follow(self, state: str, token: str) -> bool:
        """Whether ``token`` can be read in ``state``."""
        arc = self.arcs.get((state, token))
        if arc is None:
            arc = self.arcs[state, token] = self._resolve(state, token)
        return arc

    def _resolve(self, left: str, right: str) -> bool:
        # Follow the copies back in time. An arc closed before the copy was made is missing in it. Equal
        # merges apply from left to right, so one at the same time counts only against the right token.
        before, base = len(self.made) + 1, (-1, "", "")
        while self.closed.get((left, right), before) >= before:
            left_made, right_made = self.made.get(left, base), self.made.get(right, base)
            if left_made is base and right_made is base:
                return True
            if left_made[0] > right_made[0]:
                before, _, left = left_made
            else:
                before, right = right_made[0] + 1, right_made[1]
        return False

    def encode(self, word: str, suffix: str = "") -> list[int]:
        """The ids of the one accepted token sequence that spells ``word``, whose last symbol carries ``suffix``.

        Every part of an accepted sequence is accepted itself, so each position is
        reached in one state only. A position from which the end can't be reached
        is therefore tried once, and the time is linear in the word's length.
        """
        ids, arcs, path, dead = self.ids, self.arcs, [], set()
        at, state, size, end = 0, "", min(self.longest, len(word)), len(word)
        while at < end:
            while size:
                stop = at + size
                token = word[at:stop] if stop < end else word[at:] + suffix
                if token in ids and stop not in dead:
                    arc = arcs.get((state, token)) if at else True
                    if arc or (arc is None and self.may_follow(state, token)):
                        path.append((at, state, size, token))
                        at, state = stop, token
                        break
                size -= 1
            else:
                if not path:
                    raise ValueError(f"no tokens spell {word!r}")
                dead.add(at)
                at, state, size, _ = path.pop()
                size -= 1
                continue
            size = min(self.longest, end - at)
        return [ids[step[3]] for step in path]


class Codec:
    """Encodes and decodes text with a tokenizer file of word-final BPE.

    Normalization and splitting into words follow the file, and special tokens
    spelled out in a text are recognized. The file's truncation, padding and
    post-processing are not applied.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        rules = Tokenizer.from_str(definition)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = MergeAutomaton(merges, model["vocab"])
        self.special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.labels = {i: label for label, i in [*model["vocab"].items(), *self.special.items()]}
        self.chunks: dict[str, tuple[int, ...]] = {}

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        words = [byte_level(word) for word in plain_words(chunk)] or [word for word, _ in self.split(chunk)]
        ids = []
        for word in words:
            ids += self.automaton.encode(word, self.suffix)
        if len(self.chunks) >= KEPT_WORDS:
            self.chunks.clear()
        self.chunks[chunk] = tuple(ids)
        return self.chunks[chunk]

    def _plain(self, text: str) -> Iterator[tuple[int, ...]]:
        # No word reaches over a space, so the parts between spaces can be encoded apart and remembered.
        known = self.chunks.get
        for chunk in self.normalize(text).split(" "):
            if chunk:
                ids = known(chunk)
                yield self._chunk(chunk) if ids is None else ids

    def encode(self, text: str) -> list[int]:
        """The text's token ids."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<" in text else [text]
        special = self.special
        encoded = (((special[part],),) if part in special else self._plain(part) for part in parts)
        return list(chain.from_iterable(chain.from_iterable(encoded)))

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs that ``ids`` take, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


_codecs: dict[str, Codec] = {}


def shared_codec(definition: str) -> Codec:
    """The worker's codec for a tokenizer definition, compiled on first use."""
    if definition not in _codecs:
        _codecs[definition] = Codec(definition)
    return _codecs[definition]


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_documents(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, ids, decoded)`` per document: its token ids and the text decoded from them. NULL counts as empty."""
    return _map_texts(docs, definition, id_column, text_column, "ids array<int>, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_tokens, ids_sha256, decoded_sha256)`` per document, to compare encodings without storing them.

    The first digest is over the decimal ids separated by spaces, the second over the decoded text in UTF-8.
    """

    def digests(ids: list[int], decoded: str) -> tuple:
        spelled = " ".join(map(str, ids))
        return len(ids), hashlib.sha256(spelled.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _map_texts(docs, definition, id_column, text_column, fields, digests)


def _map_texts(docs: DataFrame, definition: str, id_column: str, text_column: str, fields: str, describe) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    names = [field.split()[0] for field in fields.split(", ")]
    kinds = {"ids array<int>": pa.list_(pa.int32()), "n_tokens long": pa.int64()}
    types = [kinds.get(field, pa.string()) for field in fields.split(", ")]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(shipped.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                rows.append(describe(ids, codec.decode(ids)))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.record_batch([batch.column(0), *columns], names=["id", *names])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(described, f"id {id_type}, {fields}").withColumnRenamed("id", id_column)
