"""Token counts by byte-pair merging with a heap and a linked list.

A word's characters form a linked list. A heap holds every adjacent pair that
the vocabulary can join, best rank first; joining the popped pair may put two
new ones on the heap. The count is the number of initial symbols minus the
number of merges, so no token is ever looked up or emitted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

KEPT_WORDS = 1_000_000
SPACE = "▁"


class MergeCounter(dict):
    """Counts a text's tokens under a BPE model with byte fallback; remembers the counts of recent words."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        rules = SentencePieceProcessor(model_proto=model)
        numbers = range(rules.get_piece_size())
        if any(map(rules.is_unused, numbers)):
            raise ValueError("models with unused pieces are not supported")
        plain = [i for i in numbers if not (rules.is_control(i) or rules.is_unknown(i) or rules.is_byte(i))]
        self.normalize = rules.normalize
        self.ranks = {rules.id_to_piece(i): -rules.get_score(i) for i in plain}
        self.words = self._word_pattern()

    def _word_pattern(self) -> re.Pattern:
        # Pieces hold spaces only in front, so no merge reaches over the end of a word. Control
        # characters outside the vocabulary never merge and would only make words look different.
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ranks):
            return re.compile("(?s).+")
        alone = "".join(re.escape(chr(i)) for i in range(32) if chr(i) not in self.ranks)
        return re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = count = self.merged_size(word)
        return count

    def merged_size(self, word: str) -> int:
        """The number of tokens of one word: its initial symbols minus the merges."""
        ranks, symbols, end = self.ranks, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pairs = [(ranks[pair], i, pair) for i, pair in enumerate(map("".join, zip(word, word[1:]))) if pair in ranks]
        heapify(pairs)
        # A character that the vocabulary lacks stands for its bytes, which never merge.
        size = sum(1 if symbol in ranks else len(symbol.encode()) for symbol in symbols)
        while pairs:
            _, left, joined = heappop(pairs)
            right = after[left]
            if right >= end or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue  # an earlier merge took one of the two
            size -= 1
            symbols[left], symbols[right] = joined, ""
            beyond = after[left] = after[right]
            if beyond < end:
                before[beyond] = left
                if (pair := joined + symbols[beyond]) in ranks:
                    heappush(pairs, (ranks[pair], left, pair))
            ahead = before[left]
            if ahead >= 0 and (pair := symbols[ahead] + joined) in ranks:
                heappush(pairs, (ranks[pair], ahead, pair))
        return size

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        return sum(map(self.__getitem__, self.words.findall(self.normalize(text))))


_counters: dict[bytes, MergeCounter] = {}


def shared_counter(model: bytes) -> MergeCounter:
    """The worker's counter for a model, built on first use."""
    if model not in _counters:
        _counters[model] = MergeCounter(model)
    return _counters[model]


def tokenizer_model(name: str, folder: str | None = None) -> bytes:
    """The bytes of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_counts(
    docs: DataFrame, model: bytes, limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id_column, n_bytes, n_tokens, over_limit)`` per row: its text's size in UTF-8 and in tokens.

    Whole texts are counted, without begin, end or other added tokens; a special
    token spelled out in a text is ordinary text. A NULL text counts as empty and
    has no tokens. Repeated rows and rows with a NULL id are each counted.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(shipped.value)
        for batch in batches:
            sizes = pa.array([counter.count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), sizes], names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counts = rows.mapInArrow(counted, f"id {id_type}, n_bytes long, n_tokens long")
    return counts.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
