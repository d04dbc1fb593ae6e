"""SimHash fingerprints of texts.

A fingerprint has 64 bits. A bit is set if it is set in more than half of the
hashes of a text's features, so texts that share most features differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_SEED = 42
CHUNK = 1 << 16


def majority_bits(hashes: np.ndarray) -> int:
    """The 64 majority bits of unsigned 64-bit ``hashes`` as an unsigned integer; zero for none."""
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def group_majorities(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """``majority_bits`` of each stretch ``hashes[start:end]``; stretches are in order, apart and not empty."""
    if len(hashes) > CHUNK or not len(starts):
        return [majority_bits(hashes[start:end]) for start, end in zip(starts, ends, strict=True)]
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    edges = np.column_stack([starts, ends]).ravel()
    counts = np.add.reduceat(bits, edges[edges < len(hashes)], axis=0, dtype=np.int32)[::2]
    packed = np.packbits(counts * 2 > (ends - starts)[:, None], axis=1)
    return packed.view(">u8").ravel().tolist()


def text_fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """The fingerprint of a text's word shingles, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle has one shingle, one without words none.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    shingles = zip(*(words[i:] for i in range(width)), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(b" ".join(shingle), HASH_SEED) for shingle in shingles]
    return majority_bits(np.array(hashes, dtype=np.uint64))


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words_per_shingle: int = 3) -> DataFrame:
    """``(id_column, fingerprint)`` for each document; a NULL text counts as empty. Fingerprints are signed longs."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (text_fingerprint(text.as_py() or "", words_per_shingle) for text in batch.column(1))
            signed = np.fromiter(bits, dtype=np.uint64, count=batch.num_rows).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(signed)], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {id_type}, fingerprint long").withColumnRenamed("id", id_column)
