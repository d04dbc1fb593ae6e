"""From raw documents to packed training sequences, in stages that each read what the one before kept.

Documents with a NULL or empty text pass the quality stage, since they hold nothing to judge.
The near-copy stage then takes them for copies of each other and keeps one. Removing lines can
empty a text, which is then treated alike. Packing counts a NULL text as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropmart.llm import bpe, line_dedup, near_dedup, packing, quality, secret_scan
from dropmart.llm.scratch import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a language model of trusted text finds improbable."""
    return quality.drop_rejected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that repeat an earlier line of the corpus exactly or nearly."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs, bpe.tokenizer_definition("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the whole ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
