"""The package's jobs over a folder of tables: ``documents``, ``pages``, ``embeddings`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm import (
    bpe,
    exact_dedup,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    source_audit,
    token_counts,
    top_k,
    warc,
)
from dropmart.llm.scratch import claim_folder
from dropmart.sources.storage import new_run_folder


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and the smallest document id of its group of near copies."""
    found = near_dedup.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, the document kept of it, and the text's SHA-256."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_dedup.exact_duplicates(docs, carry={"text_sha256": digest})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold of each page, read back after writing all pages to them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = new_run_folder(spark, "archives")
    warc.write_archives(warc.plan_revisits(pages), path, warc.train_dictionary(pages))
    claim_folder(spark, path)
    return warc.read_archives(spark, path, payloads=False).drop("url", "payload")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest integer inner product for every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = vectors.select("vec_id", top_k.quantised(F.col("embedding")).alias("values"))
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packing.pack(packing.token_pieces(docs, bpe.tokenizer_definition("byte_bpe_50k.json")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens and digests of its encoding and of the text decoded from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return bpe.encoding_digests(docs, bpe.tokenizer_definition("word_bpe_49k.json"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that repeat a line of the corpus exactly or nearly."""
    return line_dedup.drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, its language's limit and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return quality.classify(docs, labels)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's license phrases, notices and labels."""
    return licenses.find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that looks like a secret, with the forest's verdict."""
    return secret_scan.scan(spark.read.parquet(f"{folder}/documents.parquet"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it has more than 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_counts.token_counts(docs, token_counts.tokenizer_model("piece_bpe_32k.model"), limit=4096)


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of other sources and of its language."""
    return source_audit.audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
