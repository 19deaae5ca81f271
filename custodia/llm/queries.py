"""Corpus jobs of the form ``job(spark, root)`` over the tables under ``root``.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html) are
Parquet files or folders. Tokeniser definitions are read from the folder named
by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import chunk_codec, licenses, packing, page_text, phrases, pii, simhash, token_counts, vector_groups, vector_topk


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group, to keep one document of each group."""
    groups = simhash.near_duplicate_groups(documents(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def anonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets, drawn with the secret in PII_KEY."""
    replaced = pii.replace_entities(documents(spark, root), pii.secret_key())
    return replaced.select("doc_id", "text", "lang", "source")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length")


def encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to compare corpora and tokenisers."""
    docs = documents(spark, root)
    path = tokenizer_file("byte_bpe_50k.json")
    ids = docs.select("doc_id", chunk_codec.encoded(docs, path).alias("ids"))
    return ids.withColumn("text", chunk_codec.decoded(docs, path)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token context."""
    counted = token_counts.count_tokens(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice found in documents, to keep or drop them by their terms."""
    scanned = licenses.scan_licenses(documents(spark, root).select("doc_id", "text"))
    return scanned.select("doc_id", F.inline("licenses"))


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, for vocabularies and boilerplate lists."""
    return phrases.collocations(documents(spark, root))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other furniture."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    text = pages.select("page_id", "url", page_text.extracted(pages).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return vector_topk.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors of equal label and a cosine of at least 0.98, to keep one of each group."""
    return vector_groups.near_vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
