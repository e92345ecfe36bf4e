"""The text operators applied to a folder of tables, with production parameters.

Each function takes ``(spark, folder)``, reads whole tables and whole texts, and
returns one row per document, or per piece of one. Token ids and texts are given
as digests, so that a result can be compared without moving the corpus. Vocabulary
files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.llm import byte_pairs, digest_index, divergence, language, near_vectors, packing, quality, records
from velotrail.llm import secret_scan, simhash, toxicity, whitening
from velotrail.llm.vectors import is_usable


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id, so that it never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by the multilingual rank file, and what they decode to."""
    encode, decode = byte_pairs.codec_functions(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))
    ids = documents(spark, folder).select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", byte_pairs.n_ids(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row per piece with its place."""
    return packing.pack_documents(documents(spark, folder), vocabulary("byte_bpe_50k.json"), 2048)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, by a digest index that starts empty."""
    return digest_index.new_index(spark).add(documents(spark, folder))


def record_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token-id files and read back, with a checksum of their ids."""
    read = records.record_round_trip(documents(spark, folder), vocabulary("byte_bpe_50k.json"))
    return read.select("doc_id", "start", byte_pairs.n_ids(F.col("ids")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    docs = documents(spark, folder)
    found = language.identify(docs, language.train(docs.where((_fold(3) != 1) & F.col("lang").isNotNull())))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known shape every document holds, and where all of them are."""
    found = secret_scan.scan(documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.describe(known), 256).alias("base_sha256"), secret_scan.describe(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it passes the rules."""
    return quality.judge(documents(spark, folder).select("doc_id", "text")).select("doc_id", *(
        f"quality.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, folder), words=4, distance=4)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them is held out from training."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.score(docs, toxicity.train(docs, labels.where(_fold(5) != 0))).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings whitened to their eight main components, as whole numbers of 1/1024."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(is_usable(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    return whitening.whiten(vectors.select("vec_id", whole.alias("x")), 8)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group of them."""
    return near_vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.95)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.audit(documents(spark, folder))
