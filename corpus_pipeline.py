"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and returns
a table. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrail.llm import digest_index, packing, quality, secret_scan, simhash
from velotrail.llm.queries import documents, vocabulary
from velotrail.session import stage


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return digest_index.drop_copies(docs, digest_index.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs, words=4, distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a marker."""
    return secret_scan.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them, ids included, into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), 2048, keep_ids=True)


STAGES = [
    ("quality rules", reject_poor),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next."""
    docs = documents(spark, folder)
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
