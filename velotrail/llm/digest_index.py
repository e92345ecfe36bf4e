"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of one row per distinct text, bucketed and sorted
by digest. New documents are reduced to their digests, a sort-merge anti-join
finds those not yet indexed, and these are appended. Loading the same documents
again changes nothing, so a stopped load can simply be repeated.

Texts are equal when they are identical after each run of spaces, tabs and line
breaks is replaced by one space. A null text equals the empty one. Only digests
are shuffled, never texts, and copies are counted before the shuffle, so a text
that makes up a third of all rows costs one row per task.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.session import new_work_dir, stage

SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with its white space normalised, as lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "), 256)


class DigestIndex:
    """A digest table at ``path``; opening the same path again continues it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digests_{zlib.crc32(path.encode()):08x}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        """The indexed digests, each with the id of the document that stays."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index new documents and say which of them stay.

        Returns one row per document: ``doc_id``, ``keep_id`` (the document that
        stays for this text: an indexed one, else the smallest ``doc_id`` here),
        ``group_size`` (equal texts among these documents), ``kept`` and
        ``text_sha256``. A null ``doc_id`` counts as larger than any other. Rows
        that repeat both id and text share their answer. Other columns are ignored.
        """
        digests = stage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest(F.col("text")).alias("digest")), "digests")
        groups = stage(digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
        new = groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)
        keepers = groups.drop("keep_id").join(self.rows().hint("merge"), "digest")
        return digests.join(keepers, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"))


def new_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in a fresh shared folder."""
    return DigestIndex(spark, new_work_dir(spark, "digest-index"), buckets)


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents whose text is new, with all their columns; one of each group of copies stays.

    Rows are told apart by id and text together, so a unique text stays whatever its id
    is, null included. Of rows that repeat both, one stays.
    """
    decided = stage(index.add(docs).groupBy("doc_id", "text_sha256", "kept").count(), "decided")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("digest"))

    def among(some: DataFrame) -> tuple[DataFrame, Column]:
        some = some.select("doc_id", "text_sha256")
        return some, rows["digest"].eqNullSafe(some["text_sha256"]) & rows["id"].eqNullSafe(some["doc_id"])

    left = rows.join(*among(decided.where("NOT kept")), "left_anti")
    repeated = decided.where("kept AND count > 1")
    if not repeated.isEmpty():
        once = rows.join(*among(repeated), "left_semi").groupBy("id", "digest").agg(F.first("row").alias("row"))
        left = left.join(*among(repeated), "left_anti").select("row").union(once.select("row"))
    return left.select("row.*")
