"""Exact and near copies, against plain comparisons of all rows."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from velotrail.llm import digest_index, simhash
from velotrail.llm.components import components


def normal(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def smallest(ids):
    return min((i for i in ids if i is not None), default=None)


def test_later_loads_meet_the_index(spark, scratch):
    first = spark.createDataFrame([(5, "a  b"), (7, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "a b"), (2, "d"), (3, "d")], "doc_id long, text string")
    index = digest_index.DigestIndex(spark, f"{scratch}/index", 4)
    assert {r["doc_id"] for r in index.add(first).where("kept").collect()} == {5, 7}
    assert {(r["doc_id"], r["keep_id"]) for r in index.add(second).collect()} == {(1, 5), (2, 2), (3, 2)}
    assert {r["doc_id"] for r in index.add(first).where("kept").collect()} == {5, 7}  # a repeated load changes nothing
    assert index.rows().count() == 3
    assert digest_index.drop_copies(second, digest_index.DigestIndex(spark, f"{scratch}/index", 4)).collect() == [(2, "d")]


def plain_fingerprint(text, words=4):
    tokens = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return 0
    grams = [tokens[i:i + words] for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_over_full_buckets_lose_no_link(spark, monkeypatch):
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2**62, 60)
    prints = np.unique(np.concatenate([base, *(base ^ (1 << draw.integers(0, 62, 60)) ^ (1 << draw.integers(0, 62, 60)) for _ in range(8))]))
    nodes = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints)], "fingerprint long, node long")

    def groups():
        return sorted(map(tuple, components(simhash.links(nodes, 4)).collect()))

    want = groups()
    monkeypatch.setattr(simhash, "BUCKET", 8)
    assert groups() == want
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    assert {n for n, _ in want} == set(np.flatnonzero(near.sum(1) > 1).tolist())


def test_gray_index_finds_what_a_scan_finds():
    draw = np.random.default_rng(1)
    prints = np.unique(draw.integers(0, 2**16, 3000, dtype=np.uint64) << np.uint64(20))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    query, member = simhash.GrayIndex(prints).search(prints[:200], 3)
    want = np.argwhere(np.bitwise_count(prints[:200, None] ^ prints) <= 3)
    assert sorted(zip(query.tolist(), member.tolist())) == sorted(map(tuple, want.tolist()))


def test_components_follow_long_chains(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    pair = spark.createDataFrame([(900, 901), (901, 900), (7000, 7000)], "a long, b long")
    found = dict(map(tuple, components(chain.union(pair)).collect()))
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}
    assert components(chain.where("false")).count() == 0


def test_exact_copies_are_dropped_by_row_not_by_id(spark):
    # Null and repeated ids beside unique texts, and fully repeated rows.
    rows = [(None, "copy"), (1, "copy"), (None, "alone"), (2, "first"), (2, "copy"), (3, "twice"), (3, "twice"), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("digest", F.lit("clash"))
    left = digest_index.drop_copies(docs, digest_index.new_index(spark, 4))
    assert left.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted(
        [(1, "copy"), (None, "alone"), (2, "first"), (3, "twice"), (4, None)], key=str)
