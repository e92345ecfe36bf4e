"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint has 64 bits; a bit is set if it is set in over half of
the hashes of the document's word shingles. Documents whose fingerprints differ
in few bits are linked, and linked documents form components.

Finding the links is exact. Fingerprints that differ in at most ``k`` bits agree
wholly in one of ``k + 1`` blocks of bits, so each distinct fingerprint goes to
one bucket per block. Within a bucket, fingerprints are sorted by Gray rank,
which puts similar ones side by side. Runs of them form the nodes of a tree that
hold the bits all members share. A search adds up the differing bits on its way
down and leaves out every node where there are too many.

A bucket returns a spanning forest, never its pairs. A bucket with more than
``BUCKET`` fingerprints is dealt to parts, and each pair of parts is searched by
a task of its own, so memory stays bounded and no link is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.components import components
from velotrail.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
BUCKET = 20_000
_FAN = 16  # children per node of the index


def fingerprint(text: str | None, words: int = 4) -> int:
    """The fingerprint of a text's shingles of ``words`` words, as an unsigned 64-bit number.

    Letters A to Z are lower-cased; words end at spaces, tabs and line breaks.
    A text of fewer words is one shingle, and a text without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return 0
    n, votes, digest = max(1, len(tokens) - words + 1), np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for start in range(0, n, 100_000):
        stop = min(n, start + 100_000)
        grams = zip(*(tokens[start + k:stop + k] for k in range(words))) if len(tokens) > words else [tokens]
        hashes = np.array([digest(gram, SEED) for gram in map(b" ".join, grams)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its bits as a signed bigint) of every whole text."""
    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="uint64").astype("int64")

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), bits("text").alias("fingerprint"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of its group. Documents without words
    share fingerprint 0 and are linked like any others. A null ``doc_id`` gets the
    smallest id of its group, or null when the group has no other; null and empty
    texts, repeated rows and further columns are allowed.
    """
    prints = stage(fingerprints(docs, words), "fingerprints")
    # A group of equal fingerprints is one node, named by its smallest document.
    nodes = stage(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    found = components(links(nodes, distance))
    groups = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def links(nodes: DataFrame, distance: int) -> DataFrame:
    """Edges ``a, b`` that connect all ``nodes(fingerprint, node)`` within ``distance`` bits of each other."""
    edges = [round(i * 64 / (distance + 1)) for i in range(distance + 2)]
    keys = F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1).alias("bits"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))))
    members = nodes.select("fingerprint", "node", F.explode(keys).alias("key")).select("fingerprint", "node", "key.*")
    # Few buckets can be over-full: at most (distance + 1) * nodes / BUCKET of them.
    full = members.groupBy("block", "bits").count().where(F.col("count") > BUCKET).withColumn(
        "parts", F.ceil(F.col("count") / (BUCKET / 2)).cast("int")).drop("count")
    members = members.join(full, ["block", "bits"], "left")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(part, other).alias("p"), F.greatest(part, other).alias("q")))
    whole = F.array(F.struct(F.lit(0).alias("p"), F.lit(0).alias("q")))
    dealt = members.withColumn("pair", F.explode(F.when(F.col("parts").isNull(), whole).otherwise(pairs)))
    dealt = dealt.select("block", "bits", "pair.p", "pair.q", "fingerprint", "node")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = batch[["block", "bits", "p", "q"]].to_numpy()
            starts = np.append(0, np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1)
            yield forest(batch.iloc[:starts[-1]], starts[:-1])
            rest = batch.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield forest(rest, np.array([0]))

    def forest(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        prints, node = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy(np.int64)
        roots = bucket_roots(prints, starts, distance)
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"a": node[linked], "b": node[roots[linked]]})

    sort = ["block", "bits", "p", "q"]
    return dealt.repartition(*sort).sortWithinPartitions(*sort).mapInPandas(search, "a bigint, b bigint")


def bucket_roots(prints: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the position of one it is connected to; equal for a connected group.

    ``starts`` says where each bucket begins. Small buckets are compared side by
    side, all at once; larger ones through the hierarchical index.
    """
    roots = np.arange(len(prints))
    sizes = np.diff(np.append(starts, len(prints)))
    small = sizes <= 64
    for size in np.unique(sizes[small & (sizes > 1)]):
        first = starts[sizes == size]
        i, j = np.triu_indices(size, 1)
        step = max(1, 2_000_000 // len(i))
        for k in range(0, len(first), step):
            a, b = (first[k:k + step, None] + i).ravel(), (first[k:k + step, None] + j).ravel()
            near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
            join(roots, a[near], b[near])
    for start, size in zip(starts[~small], sizes[~small]):
        order = start + np.argsort(gray_rank(prints[start:start + size]))
        index = GrayIndex(prints[order])
        for k in range(0, size, 512):
            a, b = index.search(prints[order[k:k + 512]], distance)
            join(roots, order[a + k], order[b])
    return roots


def join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; afterwards every root points at itself."""
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (nxt := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = nxt


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each number in the Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints sorted by Gray rank.

    A node stands for up to 16 neighbours. It holds the bits that all of them
    share and that its parent does not hold yet, as a mask and a pattern.
    """

    def __init__(self, prints: np.ndarray):
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        pattern, mask = prints, np.full(len(prints), full)
        levels = [(pattern, mask)]
        while len(pattern) > _FAN:
            at = np.arange(0, len(pattern), _FAN)
            ones, zeros = np.bitwise_and.reduceat(pattern & mask, at), np.bitwise_and.reduceat(~pattern & mask, at)
            pattern, mask = ones, ones | zeros
            levels.append((pattern, mask))
        self.levels = []
        for depth, (pattern, mask) in enumerate(levels):
            if depth + 1 < len(levels):  # leave to the parent what it holds
                mask = mask & ~np.repeat(levels[depth + 1][1], _FAN)[:len(mask)]
            self.levels.append((pattern, mask))

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) that differ in at most ``distance`` bits."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differ = np.zeros(len(query), np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, mask = self.levels[depth]
            differ = differ + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            near = differ <= distance
            query, node, differ = query[near], node[near], differ[near]
            if depth:
                children = (node[:, None] * _FAN + np.arange(_FAN)).ravel()
                there = children < len(self.levels[depth - 1][0])
                query, differ, node = np.repeat(query, _FAN)[there], np.repeat(differ, _FAN)[there], children[there]
        return query, node


def drop_near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns."""
    groups = near_duplicates(docs, words, distance)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
