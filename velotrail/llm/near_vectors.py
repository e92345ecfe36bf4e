"""Near-duplicate embeddings, found by graph search in every shard.

Equal vectors are counted together first. The rest is dealt to shards at random, each
with a graph to search (see ``neighbours``). A shard audits itself: it compares a sample
of its vectors with all others, and widens its beam until the search finds enough of
the links. Every vector then looks for near ones in every shard. Cosines are checked in
double precision, and tasks pass on counts and a spanning forest of the links they find,
never the links themselves, so a large group of near copies stays small.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.components import components
from velotrail.llm.neighbours import BLOCK, Graph
from velotrail.llm.vectors import is_usable, matrix
from velotrail.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROUNDING = 1e-5  # cosines in single precision are this exact
_CELL = ["dims", "shard", "part"]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)


def links_in(graph: Graph, points: np.ndarray, queries: np.ndarray, cosine: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of queries and of the graph's points (whose vectors are ``points``) that link, block by block.

    If a query's whole beam links, there may be more: it is compared with the whole shard.
    """
    for start in range(0, len(queries), BLOCK):
        exact = queries[start:start + BLOCK]
        units = _unit(exact)
        found, near = graph.search(units, beam)
        full = near[:, -1] >= cosine - _ROUNDING
        row, column = np.nonzero((near >= cosine - _ROUNDING) & ~full[:, None])
        pairs = [(row, found[row, column])]
        for many in np.array_split(np.flatnonzero(full), full.sum() // 64 + 1):
            row, column = np.nonzero(units[many] @ graph.vectors.T >= cosine - _ROUNDING)
            pairs.append((many[row], column))
        for row, column in pairs:
            for i in range(0, len(row), 100_000):
                a, b = (v.astype(np.float64) for v in (exact[row[i:i + 100_000]], points[column[i:i + 100_000]]))
                a_b, a_a, b_b = (np.einsum("nd,nd->n", x, y) for x, y in ((a, b), (a, a), (b, b)))
                sure = a_b / np.sqrt(a_a) / np.sqrt(b_b) >= cosine
                yield start + row[i:i + 100_000][sure], column[i:i + 100_000][sure]


def audited_beam(graph: Graph, points: np.ndarray, cosine: float, recall: float, sample: int = 1000) -> int:
    """The narrowest beam, of 8, 16, 32 ..., that finds the share ``recall`` of a sample's links, each to itself included."""
    queries = points[:sample]
    true = sum(int((_unit(part) @ graph.vectors.T >= cosine).sum()) for part in np.array_split(queries, len(queries) // 100 + 1))
    beam = 8
    while beam < len(points) and sum(len(a) for a, _ in links_in(graph, points, queries, cosine, beam)) < recall * true:
        beam *= 2
    return min(beam, len(points))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links between ids, each id with the smallest one it reaches, without those that are the smallest."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def near_vectors(rows: DataFrame, cosine: float = 0.95, recall: float = 0.99, shard_rows: int = 20_000, query_rows: int = 10_000) -> DataFrame:
    """Link the vectors ``embedding`` of ``vec_id`` whose cosine is at least ``cosine``.

    Returns one row per row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable over links, its own included) and ``kept`` (whether that is its own).
    A vector that is null, empty, zero or has an entry that is null or not finite links with
    nothing, and neither does a row without an id. Vectors link only with those of their
    own length. Equal vectors always link. Other columns are ignored.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    usable = is_usable(F.col("embedding")) & F.exists("embedding", lambda c: c != 0) & F.col("vec_id").isNotNull()
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stage(distinct.select(F.monotonically_increasing_id().alias("node"), F.size("embedding").alias("dims"), "*"), "vectors")
    n = distinct.count()
    shards, parts = -(-n // shard_rows) or 1, -(-n // query_rows) or 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node").sample(frac=1, random_state=1)
        points = matrix(group["embedding"])
        graph = Graph.build(_unit(points))
        state = points, graph.links, group["node"].to_numpy(), group["first_id"].to_numpy(), group["copies"].to_numpy(), audited_beam(graph, points, cosine, recall)
        return pd.DataFrame({"dims": [group["dims"].iloc[0]], "shard": [group["shard"].iloc[0]], "graph": [pickle.dumps(state)]})

    def look(queries: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        columns = ["node", "links", "a", "b"]
        if queries.empty or graphs.empty:
            return pd.DataFrame(columns=columns)
        points, links, nodes, ids, copies, beam = pickle.loads(graphs["graph"].iloc[0])
        own, own_ids, total, edges = queries["node"].to_numpy(), queries["first_id"].to_numpy(), np.zeros(len(queries), np.int64), []
        for a, b in links_in(Graph(_unit(points), links), points, matrix(queries["embedding"]), cosine, beam):
            other = own[a] != nodes[b]
            a, b = a[other], b[other]
            np.add.at(total, a, copies[b])
            edges.append(forest(own_ids[a], ids[b]))
        a, b = forest(*(np.concatenate(side) for side in zip(*edges))) if edges else ([], [])
        linked = np.flatnonzero(total)
        counts = pd.DataFrame({"node": own[linked], "links": total[linked]}, dtype="Int64")
        return pd.concat([counts, pd.DataFrame({"a": a, "b": b}, dtype="Int64")]).reindex(columns=columns)

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    # More partitions than groups, so that few groups meet in one task.
    graphs = stage(dealt.repartition(4 * shards, "dims", "shard").groupBy("dims", "shard").applyInPandas(build, "dims int, shard int, graph binary"), "graphs")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = distinct.withColumn("part", F.pmod(F.xxhash64("node", F.lit("part")), F.lit(parts)).cast("int")).withColumn("shard", each(shards))
    cells = 4 * shards * parts
    found = stage(
        queries.repartition(cells, *_CELL).groupBy(*_CELL).cogroup(graphs.withColumn("part", each(parts)).repartition(cells, *_CELL).groupBy(*_CELL))
        .applyInPandas(look, "node bigint, links bigint, a bigint, b bigint"), "vector-links")

    counts = found.where("node IS NOT NULL").groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.where("a IS NOT NULL").select("a", "b")).select(F.col("node").alias("first_id"), "component")
    known = distinct.join(counts, "node", "left").join(joined, "first_id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    result = rows.where(usable).join(known, "embedding").select("vec_id", "n_links", "component_id").unionByName(
        rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
