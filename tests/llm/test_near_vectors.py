"""Near-duplicate vectors, against comparing all with all."""

from __future__ import annotations

import numpy as np

from velotrail.llm import near_vectors


def brute_force(rows, cosine=0.95):
    """Links and groups of (id, vector) rows; None, zero and unfinished vectors link with nothing."""
    good = [i for i, (v, x) in enumerate(rows) if v is not None and x and None not in x and np.isfinite(x).all() and any(x)]
    links, root = [set() for _ in rows], [v for v, _ in rows]
    for size in {len(rows[i][1]) for i in good}:
        same = [i for i in good if len(rows[i][1]) == size]
        x = np.array([rows[i][1] for i in same], np.float64)
        x /= np.linalg.norm(x, axis=1)[:, None]
        for a, b in zip(*np.nonzero(x @ x.T >= cosine)):
            if a != b:
                links[same[a]].add(same[b])
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(links):
            least = min([root[i], *(root[j] for j in others)]) if others else root[i]
            changed, root[i] = changed or least != root[i], least
    return sorted(((v, len(links[i]), root[i], v == root[i]) for i, (v, _) in enumerate(rows)), key=str)


def made_rows(n=600, size=16):
    """Random vectors, a third of them near copies of one, pairs, equal and scaled vectors, and odd ones."""
    draw = np.random.default_rng(5)
    x = draw.standard_normal((n, size))
    x[:n // 3] = x[0] + draw.standard_normal((n // 3, size)) * 0.06
    x[300:320] = x[320:340] + draw.standard_normal((20, size)) * 0.05
    x[340:350], x[350:360] = x[340], x[360:370] * 3
    rows = [(int(i), [float(np.float32(c)) for c in row]) for i, row in zip(draw.permutation(n) * 3, x)]
    odd = [None, [], [0.0] * size, [1.0] * (size - 1) + [None], [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [1.0, 2.0], [2.0, 4.0]]
    return rows + [(10_000 + i, row) for i, row in enumerate(odd)] + [(None, rows[0][1])]


def test_links_and_groups_equal_comparing_all_with_all_over_several_shards(spark):
    rows = made_rows()
    table = spark.createDataFrame([(v, x, "clash") for v, x in rows], "vec_id bigint, embedding array<float>, part string").repartition(4)
    got = near_vectors.near_vectors(table, recall=1.0, shard_rows=250, query_rows=400).collect()
    assert sorted((tuple(r) for r in got), key=str) == [(v, n, c, True if v is None else k) for v, n, c, k in brute_force(rows)]


def test_graph_of_a_large_shard_finds_the_links():
    draw = np.random.default_rng(6)
    x = draw.standard_normal((6000, 32)).astype(np.float32)
    x[3000:4000] = x[:1000] + draw.standard_normal((1000, 32)) * 0.1
    x /= np.linalg.norm(x, axis=1)[:, None]
    x = x[draw.permutation(6000)]
    graph = near_vectors.Graph.build(x)
    beam = near_vectors.audited_beam(graph, x, 0.95, 0.99)
    found = sum(len(a) for a, _ in near_vectors.links_in(graph, x, x, 0.95, beam))
    assert 0.97 * (x @ x.T >= 0.95).sum() <= found <= (x @ x.T >= 0.95 - 1e-6).sum()


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
