"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

The points of a shard come in random order. Each layer above the ground holds the
first sixteenth of the layer below, and the top is small enough to look at whole.
A search starts at the best point of the top and follows links to ever nearer ones,
keeping a beam of the best points seen. All queries of a block take each step
together, so that numpy does the work.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP, SHRINK = 256, 16
LINKS, BUILD_BEAM, NEAR = 16, 32, 16  # links of a point; candidates from the graph and from its own block
BLOCK, FOLLOWED = 1024, 4  # queries searched at once, and points of a beam followed in one step


@dataclass
class Graph:
    """Unit vectors (float32) and, for each layer from the ground up, the links of its points (-1: none)."""

    vectors: np.ndarray
    links: list[np.ndarray] = field(default_factory=list)

    @staticmethod
    def build(vectors: np.ndarray) -> Graph:
        """Link all points, layer by layer from the top; the vectors must come in random order."""
        graph, sizes = Graph(vectors), [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(-(-sizes[-1] // SHRINK))
        graph.links = [np.full((n, LINKS), -1, np.int32) for n in sizes[:-1]]
        for layer in range(len(sizes) - 2, -1, -1):
            done = 0
            while done < sizes[layer]:
                stop = min(sizes[layer], done + max(TOP, min(BLOCK, done)))
                graph._insert(layer, np.arange(done, stop, dtype=np.int32))
                done = stop
        return graph

    def search(self, queries: np.ndarray, beam: int, ground: int = 0, below: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Points near each query, best first, and their cosines; -1 and -inf where fewer are found.

        ``ground`` is the layer to end on, of which only points under ``below`` are linked yet.
        """
        top = self.vectors[:min(below or len(self.vectors), TOP if not self.links else -(-len(self.links[-1]) // SHRINK))]
        at = np.argmax(queries @ top.T, 1).astype(np.int32)[:, None]
        for layer in range(len(self.links) - 1, ground - 1, -1):
            at, cosines = self._beam(layer, queries, at, beam if layer == ground else FOLLOWED)
            if layer > ground:
                at = at[:, :1]
        if not self.links:
            cosines = queries @ top.T
            at = np.argsort(-cosines, 1, kind="stable")[:, :beam].astype(np.int32)
            cosines = np.take_along_axis(cosines, at, 1)
        return at, cosines

    def _beam(self, layer: int, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        links, n = self.links[layer], len(queries)
        seen = np.zeros((n, len(links)), bool)
        found, cosines = np.full((n, width), -1, np.int32), np.full((n, width), -np.inf, np.float32)
        found[:, 0] = start[:, 0]
        cosines[:, 0] = np.einsum("nd,nd->n", queries, self.vectors[start[:, 0]])
        seen[np.arange(n), start[:, 0]] = True
        fresh, active = found >= 0, np.arange(n)
        while len(active):
            # The best points of each beam that have not been followed yet.
            open_ = np.where(fresh[active], cosines[active], -np.inf)
            take = np.argpartition(-open_, min(FOLLOWED, width) - 1, 1)[:, :FOLLOWED]
            chosen = np.take_along_axis(open_, take, 1) > -np.inf
            active, take, chosen = active[(live := chosen.any(1))], take[live], chosen[live]
            if not len(active):
                break
            fresh[active[:, None], take] = False
            near = np.where(chosen[..., None], links[found[active[:, None], take]], -1).reshape(len(active), -1)
            near.sort(1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[active[:, None], near]] = -1
            rows, columns = np.nonzero(near >= 0)
            points = near[rows, columns]
            seen[active[rows], points] = True
            new = np.full(near.shape, -np.inf, np.float32)
            new[rows, columns] = np.einsum("nd,nd->n", queries[active[rows]], self.vectors[points])
            all_cosines = np.concatenate([cosines[active], new], 1)
            best = np.argpartition(-all_cosines, width - 1, 1)[:, :width]
            cosines[active] = np.take_along_axis(all_cosines, best, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], near], 1), best, 1)
            fresh[active] = np.take_along_axis(np.concatenate([fresh[active], near >= 0], 1), best, 1)
        order = np.argsort(-cosines, 1, kind="stable")
        return np.take_along_axis(found, order, 1), np.take_along_axis(cosines, order, 1)

    def _insert(self, layer: int, points: np.ndarray) -> None:
        vectors, links = self.vectors[points], self.links[layer]
        # Near points of the same block, which the graph does not know yet, and near points of the graph.
        among = vectors @ vectors.T
        np.fill_diagonal(among, -np.inf)
        near = points[np.argpartition(-among, min(NEAR, len(points)) - 1, 1)[:, :NEAR]]
        if points[0]:
            near = np.concatenate([near, self.search(vectors, BUILD_BEAM, layer, int(points[0]))[0]], 1)
        near = np.where(near == points[:, None], -1, near)
        links[points] = self._spread(points, near)
        # Link back: each linked point chooses anew among its old links and the new ones.
        rows, columns = np.nonzero(links[points] >= 0)
        back, source = links[points][rows, columns], points[rows]
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[back], self.vectors[source]), back))
        back, source = back[order], source[order]
        linked, first = np.unique(back, return_index=True)
        turn = np.arange(len(back)) - np.repeat(first, np.diff(np.append(first, len(back))))
        more = np.full((len(linked), LINKS), -1, np.int32)
        kept = turn < LINKS
        more[np.searchsorted(linked, back[kept]), turn[kept]] = source[kept]
        for i in range(0, len(linked), BLOCK):
            part = linked[i:i + BLOCK]
            links[part] = self._spread(part, np.concatenate([links[part], more[i:i + BLOCK]], 1))

    def _spread(self, points: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to LINKS of the points ``near`` each point: first those nearer to it than to any chosen before."""
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        vectors = self.vectors[near]
        cosines = np.where(near >= 0, np.einsum("ncd,nd->nc", vectors, self.vectors[points]), -np.inf)
        order = np.argsort(-cosines, 1, kind="stable")
        near, cosines, vectors = (np.take_along_axis(a, o, 1) for a, o in ((near, order), (cosines, order), (vectors, order[..., None])))
        between = vectors @ vectors.transpose(0, 2, 1)
        closest, chosen = np.full(near.shape, -np.inf), np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            chosen[:, i] = (near[:, i] >= 0) & (cosines[:, i] > closest[:, i]) & (chosen.sum(1) < LINKS)
            closest = np.where(chosen[:, i, None], np.maximum(closest, between[:, i]), closest)
        rank = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), 1, kind="stable")[:, :LINKS]
        out = np.full((len(points), LINKS), -1, np.int32)
        out[:, :rank.shape[1]] = np.take_along_axis(near, rank, 1)
        return out
