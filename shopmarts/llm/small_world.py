"""A hierarchical navigable small-world graph in flat numpy arrays.

Vectors are added many at a time, so that numpy works on whole blocks of them. Layer 0
holds every vector; each higher layer holds the first sixteenth of the one below, so the
vectors must come in random order. A search scans the small top layer, walks down and
keeps the best vectors seen in layer 0.
"""

from __future__ import annotations

import numpy as np

NARROWING = 16  # how many vectors of a layer there are for one of the layer above
TOP_LAYER = 64
HOPS = 8  # vectors left at a time


def rows_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices, pair by pair."""
    return np.einsum("ij,ij->i", a, b)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each row, highest first."""
    k = min(k, scores.shape[1])
    top = np.argpartition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k:]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)


class SmallWorld:
    """Searches unit vectors by inner product.

    ``links[layer]`` has one row of neighbours per vector of the layer, -1 where it has
    fewer. ``width`` is the most links that a vector keeps, ``effort`` how many vectors a
    search holds on to, and ``block`` how many vectors are added at a time. While a layer
    holds at most ``dense`` vectors, new ones are compared with all of them.
    """

    def __init__(self, vectors: np.ndarray, width: int = 32, effort: int = 64, block: int = 4096, dense: int = 8192):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        self.width, self.effort, self.block, self.dense = width, effort, block, dense
        sizes = [len(vectors)]
        while sizes[-1] > TOP_LAYER:
            sizes.append(-(-sizes[-1] // NARROWING))
        self.links: list[np.ndarray] = [np.zeros((0, width), np.int32)] * len(sizes)
        for layer in reversed(range(len(sizes) - 1)):
            self.links[layer] = self._linked(layer, sizes[layer])
        self.top = sizes[-1]

    def _linked(self, layer: int, size: int) -> np.ndarray:
        """The neighbours of the first ``size`` vectors among each other."""
        links = np.full((size, 2 * self.width), -1, np.int32)
        filled = np.zeros(size, np.int64)
        self.top = min(size, TOP_LAYER)
        for at in range(0, size, self.block):
            end = min(size, at + self.block)
            for low in range(at, end, 256):
                fresh = np.arange(low, min(end, low + 256))
                near, scores = self._candidates(links, layer, fresh, at, end)
                chosen = self._spread(near, scores, self.width // 2)
                links[fresh, :chosen.shape[1]] = chosen
                filled[fresh] = (chosen >= 0).sum(1)
            self._link_back(links, filled, np.arange(at, end))
        full = np.flatnonzero(filled > self.width)
        self._prune(links, filled, full)
        return np.ascontiguousarray(links[:, :self.width])

    def _candidates(self, links, layer, fresh, at, end):
        """Near vectors among those in place and those that are added together with ``fresh``."""
        queries = self.vectors[fresh]
        first = 0 if at <= self.dense else at
        scores = queries @ self.vectors[first:end].T
        scores[np.arange(len(fresh)), fresh - first] = -np.inf
        near = best(scores, self.effort)
        scores = np.take_along_axis(scores, near, 1)
        near = np.where(np.isfinite(scores), near + first, -1)
        if first:
            old, old_scores = self._walk(links, queries, self._starts(queries, layer), self.effort)
            near, scores = np.hstack((near, old)), np.hstack((scores, old_scores))
            order = best(scores, self.effort)
            near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        return near, scores

    def _spread(self, near: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` neighbours in different directions, then the nearest of the others.

        A candidate that is nearer to a chosen neighbour than to the vector itself can be
        reached through that neighbour.
        """
        points = self.vectors[near]
        between = np.matmul(points, points.transpose(0, 2, 1))
        open_, chosen = near >= 0, np.zeros(near.shape, bool)
        count = np.zeros(len(near), np.int64)
        for j in range(near.shape[1]):
            take = open_[:, j] & (count < most)
            chosen[:, j] = take
            count += take
            open_[:, j + 1:] &= ~(take[:, None] & (between[:, j, j + 1:] > scores[:, j + 1:]))
        order = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(near, order, 1)

    def _prune(self, links: np.ndarray, filled: np.ndarray, nodes: np.ndarray) -> None:
        """Cut the neighbours of some vectors down to ``width``."""
        for low in range(0, len(nodes), 1024):
            part = nodes[low:low + 1024]
            near = links[part]
            scores = np.where(near >= 0, np.einsum("ijk,ik->ij", self.vectors[near], self.vectors[part]), -np.inf)
            order = np.argsort(-scores, axis=1, kind="stable")
            near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
            kept = self._spread(near, scores, self.width)
            links[part] = -1
            links[part, :self.width] = kept
            filled[part] = (kept >= 0).sum(1)

    def _link_back(self, links: np.ndarray, filled: np.ndarray, fresh: np.ndarray) -> None:
        """Let the neighbours of new vectors link to them, the nearest first where room is short."""
        near = links[fresh, :self.width // 2]
        source, target = np.repeat(fresh, near.shape[1]), near.ravel()
        source, target = source[target >= 0], target[target >= 0]
        score = np.concatenate([rows_of(self.vectors[source[i:i + 65536]], self.vectors[target[i:i + 65536]])
                                for i in range(0, len(source), 65536)] or [np.zeros(0, np.float32)])
        order = np.lexsort((-score, target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        self._prune(links, filled, nodes[filled[nodes] + count > links.shape[1]])
        slot = filled[target] + np.arange(len(target)) - np.repeat(first, count)
        room = slot < links.shape[1]
        links[target[room], slot[room]] = source[room]
        filled[nodes] = np.minimum(filled[nodes] + count, links.shape[1])

    def _starts(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Where to enter a layer: the nearest vectors found in the layers above it."""
        near = best(queries @ self.vectors[:self.top].T, 4)
        for above in range(len(self.links) - 2, layer, -1):
            near = self._walk(self.links[above], queries, near, 4)[0]
        return near

    def _walk(self, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, keep: int):
        """The best ``keep`` vectors met by following links from the best vectors not yet left.

        Several vectors are left at a time, so that few steps do much work each.
        """
        keep = max(keep, starts.shape[1])
        near = np.full((len(queries), keep), -1, np.int64)
        near[:, :starts.shape[1]] = starts
        scores = np.where(near >= 0, np.einsum("ijk,ik->ij", self.vectors[near], queries), -np.inf)
        waiting = near >= 0
        seen = np.full((len(queries), len(links)), -1, np.int32)
        live = np.arange(len(queries))
        seen[live[:, None], starts] = 0
        hops = min(HOPS, keep)
        while len(live):
            head = np.where(waiting[live], scores[live], -np.inf)
            pick = np.argpartition(head, keep - hops, axis=1)[:, keep - hops:]
            going = np.take_along_axis(head, pick, 1) > -np.inf
            some = going.any(1)
            live, pick, going = live[some], pick[some], going[some]
            if not len(live):
                break
            waiting[live[:, None], pick] = False
            following = links[near[live[:, None], pick]]
            following[~going] = -1
            following = following.reshape(len(live), -1)
            spot = np.flatnonzero((following >= 0) & (seen[live[:, None], following] < 0))
            node, row = following.ravel()[spot], live[spot // following.shape[1]]
            # Of a vector that several links lead to, the last one written counts.
            seen[row, node] = spot
            once = seen[row, node] == spot
            spot, node, row = spot[once], node[once], row[once]
            more = np.full(following.shape, -np.inf, np.float32)
            more.ravel()[spot] = rows_of(self.vectors[node], queries[row])
            pool = np.hstack((scores[live], more))
            top = np.argpartition(pool, pool.shape[1] - keep, axis=1)[:, pool.shape[1] - keep:]
            near[live] = np.take_along_axis(np.hstack((near[live], following)), top, 1)
            scores[live] = np.take_along_axis(pool, top, 1)
            waiting[live] = np.take_along_axis(np.hstack((waiting[live], np.isfinite(more))), top, 1)
        near[~np.isfinite(scores)] = -1
        return near, scores

    def search(self, queries: np.ndarray, keep: int | None = None) -> np.ndarray:
        """About the nearest ``keep`` vectors of each query, in no order, -1 where there are fewer."""
        keep = keep or self.effort
        queries = np.ascontiguousarray(queries, dtype=np.float32)
        if len(self.links) == 1:
            return np.broadcast_to(np.arange(len(self.vectors)), (len(queries), len(self.vectors)))
        if not len(queries):
            return np.zeros((0, keep), np.int64)
        step = max(16, min(256, (1 << 25) // len(self.vectors)))
        return np.concatenate([self._walk(self.links[0], queries[i:i + step], self._starts(queries[i:i + step], 0), keep)[0]
                               for i in range(0, len(queries), step)])
