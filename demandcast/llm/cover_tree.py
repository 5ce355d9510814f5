"""A cover tree that answers inner-product searches exactly.

Every vector gets one more component that lifts it to the longest one's length. All then
lie on a sphere, where an inner product falls as the angle grows: a ball of directions
around a centre bounds the products of everything inside it, from above and from below.
"""

from __future__ import annotations

import heapq

import numpy as np

# Rows that a node may have without being divided further.
LEAF_ROWS = 256
# How much narrower than their parent's ball the balls of the next level are.
SHRINK = 0.85
# Low bits of a sorting key that hold a row's place by id; a tree has no more rows than fit them.
PLACE_BITS = 15
NOTHING = np.iinfo(np.int64).min
NO_LIMIT = 2**62


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact in 64-bit floats; missing components count as zero."""
    shared = min(a.shape[1], b.shape[1])
    return a[:, :shared] @ b[:, :shared].T


class CoverTree:
    """Nodes lie level by level, the children of one node next to each other; leaves hold runs of rows.

    ``ids`` ascend in the input. Rows are kept in the order of the leaves,
    ``place`` being where they stood.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        if len(ids) > 1 << PLACE_BITS:
            raise ValueError("too many rows for one tree")
        vectors = vectors.astype(np.float64)
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.length = max(lengths.max(initial=0.0), 1.0)
        if self.length**2 >= 2.0 ** (62 - PLACE_BITS):
            raise ValueError("components are too large for exact scores")
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.length**2 - lengths**2, 0.0))]) / self.length
        self._grow(lifted)
        self.ids, self.labels, self.vectors = ids[self.place], labels[self.place], vectors[self.place]
        self.by_place = ids
        self.centres = vectors[self.centre]

    def _grow(self, lifted: np.ndarray) -> None:
        def ball(rows: np.ndarray) -> tuple[np.ndarray, float]:
            return rows, float(np.arccos(np.clip((lifted[rows] @ lifted[rows[0]]).min(), -1.0, 1.0)))

        nodes, order, done = [ball(np.arange(len(lifted)))], [], 0
        self.children, self.rows = [], []
        for rows, radius in nodes:
            # Equal vectors cannot be told apart by any ball. The first row stays the centre on the next level.
            if len(rows) <= LEAF_ROWS or radius < 1e-6:
                self.children.append((0, 0))
                self.rows.append((done, done + len(rows)))
                order.append(rows)
                done += len(rows)
                continue
            first, reach = len(nodes), np.cos(radius * SHRINK)
            while len(rows):
                inside = lifted[rows] @ lifted[rows[0]] >= reach
                inside[0] = True
                nodes.append(ball(rows[inside]))
                rows = rows[~inside]
            self.children.append((first, len(nodes)))
            self.rows.append((0, 0))
        self.place = np.concatenate(order)
        self.centre = np.array([rows[0] for rows, _ in nodes])
        self.radius = np.array([radius for _, radius in nodes])

    def _bounds(self, queries: np.ndarray, lengths: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest product that a row of each node can have with each query."""
        scale = np.maximum(lengths, 1e-9)[:, None] * self.length
        angle = np.arccos(np.clip(products(queries, self.centres[first:last]) / scale, -1.0, 1.0))
        radius, slack = self.radius[first:last], 1.0 + 1e-6 * scale
        return (scale * np.cos(np.minimum(angle + radius, np.pi)) - slack, scale * np.cos(np.maximum(angle - radius, 0.0)) + slack)

    def search(self, wanted: "Wanted") -> None:
        """Take the nodes with the highest bound first; skip those whose products all miss the queries' windows."""
        lengths = np.sqrt((wanted.vectors**2).sum(axis=1))
        everyone = np.arange(len(wanted.vectors))
        heap = [(0.0, 0, everyone, np.full(len(everyone), np.inf))]
        while heap:
            _, node, queries, high = heapq.heappop(heap)
            queries = queries[high >= wanted.least[queries]]
            if not len(queries):
                continue
            first, last = self.children[node]
            if first == last:
                wanted.meet(queries, self, slice(*self.rows[node]))
                continue
            low, high = self._bounds(wanted.vectors[queries], lengths[queries], first, last)
            for i in range(last - first):
                may = (high[:, i] >= wanted.least[queries]) & (low[:, i] <= wanted.high[queries])
                if may.any():
                    heapq.heappush(heap, (-float(high[may, i].max()), first + i, queries[may], high[may, i]))


class Wanted:
    """Queries and the best ``k`` rows found for each so far, by falling score and rising id.

    A row counts for a query when their labels are equal (or differ, with
    ``same`` false), their ids differ and the score lies within ``low`` and
    ``high``. ``least`` is the score that a further row needs.
    """

    def __init__(self, ids, labels, vectors, low, high, k: int, same: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        self.low, self.high, self.least, self.same = low, high, low.copy(), same
        self.scores = np.full((len(ids), k), NOTHING)
        self.found = np.full((len(ids), k), NOTHING)

    def meet(self, queries: np.ndarray, tree: CoverTree, rows: slice) -> None:
        """Compare queries with a leaf's rows."""
        k, labels = self.scores.shape[1], self.labels[queries, None]
        scores = products(self.vectors[queries], tree.vectors[rows]).astype(np.int64)
        fits = (scores >= self.least[queries, None]) & (scores <= self.high[queries, None])
        fits &= ((tree.labels[rows] == labels) == self.same) & (tree.ids[rows] != self.ids[queries, None])
        some = fits.any(axis=1)
        if not some.any():
            return
        queries, scores, fits = queries[some], scores[some], fits[some]
        # One number orders rows by score and, where scores tie, by id.
        last = (1 << PLACE_BITS) - 1
        keys = np.where(fits, (scores << PLACE_BITS) + (last - tree.place[rows]), NOTHING)
        if keys.shape[1] > k:
            keys = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
        places = np.minimum(last - (keys & last), len(tree.by_place) - 1)
        new = np.where(keys == NOTHING, NOTHING, tree.by_place[places])
        scores = np.concatenate([self.scores[queries], np.where(keys == NOTHING, NOTHING, keys >> PLACE_BITS)], axis=1)
        found = np.concatenate([self.found[queries], new], axis=1)
        best = np.lexsort((found, ~scores), axis=1)[:, :k]
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)
        self.found[queries] = np.take_along_axis(found, best, axis=1)
        self.least[queries] = np.maximum(self.low[queries], self.scores[queries, -1])
