"""Trees of bounding boxes over vectors, packed by sorting and tiling.

Rows are sorted by one coordinate and cut into slabs, every slab is sorted by the next
coordinate and cut again, and so on until the tiles hold one leaf's rows. Neighbouring
leaves share a parent. Each node's box gives, coordinate by coordinate, the interval of
inner products that its rows can have with a query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS = 256
CHILDREN = 16
NOTHING = (np.zeros(0), np.zeros(0, np.int64))


def tiles(vectors: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf. Coordinates are taken by falling spread, equal values by id."""
    axes = np.argsort(-vectors.std(axis=0), kind="stable") if vectors.size else []

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // LEAF_ROWS)
        if leaves <= 1:
            return [rows]
        if depth >= len(axes):
            return np.array_split(rows, leaves)
        slabs = int(np.ceil(leaves ** (1 / (len(axes) - depth))))
        size = LEAF_ROWS * -(-leaves // slabs)
        rows = rows[np.lexsort((ids[rows], vectors[rows, axes[depth]]))]
        return [tile for at in range(0, len(rows), size) for tile in cut(rows[at : at + size], depth + 1)]

    return cut(np.arange(len(ids)), 0)


@dataclass
class Query:
    """A vector with score windows, both ends included, and the ``k`` best rows found in each so far.

    Wanted are rows of the query's own label, or of all others; never the query itself.
    """

    query_id: int
    label: int
    vector: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    k: int
    same_label: bool
    best: list[tuple[np.ndarray, np.ndarray]] = field(init=False)
    floors: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.best = [NOTHING] * len(self.lows)
        # A row counts in a window from its low end on, or from the k-th best row's score.
        self.floors = self.lows.copy()

    def take(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Keep those of the given rows that are among the best: by falling score, then by id."""
        fits = (scores >= self.floors[:, None]) & (scores <= self.highs[:, None])
        if not fits.any():
            return
        fits &= ((labels == self.label) == self.same_label) & (ids != self.query_id)
        for window in np.flatnonzero(fits.any(axis=1)):
            found = np.concatenate([self.best[window][0], scores[fits[window]]])
            named = np.concatenate([self.best[window][1], ids[fits[window]]])
            order = np.lexsort((named, -found))[: self.k]
            self.best[window] = found[order], named[order]
            if len(order) == self.k:
                self.floors[window] = found[order[-1]]


class BoxTree:
    """A packed tree; ``vectors``, ``ids`` and ``labels`` are in the order of its leaves, which end at ``ends``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, ends: np.ndarray):
        self.vectors, self.ids, self.labels = vectors.astype(np.float64), ids, labels
        self.ends = ends
        self.starts = np.append(0, ends[:-1])
        # Boxes by level, leaves first, up to a single root.
        self.levels = [(np.minimum.reduceat(self.vectors, self.starts), np.maximum.reduceat(self.vectors, self.starts))]
        while len(self.levels[-1][0]) > 1:
            lower, upper = self.levels[-1]
            first = np.arange(0, len(lower), CHILDREN)
            self.levels.append((np.minimum.reduceat(lower, first), np.maximum.reduceat(upper, first)))

    def search(self, query: Query) -> None:
        """Offer the query every row that can matter, from the most promising node on.

        Nodes are left out if their scores can't meet a window, or all lie strictly below
        its k-th best row. Coordinates that only one side has count as 0.
        """
        shared = min(len(query.vector), self.vectors.shape[1])
        vector = query.vector[:shared]
        rising, falling = np.maximum(vector, 0), np.minimum(vector, 0)
        ceiling = query.highs.max()
        waiting: list[tuple[float, int, int, float, float]] = []

        def matters(low: float, high: float) -> bool:
            return bool(((high >= query.floors) & (low <= query.highs)).any())

        def push(level: int, first: int, last: int) -> None:
            lower, upper = (box[first:last, :shared] for box in self.levels[level])
            highest = upper @ rising + lower @ falling
            lowest = lower @ rising + upper @ falling
            for node, low, high in zip(range(first, last), lowest.tolist(), highest.tolist()):
                if matters(low, high):
                    heapq.heappush(waiting, (-min(high, ceiling), level, node, low, high))

        push(len(self.levels) - 1, 0, 1)
        while waiting:
            _, level, node, low, high = heapq.heappop(waiting)
            if not matters(low, high):
                continue
            if level:
                push(level - 1, node * CHILDREN, min((node + 1) * CHILDREN, len(self.levels[level - 1][0])))
            else:
                rows = slice(self.starts[node], self.ends[node])
                query.take(self.vectors[rows, :shared] @ vector, self.ids[rows], self.labels[rows])
