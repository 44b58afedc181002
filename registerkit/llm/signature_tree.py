"""Similar sets of one family, found with signature trees.

Each set has a bitmap of its members' hashes. A tree's nodes hold the bitmaps of the
sets below them combined by OR, and the range of their sizes. Two trees are walked
together; a pair of nodes is left out if its sizes are too far apart, if its bitmaps
rule out a large enough overlap, or if all its sets are linked already. Pairs of sets
that remain are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 1024
LEAF = 16


def bitmap(members: np.ndarray) -> np.ndarray:
    """One bit for each member's hash, ``BITS`` in all."""
    flags = np.zeros(BITS, bool)
    flags[(members & np.uint64(BITS - 1)).astype(np.int64)] = True
    return np.packbits(flags).view(np.uint64)


@dataclass
class Node:
    """The sets ``first`` to ``last`` in the tree's order."""

    first: int
    last: int
    either: np.ndarray
    least: int
    most: int
    doubled: int
    children: tuple[Node, ...]


class Links:
    """Groups of sets linked so far; each is known by its smallest number."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = int(self.root[i])
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        self.root[max(a, b)] = min(a, b)

    def labels(self) -> np.ndarray:
        """The group of every set."""
        while (self.root != self.root[self.root]).any():
            self.root = self.root[self.root]
        return self.root


class SignatureTree:
    """A tree over sets of hashes, each sorted; sets of like size and content lie close."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.maps = np.stack([bitmap(s) for s in sets])
        # Members that share a bit with another: so much more than its bits a common part may hold.
        self.doubled = self.sizes - np.bitwise_count(self.maps).sum(axis=1)
        lowest = np.array([s[0] for s in sets], np.uint64)
        self.order = np.lexsort((lowest, self.sizes))
        self.top = self._build(0, len(sets))

    def _build(self, first: int, last: int) -> Node:
        own = self.order[first:last]
        children: tuple[Node, ...] = ()
        if last - first > LEAF:
            step = max(LEAF, -(-(last - first) // 8))
            children = tuple(self._build(i, min(i + step, last)) for i in range(first, last, step))
        sizes = self.sizes[own]
        either = np.bitwise_or.reduce(self.maps[own], axis=0)
        return Node(first, last, either, int(sizes.min()), int(sizes.max()), int(self.doubled[own].max()), children)

    def _needed(self, size: int | np.ndarray, other: int | np.ndarray) -> int | np.ndarray:
        """The least overlap at which sets of these sizes are similar."""
        return -(-self.percent * (size + other) // (100 + self.percent))

    def similar(self, i: int, j: int) -> bool:
        """Whether the overlap is at least ``percent`` of the union, exactly."""
        common = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
        return 100 * common >= self.percent * (self.sizes[i] + self.sizes[j] - common)

    def link(self, links: Links) -> None:
        """Join all sets that are connected through similar pairs."""
        for i, j in zip(self.order[:-1].tolist(), self.order[1:].tolist()):
            # Neighbours in the tree's order are likely to be similar.
            if links.find(i) != links.find(j) and self.similar(i, j):
                links.join(i, j)
        stack = [(self.top, self.top)]
        while stack:
            a, b = stack.pop()
            if a.least > b.least:
                a, b = b, a
            if 100 * a.most < self.percent * b.least:
                continue
            if int(np.bitwise_count(a.either & b.either).sum()) + min(a.doubled, b.doubled) < self._needed(a.least, b.least):
                continue
            if a.children or b.children:
                if self._linked(a, b, links):
                    continue
                if a is b:
                    stack += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
                elif a.last - a.first >= b.last - b.first:
                    stack += [(x, b) for x in a.children]
                else:
                    stack += [(a, y) for y in b.children]
            else:
                self._compare(a, b, links)

    def _linked(self, a: Node, b: Node, links: Links) -> bool:
        """Whether all sets below two nodes are in one group."""
        labels = links.labels()
        own, other = labels[self.order[a.first : a.last]], labels[self.order[b.first : b.last]]
        return bool((own == own[0]).all() and (other == own[0]).all())

    def _compare(self, a: Node, b: Node, links: Links) -> None:
        """Compare the sets of two leaves that may be similar and aren't linked yet."""
        own, other = self.order[a.first : a.last], self.order[b.first : b.last]
        labels = links.labels()
        common = np.bitwise_count(self.maps[own][:, None] & self.maps[other][None]).sum(axis=2)
        bound = common + np.minimum(self.doubled[own][:, None], self.doubled[other][None])
        may = bound >= self._needed(self.sizes[own][:, None], self.sizes[other][None])
        may &= labels[own][:, None] != labels[other][None]
        for i, j in zip(*np.nonzero(may)):
            x, y = int(own[i]), int(other[j])
            if links.find(x) != links.find(y) and self.similar(x, y):
                links.join(x, y)


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set it is connected to through similar pairs."""
    links = Links(len(sets))
    SignatureTree(sets, percent).link(links)
    return links.labels()
