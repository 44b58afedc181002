"""Re-Pair grammar compression of token ids.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and
again. The rules form a grammar whose symbols each stand for a known number of
ids, so any span can be expanded without expanding what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A pair must occur this often in a shard to earn a rule.
MIN_COUNT = 8
MAX_PASSES = 8
# Rules made in one pass over the symbols at most, for the most frequent pairs.
RULES_A_PASS = 4096


@dataclass
class Grammar:
    """``symbols`` below ``base`` are token ids; ``base + i`` stands for the pair ``rules[i]``."""

    base: int
    rules: np.ndarray
    symbols: np.ndarray

    def lengths(self) -> np.ndarray:
        """The number of ids that each rule's symbol stands for."""
        out = np.ones(len(self.rules), np.int64)
        size = lambda s: 1 if s < self.base else int(out[s - self.base])
        for i, (left, right) in enumerate(self.rules.tolist()):
            out[i] = size(left) + size(right)
        return out

    def expand(self, lengths: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only the symbols that hold them are expanded."""
        each = np.ones(len(self.symbols), np.int64)
        ruled = self.symbols >= self.base
        each[ruled] = lengths[self.symbols[ruled].astype(np.int64) - self.base]
        ends = np.cumsum(each)
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        first, last = np.searchsorted(ends, [start, stop - 1], side="right") if stop > start else (0, -1)
        symbols = self.symbols[first : last + 1].astype(np.int64)
        if not len(symbols):
            return np.empty(0, np.uint32)
        skipped = start - int(ends[first] - each[first])
        while len(deep := np.flatnonzero(symbols >= self.base)):
            size = np.ones(len(symbols), np.int64)
            size[deep] = 2
            place = np.cumsum(size) - size
            out = np.empty(len(symbols) + len(deep), np.int64)
            out[place] = symbols
            pairs = self.rules[symbols[deep] - self.base]
            out[place[deep]], out[place[deep] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols[skipped : skipped + stop - start].astype(np.uint32)


def _frequent_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent values of ``keys``; where they occur, and which of them it is.

    Occurrences are found through a table of hash slots. A pair whose slot a more
    frequent one holds waits for a later pass.
    """
    found, n = np.unique(keys, return_counts=True)
    found, n = found[n >= MIN_COUNT], n[n >= MIN_COUNT]
    found = found[np.argsort(-n, kind="stable")[:RULES_A_PASS]]
    slot = lambda k: ((k * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int32)
    found = found[np.unique(slot(found), return_index=True)[1]]
    table = np.full(1 << 20, -1, np.int32)
    table[slot(found)] = np.arange(len(found))
    rule = table[slot(keys)]
    at = np.flatnonzero(rule >= 0)
    at = at[found[rule[at]] == keys[at]]
    return found, at, rule[at]


def compress(ids: np.ndarray, base: int) -> Grammar:
    """A grammar for ``ids``, all of which lie below ``base``."""
    symbols = ids.astype(np.uint64)
    rules: list[np.ndarray] = []
    count = 0
    for _ in range(MAX_PASSES):
        if len(symbols) < 2:
            break
        keys = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        pairs, at, rule = _frequent_pairs(keys)
        if not len(pairs):
            break
        # Overlapping pairs: take every other one of each run of neighbours.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        since = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at, rule = at[since % 2 == 0], rule[since % 2 == 0]
        symbols[at] = rule.astype(np.uint64) + np.uint64(base + count)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1))
        count += len(pairs)
    found = np.concatenate(rules) if rules else np.empty((0, 2))
    return Grammar(base, found.astype(np.uint32), symbols.astype(np.uint32))


def document(grammar: Grammar, lengths: np.ndarray, bounds: np.ndarray, i: int) -> np.ndarray:
    """The ids of the ``i``-th document of a shard, read without its other documents."""
    return grammar.expand(lengths, int(bounds[i]), int(bounds[i + 1]))
