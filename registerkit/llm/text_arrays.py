"""Vectorised words, word hashes and shingles of Arrow text columns.

A word is a run of bytes other than ASCII white space (U+0020, U+0009..U+000D).
Words and runs of words are compared by polynomial hashes taken from running
sums, so the hash of any span costs a few array operations whatever its length.
NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the working memory for texts of any length.
CHUNK = 1 << 19
BLOCK_BYTES = 2 << 20

_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Letters and digits, and all that isn't ASCII.
_IS_LETTER = np.ones(256, bool)
_IS_LETTER[:128] = [chr(c).isalnum() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
LOWER_VALUES = _BYTE_VALUES[_LOWER]
# Two odd multipliers give two independent fingerprints of one span.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of ``h`` so that every bit range is usable as a hash."""
    h = h ^ (h >> np.uint64(33))
    h *= _MIX_A
    h ^= h >> np.uint64(33)
    h *= _MIX_B
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64."""
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal spans hash alike wherever they lie.

    ``starts`` and ``ends`` ascend and no span is empty.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, a + CHUNK, side="right")))
        b = int(ends[j - 1])
        up, down = _powers(base, 1 << max(20, (b - a).bit_length()))
        total = np.empty(b - a + 1, np.uint64)
        total[0] = 0
        np.cumsum(values[a:b] * up[: b - a], out=total[1:])
        s = starts[i:j] - a
        out[i:j] = (total[ends[i:j] - a] - total[s]) * down[s]
        i = j
    return mix(out + np.uint64(1))


@dataclass
class Words:
    """The words of a block of texts.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``starts`` and ``ends``
    are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, of its A-Z lower-cased form if ``lower``."""
        values = LOWER_VALUES if lower else _BYTE_VALUES
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            a = int(self.starts[i])
            j = max(i + 1, int(np.searchsorted(self.ends, a + CHUNK, side="right")))
            piece = values[self.data[a : int(self.ends[j - 1])]]
            out[i:j] = span_hashes(piece, self.starts[i:j] - a, self.ends[i:j] - a)
            i = j
        return out

    def text_of_word(self) -> np.ndarray:
        """The number of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """Positions of the words at which ``size`` words of the same text begin."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        return np.flatnonzero(left >= size)


def words_of(texts: pa.Array, letters: bool = False) -> Words:
    """The words of every text of an Arrow string array; with ``letters``, ASCII punctuation ends words too."""
    data, bounds = text_bytes(texts)
    inside = (_IS_LETTER if letters else _IS_WORD)[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    runs = np.flatnonzero(inside[at[:-1]]) if len(data) else np.empty(0, np.int64)
    starts, ends = at[runs], at[runs + 1]
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``max_bytes`` of text, one row at least."""
    for batch in batches:
        bounds = text_bytes(batch.column(text))[1]
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + max_bytes, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every run, in a row."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``; 0 where they are equal."""
    running = np.cumsum(values)
    total = np.zeros(len(values) + 1, running.dtype)
    total[1:] = running
    return total[bounds[1:]] - total[bounds[:-1]]


def binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array whose row i holds the little-endian bytes of ``flat[bounds[i]:bounds[i + 1]]``."""
    flat = np.ascontiguousarray(flat)
    offsets = (bounds * flat.itemsize).astype(np.int64)
    wide = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
    return wide.cast(pa.binary())
