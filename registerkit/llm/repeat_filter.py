"""A count-min filter of repeated values: which hashes may occur twice or more.

Every task sketches its values in the cells of a table; merged over all tasks, a
cell tells whether it was hit at least twice. Counts are only ever too high, so a
repeated value always passes and dropping the rest loses nothing. The sketch's rows
are built one after the other, each with a hash of its own and from the values that
passed the row before. A table has a fixed largest size, which bounds what is
merged, collected and broadcast; beyond it more single values pass, and results
stay the same. It is merged in a fixed number of segments, so a larger corpus makes
more rows to merge only by having more text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm.shipping import ship_library
from registerkit.llm.text_arrays import binary_column, blocks, mix
from registerkit.workspace import new_run_dir

# A table of 2**28 cells, one bit each, takes 32 MB.
MAX_CELL_BITS = 28
# Cells are sent as 16-bit places in pieces of a segment; there are up to 2**7 segments.
PIECE_BITS = 16
SEGMENT_NUMBER_BITS = 7
# Hits of a cell are counted up to here.
MOST_HITS = 255
# Cells for the ids of documents: 4 MB.
ID_BITS = 25
# One hash for each row of the sketch.
_SEEDS = (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25, 0xD1342543DE82EF95)


def cell_bits(docs: DataFrame, text: str = "text", bytes_a_value: int = 2, most: int | None = None) -> int:
    """Bits that number the cells: about one cell for every few bytes of text, within bounds."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(most or MAX_CELL_BITS, max(PIECE_BITS, (size // bytes_a_value).bit_length()))


def _cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((values * np.uint64(_SEEDS[row])) >> np.uint64(64 - bits)).astype(np.int64)


class RepeatFilter:
    """Tells which values may occur often; without a table every value passes."""

    def __init__(self, shared: Broadcast | None, row: int, bits: int) -> None:
        self.shared, self.row, self.bits = shared, row, bits

    def __call__(self, values: np.ndarray) -> np.ndarray:
        if self.shared is None:
            return np.ones(len(values), bool)
        cell = _cells(values, self.row, self.bits)
        return (self.shared.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1

    def free(self) -> None:
        """Remove the table from the executors."""
        if self.shared is not None:
            self.shared.destroy()


def _segment_bits(bits: int) -> int:
    """Bits that number the cells of one segment of a table with 2**bits cells."""
    return max(PIECE_BITS, bits - SEGMENT_NUMBER_BITS)


def _sketched(cells: np.ndarray, bits: int, most: int) -> pa.RecordBatch:
    """The cells that a block's values hit, a row for each segment; no cell more than ``most`` times."""
    cells = np.sort(cells)
    spare = np.zeros(len(cells), bool)
    spare[most:] = cells[most:] == cells[:-most]
    cells = cells[~spare]
    segment, start = np.unique(cells >> _segment_bits(bits), return_index=True)
    pieces = np.bincount(cells >> PIECE_BITS, minlength=1 << (bits - PIECE_BITS)).astype(np.uint32)
    pieces = pieces.reshape(-1, 1 << (_segment_bits(bits) - PIECE_BITS))[segment]
    low = (cells & ((1 << PIECE_BITS) - 1)).astype(np.uint16)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(segment),
            binary_column(pieces.ravel(), np.arange(len(segment) + 1) * pieces.shape[1]),
            binary_column(low, np.append(start, len(low))),
        ],
        names=["segment", "pieces", "cells"],
    )


def _merge(least: tuple[int, ...], bits: int):
    """Bitmaps of the cells that all tasks together hit ``least`` times, one for each of its numbers."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, pieces, low in zip(batch["segment"].to_pylist(), batch["pieces"], batch["cells"]):
                if segment not in counts:
                    counts[segment] = np.zeros(1 << _segment_bits(bits), np.uint8)
                sizes = np.frombuffer(pieces.as_buffer(), np.uint32)
                cells = np.repeat(np.arange(len(sizes)) << PIECE_BITS, sizes) + np.frombuffer(low.as_buffer(), np.uint16)
                first = np.flatnonzero(np.diff(cells, prepend=-1))
                hits, cells = np.diff(first, append=len(cells)), cells[first]
                counts[segment][cells] = np.minimum(counts[segment][cells] + hits, MOST_HITS)
        for segment, count in counts.items():
            for level, n in enumerate(least):
                full = np.packbits(count >= n, bitorder="little").tobytes()
                yield pa.RecordBatch.from_pydict(
                    {"segment": pa.array([segment]), "level": pa.array([level]), "cells": pa.array([full])}
                )

    return merge


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose doc_id may be among ``ids``, and those whose doc_id isn't.

    Only the former need to be joined with ``ids``, so the texts of the latter stay where they are.
    """
    numbers = lambda rows: mix(rows.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64))
    (listed,) = repeat_filter(ids.select("doc_id", F.lit("").alias("text")), numbers, ID_BITS, least=(1,))

    def choose(wanted: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(listed(numbers(batch)) == wanted))

        return docs.mapInArrow(pick, docs.schema)

    return choose(True), choose(False)


def repeat_filter(
    docs: DataFrame,
    values: Callable[[pa.RecordBatch], np.ndarray],
    bits: int,
    rounds: int = 1,
    least: tuple[int, ...] = (2,),
) -> list[RepeatFilter]:
    """Filters of the hashes that ``values`` takes from blocks of ``docs`` (with a ``text`` column).

    One filter for each number in ``least``, at most MOST_HITS, passes the hashes that may occur so often.
    """
    spark = docs.sparkSession
    ship_library(spark)
    found = [RepeatFilter(None, 0, bits)]
    for row in range(rounds):
        before = found[0]

        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                hashes = values(block)
                cells = _cells(hashes[before(hashes)], row, bits)
                if len(cells):
                    yield _sketched(cells, bits, max(least))

        segments = docs.mapInArrow(sketch, "segment long, pieces binary, cells binary").repartition("segment")
        # Written by all tasks at once and then read bit by bit, so the table is whole only in its own array.
        folder = new_run_dir(spark, "repeat-filter")
        segments.mapInArrow(_merge(least, bits), "segment long, level long, cells binary").write.parquet(folder)
        tables, width = np.zeros((len(least), 1 << (bits - 3)), np.uint8), 1 << (_segment_bits(bits) - 3)
        for part in spark.read.parquet(folder).toLocalIterator():
            tables[part.level, part.segment * width : (part.segment + 1) * width] = np.frombuffer(part.cells, np.uint8)
        before.free()
        found = [RepeatFilter(spark.sparkContext.broadcast(table), row, bits) for table in tables]
    return found
