"""Removal of word windows that an earlier document already has.

Word windows are hashed and counted in a count-min filter first. Only windows that
may repeat are shuffled, and those are grouped exactly by 96-bit fingerprints,
so the filter saves work and never loses a repeat. Each block of rows sends one row
for each window it holds, for its smallest doc_id, so a passage that a third of the
corpus shares stays a small group. Only the texts of documents that lose words are
shuffled, to meet the list of their repeated windows.

NULL and empty texts have no words. Texts shorter than a window keep all words.
Rows with equal doc_id don't count as earlier than each other; rows without doc_id
are left as they are. Extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registerkit.llm.repeat_filter import cell_bits, repeat_filter
from registerkit.llm.text_arrays import BASES, Words, blocks, mix, span_hashes, words_of
from registerkit.workspace import new_run_dir

WINDOW = 13
FILTER_ROUNDS = 2
# Cells that tell which documents lose words: 4 MB whatever their number.
ID_BITS = 25


def window_hashes(words: Words, size: int, base: int = BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words begin, and their hashes."""
    at = words.windows(size)
    return at, span_hashes(words.hashes(), at, at + size, base)


def _distinct_windows(size: int):
    """The hashes of the windows of each text, each once a text."""

    def values(block: pa.RecordBatch) -> np.ndarray:
        words = words_of(block.column("text"))
        at, h = window_hashes(words, size)
        return h[_first_in_text(h, words.text_of_word()[at])]

    return values


def _first_in_text(h: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks values other than those a text has had before."""
    # Texts repeat few values, so equal neighbours are looked for by value alone first.
    first = np.ones(len(h), bool)
    order = np.argsort(h, kind="stable")
    same = h[order[1:]] == h[order[:-1]]
    same &= text[order[1:]] == text[order[:-1]]
    first[order[1:][same]] = False
    return first


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, windows``: hashes of a document's windows that a smaller doc_id has too."""
    (passes,) = repeat_filter(docs, _distinct_windows(size), cell_bits(docs), rounds=FILTER_ROUNDS)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = words_of(block.column("text"))
            hashes = words.hashes()
            at = words.windows(size)
            first = span_hashes(hashes, at, at + size)
            keep = passes(first)
            at, first = at[keep], first[keep]
            second = span_hashes(hashes, at, at + size, BASES[1])
            doc = block.column("doc_id").to_numpy(zero_copy_only=False)[words.text_of_word()[at]]
            order = np.lexsort((doc, first))
            first, second, doc = first[order], second[order], doc[order]
            new_doc = np.ones(len(doc), bool)
            new_doc[1:] = (first[1:] != first[:-1]) | (doc[1:] != doc[:-1])
            first, second, doc = first[new_doc], second[new_doc], doc[new_doc]
            head = np.ones(len(doc), bool)
            head[1:] = first[1:] != first[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.view(np.int64)), pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(doc), pa.array(~head)],
                names=["first", "second", "doc_id", "later"],
            )

    found = docs.where("doc_id IS NOT NULL").mapInArrow(emit, "first long, second int, doc_id long, later boolean")
    # Windows later in their block are settled; they are dealt by doc_id, the others by window.
    key = F.when(F.col("later"), F.col("doc_id")).otherwise(F.col("first"))
    earliest = F.min("doc_id").over(Window.partitionBy(key, "second", "later"))
    return (
        found.withColumn("earliest", F.when(~F.col("later"), earliest))
        .where(F.col("later") | (F.col("doc_id") > F.col("earliest")))
        .groupBy("doc_id")
        .agg(F.collect_set("first").alias("windows"))
    )


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Take out every word covered by a window of ``size`` words that also begins in a smaller doc_id.

    Windows are judged on the texts as given. Returns ``doc_id, n_words, n_removed,
    text``; ``text`` holds the words kept, joined by single spaces.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "window-dedup")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    repeated_windows(docs, size).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    ids = lambda block: block.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
    listed = windows.select("doc_id", F.lit("").alias("text"))
    (loses,) = repeat_filter(listed, lambda block: mix(ids(block)), ID_BITS, least=(1,))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(loses(mix(ids(batch)))))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = words_of(block.column("text"))
            hashes = words.hashes()
            total, removed, kept = np.diff(words.first), [], []
            listed = block.column("windows") if "windows" in block.schema.names else pa.nulls(len(block), pa.list_(pa.int64()))
            for i, (text, windows) in enumerate(zip(block.column("text"), listed)):
                found = text.as_buffer().to_pybytes().split()
                if windows.is_valid:
                    own = hashes[words.first[i] : words.first[i + 1]]
                    at = np.arange(len(own) - size + 1)
                    starts = at[np.isin(span_hashes(own, at, at + size), windows.values.to_numpy().view(np.uint64))]
                    steps = np.zeros(len(own) + 1, np.int64)
                    steps[starts] += 1
                    steps[starts + size] -= 1
                    left = np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()
                    removed.append(len(found) - len(left))
                    found = [found[k] for k in left]
                else:
                    removed.append(0)
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(total), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    def keep_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return remove(batch.filter(pa.array(~loses(mix(ids(batch))))) for batch in batches)

    schema = "doc_id long, n_words long, n_removed long, text string"
    losing = docs.mapInArrow(choose, docs.schema).join(windows, "doc_id", "left")
    return losing.mapInArrow(remove, schema).unionByName(docs.mapInArrow(keep_whole, schema))
