"""Benchmark items that stand in documents, whole or nearly so.

Windows as long as an item slide over every text and are compared with it by their
SimHash, a 64-bit fingerprint in which similar bags of shingles differ in few bits.
The fingerprints of items are indexed in ``RADIUS + 1`` blocks of bits: two
fingerprints at most ``RADIUS`` bits apart agree in at least one block, so looking up
all blocks finds every item within the radius. The similarity of the shingles,
weighted by how often they occur, then decides. Windows that hold too few of the
benchmark's shingles to be similar to any item are skipped before. A text shorter than
an item is compared with it whole, so an item that lacks a few words is found there too.

Words are runs of letters and digits in lower case; a shingle is five words, or all
of a shorter item's.
NULL and empty texts hold nothing, and NULL or empty items are never found. Equal
items are all reported. Items of fewer than ``DECISIVE_WORDS`` words, such as "yes", stand
in texts that have nothing to do with the benchmark: they are reported as short, and no
document is dropped for them. Longer items are compared whole, whatever their length; the
work grows with the windows' words, not with windows times item. The benchmark is read in
blocks of about ``BLOCK_BYTES``, each of which is broadcast and held against all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from registerkit.llm.shipping import ship_library
from registerkit.llm.text_arrays import BASES, Words, blocks, ragged, span_hashes, words_of

SHINGLE = 5
PERCENT = 80
# Bags that are just similar enough differ in 10 bits on average; 20 is over three deviations more.
RADIUS = 20
# So much text of items goes to every task at a time.
BLOCK_BYTES = 8 << 20
# Shorter items don't decide whether a document is dropped.
DECISIVE_WORDS = 8
# Shingles whose bits are counted together.
BATCH = 1 << 18

_EDGES = np.linspace(0, 64, RADIUS + 2).astype(int)


def simhash(bags: np.ndarray) -> np.ndarray:
    """The fingerprint of each row's shingle hashes; repeated shingles weigh more."""
    bits = np.unpackbits(np.ascontiguousarray(bags).view(np.uint8).reshape(*bags.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > bags.shape[1], axis=1).view(np.uint64).reshape(-1)


def _block_values(fingerprints: np.ndarray) -> list[np.ndarray]:
    """The bits of each block of the fingerprints."""
    return [
        (fingerprints >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1) for a, b in zip(_EDGES[:-1], _EDGES[1:])
    ]


class ItemsOfLength:
    """The items of one length in words, indexed by the blocks of their fingerprints."""

    def __init__(self, ids: list, bags: np.ndarray) -> None:
        self.ids, self.bags = ids, bags
        self.fingerprints = simhash(bags)
        self.index: dict[tuple[int, int], list[int]] = defaultdict(list)
        for block, values in enumerate(_block_values(self.fingerprints)):
            for item, value in enumerate(values.tolist()):
                self.index[block, value].append(item)

    def near(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item whose fingerprints lie within the radius."""
        pairs = []
        for block, values in enumerate(_block_values(fingerprints)):
            for value in np.unique(values).tolist():
                items = np.array(self.index.get((block, value), []), np.int64)
                windows = np.flatnonzero(values == value)
                pairs.append((np.repeat(windows, len(items)) * len(self.ids) + np.tile(items, len(windows))))
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        close = np.bitwise_count(fingerprints[window] ^ self.fingerprints[item]) <= RADIUS
        return window[close], item[close]


def window_fingerprints(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """The fingerprints of the windows of ``count`` shingles at ascending ``starts``.

    Bits are counted once along the text; a window's counts are the difference between its ends.
    """
    fresh = np.maximum(starts, np.concatenate([[0], starts[:-1] + count]))
    lengths = starts + count - fresh
    covered = shingles[ragged(fresh, lengths)]
    sums = np.zeros((len(covered) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(covered.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.int32, out=sums[1:])
    end = np.cumsum(lengths)
    return np.packbits(2 * (sums[end] - sums[end - count]) > count, axis=1).view(np.uint64).reshape(-1)


def similarities(shingles: np.ndarray, starts: np.ndarray, count: int, bag: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity in percent of ``bag`` and the windows at ascending ``starts``.

    Common over all shingles, each as often as it occurs. If the bag holds a shingle k times,
    an occurrence in the text is common to it and those windows that hold it, but not the k-th
    occurrence before it. These windows follow each other, so all are counted in one pass.
    """
    values, most = np.unique(bag, return_counts=True)
    part = shingles[starts[0] : starts[-1] + count]
    which = np.minimum(np.searchsorted(values, part), len(values) - 1)
    at = np.flatnonzero(values[which] == part)
    at = at[np.argsort(which[at], kind="stable")]
    which = which[at]
    earlier = np.arange(len(at)) - most[which]
    same = (earlier >= 0) & (which[earlier] == which)
    begin = np.maximum(np.where(same, at[earlier] + 1, 0), at - count + 1)
    change = np.bincount(begin, minlength=len(part) + 1) - np.bincount(at + 1, minlength=len(part) + 1)
    common = np.cumsum(change)[starts - starts[0]]
    return 100 * common / (count + len(bag) - common)


def plain_words(texts: pa.Array) -> Words:
    """The words that are compared: lower-case, without punctuation."""
    return words_of(pc.utf8_lower(texts), letters=True)


def index_items(ids: list, texts: pa.Array) -> dict[int, ItemsOfLength]:
    """Benchmark items by their length in words."""
    words = plain_words(texts)
    hashes, by_length = words.hashes(), defaultdict(list)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if b > a:
            size = min(SHINGLE, b - a)
            at = np.arange(a, b - size + 1)
            by_length[b - a].append((ids[i], span_hashes(hashes, at, at + size, BASES[1])))
    return {n: ItemsOfLength([i for i, _ in items], np.stack([bag for _, bag in items])) for n, items in by_length.items()}


def _search(words: Words, items: dict[int, ItemsOfLength]) -> Iterator[tuple[int, object, int, int, float, int]]:
    """Text number, item id, first word, length and similarity of every similar window, and the item's length."""
    hashes, text, n_words = words.hashes(), words.text_of_word(), np.diff(words.first)
    for size in sorted({min(SHINGLE, n) for n in items}):
        lengths = [n for n in sorted(items) if min(SHINGLE, n) == size]
        known = np.unique(np.concatenate([items[n].bags.reshape(-1) for n in lengths]))
        at = words.windows(size)
        found = span_hashes(hashes, at, at + size, BASES[1])
        shingles = np.zeros(len(hashes), np.uint64)
        shingles[at] = found
        hit = np.zeros(len(hashes) + 1, np.int64)
        # Most shingles are in no item; a table of their last bits tells most of those apart.
        table = np.zeros(1 << 20, bool)
        table[(known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        maybe = np.flatnonzero(table[(found & np.uint64((1 << 20) - 1)).astype(np.int64)])
        hit[at[maybe[np.isin(found[maybe], known)]] + 1] = 1
        places = np.flatnonzero(hit) - 1
        hits = np.cumsum(hit)
        for n in lengths:
            count = n - size + 1
            # So many of a window's shingles must be common to reach the similarity.
            least = -(-2 * PERCENT * count // (100 + PERCENT))
            spare = count - least
            start = np.unique((places[:, None] - np.arange(spare + 1)).reshape(-1)) if len(places) else places
            start = start[(start >= 0) & (start + n <= len(hashes))]
            start = start[text[start] == text[start + n - 1]]
            start = start[hits[start + count] - hits[start] >= least]
            windows = [(start, n)]
            whole = np.flatnonzero((n_words >= size) & (n_words < n))
            common = hits[words.first[whole + 1]] - hits[words.first[whole]]
            whole = whole[common * (100 + PERCENT) >= PERCENT * (count + n_words[whole] - size + 1)]
            windows += [(words.first[whole[n_words[whole] == m]], m) for m in np.unique(n_words[whole]).tolist()]
            for start, m in windows:
                size_m = m - size + 1
                step = max(64, BATCH // size_m)
                for i in range(0, len(start), step):
                    chosen = start[i : i + step]
                    window, item = items[n].near(window_fingerprints(shingles, chosen, size_m))
                    # The windows of one text that are near one item are compared with it together.
                    owner = item * len(words.first) + text[chosen[window]]
                    order = np.lexsort((window, owner))
                    for same in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else ():
                        place, k = chosen[window[same]], int(item[same[0]])
                        score = similarities(shingles, place, size_m, items[n].bags[k])
                        t = int(text[place[0]])
                        for j in np.flatnonzero(score >= PERCENT):
                            yield t, items[n].ids[k], int(place[j] - words.first[t]), m, float(score[j]), n


def _shared_items(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark in blocks of bounded size, indexed and broadcast one after the other."""
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text != ''")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks_needed = max(1, -(-size // BLOCK_BYTES))
    for block in range(blocks_needed):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks_needed)) == block).toArrow().combine_chunks()
        texts = chosen["text"].combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.array([], pa.string())
        yield spark.sparkContext.broadcast(index_items(chosen["item_id"].to_pylist(), texts))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark items stand in documents.

    Returns ``doc_id, item_id, start, n_words, similarity, short_item``: for each item in a
    document the most similar window, the first of equals, with word positions from
    0. Documents without an item have no row.
    """
    ship_library(docs.sparkSession)
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item_type = "long" if isinstance(benchmark.schema["item_id"].dataType, IntegralType) else "string"
    benchmark = benchmark.withColumn("item_id", F.col("item_id").cast(item_type))
    schema = f"doc_id long, item_id {item_type}, start long, n_words long, similarity double, short_item boolean"
    found = None
    for shared in _shared_items(benchmark):

        def find(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                ids, best = block.column("doc_id"), {}
                for text, item, start, n, score, length in _search(plain_words(block.column("text")), shared.value):
                    key, new = (text, item), (-score, start, n, length < DECISIVE_WORDS)
                    best[key] = min(new, best.get(key, new))
                rows = [
                    {"doc_id": ids[t].as_py(), "item_id": i, "start": a, "n_words": n, "similarity": -s, "short_item": short}
                    for (t, i), (s, a, n, short) in best.items()
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

        part = chosen.mapInArrow(find, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the rows whose text holds a benchmark item that isn't short; all columns stay."""
    ship_library(docs.sparkSession)
    for shared in _shared_items(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                found = _search(plain_words(block.column("text")), shared.value)
                leaky = {text for text, *_, length in found if length >= DECISIVE_WORDS}
                yield block.filter(pa.array([i not in leaky for i in range(len(block))], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
