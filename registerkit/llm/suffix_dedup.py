"""Long passages that documents share, found with a sparse distributed suffix array.

Of all suffixes of all texts only those are kept that begin at minimisers: places
where the hash of the next words is the least in its surroundings. Any passage of
``MIN_WORDS`` words holds such a place, and the same one in every document that has
the passage. The suffixes are sorted over the cluster by their words' hashes, each
is compared with the nearest ones of other documents, and matches are extended to the
right and to the left. A second sort, by the words before each place, finds the
longest extension to the left. Suffixes whose leading words occur in one text only are
left out beforehand. A passage that a document repeats is reported wherever it stands.

NULL and empty texts share nothing, nor do rows without doc_id. Rows with equal
doc_id count as one document; a passage repeated within one document is no match.
Extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm.repeat_filter import ID_BITS, cell_bits, repeat_filter
from registerkit.llm.text_arrays import BASES, blocks, mix, span_hashes, words_of
from registerkit.workspace import new_run_dir

MIN_WORDS = 50
# The least of every SPREAD neighbouring places is kept; a place's leading words
# reach to the end of the shortest passage, wherever in its first words it lies.
SPREAD = 16
LEAD = MIN_WORDS - SPREAD + 1

SUFFIX = "first long, second long, doc_id long, place int, after binary, before binary"


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``size`` neighbours, ``size`` a power of two."""
    step = 1
    while step < size:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def minimisers(keys: np.ndarray, spread: int = SPREAD) -> np.ndarray:
    """Marks the places that hold the least key of some ``spread`` neighbours."""
    if not len(keys):
        return np.zeros(0, bool)
    edge = np.full(spread - 1, np.iinfo(np.uint64).max, np.uint64)
    least = _sliding(np.concatenate([edge, keys, edge]), spread, np.minimum)
    return _sliding(least, spread, np.maximum) == keys


def _suffixes(block: pa.RecordBatch):
    """Words, word hashes, and where the kept suffixes begin with their leading hash."""
    words = words_of(block.column("text"))
    hashes = words.hashes()
    at = words.windows(LEAD)
    lead = span_hashes(hashes, at, at + LEAD)
    keys = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    keys[at] = lead
    keep = minimisers(keys)[at]
    at, lead = at[keep], lead[keep]
    return words, hashes, at, lead, words.text_of_word()[at]


def _leads(block: pa.RecordBatch) -> np.ndarray:
    """The leading hashes of each text's suffixes, equal ones once: repeats within a text don't count."""
    *_, lead, text = _suffixes(block)
    order = np.lexsort((text, lead))
    lead, text = lead[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (lead[1:] != lead[:-1]) | (text[1:] != text[:-1])
    return lead[new]


def _context(hashes: np.ndarray, at: np.ndarray, step: int, stop: np.ndarray) -> pa.Array:
    """32 bits of each of the ``SPREAD`` words from ``at`` on in steps of 1 or -1, zeros past ``stop``."""
    place = at[:, None] + step * np.arange(SPREAD)
    inside = place < stop[:, None] if step > 0 else place >= stop[:, None]
    found = np.where(inside, hashes[np.where(inside, place, 0)] >> np.uint64(32) | np.uint64(1), 0) if len(hashes) else place
    return pa.array([row.tobytes() for row in found.astype(">u4")], pa.binary())


def shared_suffixes(docs: DataFrame) -> DataFrame:
    """The kept suffixes whose leading words may occur elsewhere, with the words around."""
    (passes,) = repeat_filter(docs, _leads, cell_bits(docs, bytes_a_value=12))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words, hashes, at, lead, text = _suffixes(block)
            keep = passes(lead)
            at, lead, text = at[keep], lead[keep], text[keep]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(lead.view(np.int64)),
                    pa.array(span_hashes(hashes, at, at + LEAD, BASES[1]).view(np.int64)),
                    block.column("doc_id").take(pa.array(text)),
                    pa.array((at - words.first[text]).astype(np.int32)),
                    _context(hashes, at + LEAD, 1, words.first[text + 1]),
                    _context(hashes, at - 1, -1, words.first[text]),
                ],
                names=["first", "second", "doc_id", "place", "after", "before"],
            )

    return docs.mapInArrow(emit, SUFFIX)


MATCH = SUFFIX + ", right_words int, left_words int, other long"


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns agree, row by row; zeros agree with nothing."""
    return np.cumprod((a == b) & (a != 0), axis=1).sum(axis=1)


def _run_starts(rows: pa.RecordBatch) -> np.ndarray:
    """Where runs of suffixes with equal leading words and of one document begin."""
    new = np.ones(len(rows), bool)
    new[1:] = False
    for name in ("first", "second", "doc_id"):
        values = rows.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of each suffix with the nearest before and after it that are of other documents.

    Then the task's first and last runs, each with the suffix next to it. Those have
    no ``other``; they are compared with those of other tasks later.
    """
    names = [*SUFFIX.replace(",", "").split()[::2], "right_words", "left_words", "other"]

    def edge(rows: pa.RecordBatch) -> pa.RecordBatch:
        none = [pa.nulls(len(rows), t) for t in (pa.int32(), pa.int32(), pa.int64())]
        return pa.RecordBatch.from_arrays([*rows.columns, *none], names=names)

    # The last run, which may go on in the next batch, and the suffix before it.
    held: list[pa.RecordBatch] = []
    begun = False
    for batch in batches:
        if not len(batch):
            continue
        last = [held[-1].slice(len(held[-1]) - 1)] if held else []
        goes_on = len(_run_starts(pa.concat_batches([*last, batch]))) == 1
        held.append(batch)
        if goes_on:
            continue
        rows = pa.concat_batches(held)
        starts = _run_starts(rows)
        if not begun:
            yield edge(rows.slice(0, int(starts[1]) + 1))
            begun = True
        yield from _matches(rows, starts, names)
        held = [rows.slice(max(0, int(starts[-1]) - 1))]
    for rows in held:
        yield edge(rows)


def _matches(rows: pa.RecordBatch, starts: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Each suffix with the last of the run before its own and the first of the run after it."""
    number = lambda name: rows.column(name).to_numpy()
    words = lambda name: np.frombuffer(b"".join(rows.column(name).to_pylist()), ">u4").reshape(-1, SPREAD)
    lead, check, doc, after, before = number("first"), number("second"), number("doc_id"), words("after"), words("before")
    run = np.searchsorted(starts, np.arange(len(rows)), side="right") - 1
    own = np.arange(len(rows))
    for chosen, other in (
        (own[run > 0], starts[run[run > 0]] - 1),
        (own[run < len(starts) - 1], starts[run[run < len(starts) - 1] + 1]),
    ):
        same = (lead[chosen] == lead[other]) & (check[chosen] == check[other]) & (doc[chosen] != doc[other])
        chosen, other = chosen[same], other[same]
        right, left = _common(after[chosen], after[other]), _common(before[chosen], before[other])
        found = rows.take(pa.array(chosen))
        # The words around are done with.
        none = pa.nulls(len(chosen), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*found.columns[:4], none, none, pa.array(right.astype(np.int32)), pa.array(left.astype(np.int32)), pa.array(doc[other])],
            names=names,
        )


def _neighbour_matches(suffixes: DataFrame, context: str, folder: str) -> DataFrame:
    """Every suffix's matches with its neighbours in the order of its leading words and ``context``."""
    order = ["first", "second", context, "doc_id", "place"]
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged.mapInArrow(_compare_neighbours, MATCH).write.parquet(folder)
    found = suffixes.sparkSession.read.parquet(folder)
    # A few rows a task: what lies next to each other across the tasks' bounds.
    edges = found.where("other IS NULL").select(*suffixes.columns).coalesce(1).sortWithinPartitions(*order)
    across = edges.mapInArrow(_compare_neighbours, MATCH)
    columns = ["first", "second", "doc_id", "place", "left_words", "right_words", "other"]
    return found.unionByName(across).where("other IS NOT NULL").select(*columns)


def _places(matches: DataFrame, suffixes: DataFrame, folder: str) -> DataFrame:
    """``doc_id, a, b, other``: around each kept suffix the words in a shared passage of MIN_WORDS words.

    A match that is long enough is such a passage itself. Where the longest extensions to
    both sides reach further than those matches, they come from different documents. Such
    a suffix is compared, by all passages around it, with every suffix that has its leading words.
    """
    begin, end = F.col("place") - F.col("left_words"), F.col("place") + LEAD + F.col("right_words")
    long = end - begin >= MIN_WORDS
    suffix = ["first", "second", "doc_id", "place"]
    matches.groupBy(*suffix).agg(
        F.min(begin).alias("least"), F.max(end).alias("most"),
        F.min(F.when(long, begin)).alias("a"), F.max(F.when(long, end)).alias("b"), F.min(F.when(long, F.col("other"))).alias("other"),
    ).write.parquet(f"{folder}/places")
    places = suffixes.sparkSession.read.parquet(f"{folder}/places")
    open_ends = places.where(f"most - least >= {MIN_WORDS} AND (a IS NULL OR least < a OR most > b)").select(suffix)

    leads = open_ends.select("first", "second").distinct()
    # Most suffixes have other leading words and stay out of the join.
    numbers = lambda rows: mix(rows.column("first").to_numpy().view(np.uint64))
    (listed,) = repeat_filter(leads.select("first", F.lit("").alias("text")), numbers, ID_BITS, least=(1,))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(listed(numbers(batch))))

    around = MIN_WORDS - LEAD
    words = lambda side, n: F.substring(side, F.lit(1), 4 * n)
    # Past a text's end the words around are zeros.
    there = lambda side, n: (n == 0) | (F.substring(side, 4 * n - 3, F.lit(4)) != F.lit(bytes(4)))
    left, right = F.col("left"), around - F.col("left")
    passages = (
        suffixes.mapInArrow(pick, SUFFIX).join(leads, ["first", "second"], "left_semi").withColumn("left", F.explode(F.sequence(F.lit(0), F.lit(around))))
        .where(there("before", left) & there("after", right))
        .select("doc_id", "place", "left", F.xxhash64("first", "second", "left", words("before", left), words("after", right)).alias("key"))
    )
    owners = passages.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    start, other = F.col("place") - left, F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    proven = (
        passages.join(open_ends.select("doc_id", "place"), ["doc_id", "place"], "left_semi").join(owners, "key").groupBy("doc_id", "place")
        .agg(F.min(start).alias("a"), (F.max(start) + MIN_WORDS).alias("b"), F.min(other).alias("other"))
    )
    spans = ["doc_id", "a", "b", "other"]
    return places.where("a IS NOT NULL").select(spans).unionByName(proven.select(spans))


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The words that lie in a passage of MIN_WORDS words which another document has too.

    Returns ``doc_id, start, n_words, other_doc_id`` for each run of ``min_words`` such
    words or more: word positions from 0, and a document that shares one of the run's
    passages. Documents that share nothing have no row.
    """
    if min_words < MIN_WORDS:
        raise ValueError(f"passages shorter than {MIN_WORDS} words may hold no kept suffix")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "passages")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    shared_suffixes(docs).write.parquet(f"{folder}/suffixes")
    suffixes = spark.read.parquet(f"{folder}/suffixes")
    matches = _neighbour_matches(suffixes, "after", f"{folder}/right").unionByName(
        _neighbour_matches(suffixes, "before", f"{folder}/left")
    )
    span = F.struct(F.col("a").cast("int").alias("a"), F.col("b").cast("int").alias("b"), "other")
    spans = _places(matches, suffixes, folder).groupBy("doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))

    # Join spans that touch; a document has few, as only kept suffixes make them.
    def join(runs, s):
        last = F.element_at(runs, -1)
        longer = F.struct(last["a"].alias("a"), F.greatest(last["b"], s["b"]).alias("b"), F.least(last["other"], s["other"]).alias("other"))
        return F.when(
            (F.size(runs) > 0) & (F.get(runs, F.size(runs) - 1)["b"] >= s["a"]),
            F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(longer)),
        ).otherwise(F.concat(runs, F.array(s)))

    none = F.array().cast("array<struct<a: int, b: int, other: bigint>>")
    runs = spans.select("doc_id", F.explode(F.aggregate("spans", none, join)).alias("s"))
    return runs.select(
        "doc_id", F.col("s.a").alias("start"), (F.col("s.b") - F.col("s.a")).alias("n_words"), F.col("s.other").alias("other_doc_id")
    ).where(F.col("n_words") >= min_words)
