"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

Documents are alike if the sets of their five-word shingles overlap by 80 percent
of their union or more. The join is exact:

1. Documents with equal sets are joined first and go on as one.
2. Each set is dealt by hash into parts of two or three shingles. A shingle that only one
   of two sets has spoils one part, so similar sets have whole parts in common, and one of
   them is among the first parts of both in any common order, if "first" takes in more
   parts than shingles can differ. The order puts parts that no other set has in front and
   small ones last: what brings sets together is several shingles at once, however large
   the corpus. Sets that share such a part, directly or through others, form a family.
3. Each family's sets are compared with signature trees (``signature_tree.py``).
   Families too large for a task are dealt into parts by the size of their sets, and parts
   that may hold similar sets are compared in pairs.

NULL and empty texts have no shingles and are linked with nothing; a text of fewer
than five words is one shingle. Rows with equal doc_id count as one document that has
the shingles of each in turn. Extra columns are ignored where not stated otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registerkit.llm.repeat_filter import PIECE_BITS, cell_bits, repeat_filter, split_by_id
from registerkit.llm.shipping import ship_library
from registerkit.llm.signature_tree import Links, SignatureTree
from registerkit.llm.text_arrays import BASES, binary_column, blocks, mix, ragged, span_hashes, sums, words_of
from registerkit.operators.components import connected_components
from registerkit.workspace import new_run_dir

SHINGLE = 5
PERCENT = 80
# Sets of like size are dealt into equally many parts. A size class ends where the next begins.
CLASS_ENDS = np.unique(np.ceil(1.5 ** np.arange(1, 76)).astype(np.int64))
# The filter of repeated parts has up to 2**29 cells: 64 MB.
PART_CELL_BITS = 29
# Sets compared in one task at most; a pair of parts has as many.
FAMILY = 12_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles in a row, and each text's bounds among them."""
    words = words_of(texts)
    hashes = words.hashes(lower=True)
    count = np.diff(words.first)
    at = words.windows(size)
    owner = words.text_of_word()[at]
    found = span_hashes(hashes, at, at + size, BASES[1])
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = span_hashes(hashes, words.first[short], words.first[short + 1], BASES[1])
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    order = np.argsort(found, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _parts_needed(size: np.ndarray, percent: int) -> np.ndarray:
    """One more than the shingles in which a set can differ from a similar one."""
    return size * (100 - percent) // percent + 1


def _part_numbers(size_class: np.ndarray, percent: int) -> np.ndarray:
    """Parts for the sets of a size class: few, yet nearly always as many filled ones as are needed."""
    most = CLASS_ENDS[size_class] * 100 // percent
    full = np.linspace(0.05, 8, 160)
    filled = (1 - np.exp(-full)) / full
    enough = full[filled >= 1.15 * (100 - percent) / percent]
    return (most / (enough[-1] if len(enough) else full[0])).astype(np.uint64) + np.uint64(3)


@dataclass
class Parts:
    """Hashes of sets' parts, the set and the number of shingles of each, and whether it always counts as first."""

    hashes: np.ndarray
    owner: np.ndarray
    members: np.ndarray
    always: np.ndarray


def set_parts(found: np.ndarray, bounds: np.ndarray, percent: int) -> list[Parts]:
    """The parts of all sets, dealt for their own size class first, then for each smaller one with similar sets.

    A set with fewer filled parts than needed has all its shingles as parts too.
    """
    size = np.diff(bounds)
    own = np.searchsorted(CLASS_ENDS, size, side="right")
    lowest = np.searchsorted(CLASS_ENDS, -(-percent * size // 100), side="right")
    dealt = []
    for step in range(int((own - lowest).max(initial=0)) + 1):
        sets = np.flatnonzero((own - step >= lowest) & (size > 0))
        values, owner = found[ragged(bounds[sets], size[sets])], np.repeat(sets, size[sets])
        number = np.repeat(_part_numbers(own[sets] - step, percent), size[sets])
        # Shingles are in order of their hashes, so those of a part are neighbours.
        part = ((values >> np.uint64(32)) * number) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])[: len(values)])
        ends = np.append(start, len(values))
        hashes, of = mix(sums(values * np.uint64(BASES[0]), ends)), owner[start]
        lacking = np.bincount(of, minlength=len(size)) < _parts_needed(size, percent)
        single = lacking[owner]
        dealt.append(
            Parts(
                np.concatenate([hashes, values[single]]),
                np.concatenate([of, owner[single]]),
                np.concatenate([np.diff(ends), np.ones(single.sum(), np.int64)]),
                np.concatenate([lacking[of], single[single]]),
            )
        )
    return dealt


def first_parts(parts: Parts, size: np.ndarray, repeated: np.ndarray, percent: int) -> np.ndarray:
    """Marks the repeated ones among each set's first parts, in the common order."""
    order = np.lexsort((parts.hashes, -parts.members, repeated, parts.owner))
    before = np.searchsorted(parts.owner[order], np.arange(len(size)))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - before[parts.owner[order]]
    return ((place < _parts_needed(size, percent)[parts.owner]) | parts.always) & repeated


SETS = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"


def _describe(docs: DataFrame, percent: int, path: str) -> None:
    """Write size, fingerprints and first parts of every document's set to the new folder ``path``."""
    bits = cell_bits(docs, most=PART_CELL_BITS)

    def all_parts(block: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([parts.hashes for parts in set_parts(*shingle_sets(block.column("text")), percent)])

    (repeated,) = repeat_filter(docs, all_parts, bits)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found, bounds = shingle_sets(block.column("text"))
            size, keys, owner = np.diff(bounds), [], []
            for parts in set_parts(found, bounds, percent):
                keep = first_parts(parts, size, repeated(parts.hashes), percent)
                keys.append(parts.hashes[keep])
                owner.append(parts.owner[keep])
            of = np.concatenate(owner)
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(len(block) + 1)).astype(np.int32)
            prints = [sums(found * np.uint64(b) ^ (found >> np.uint64(s)), bounds) for b, s in zip(BASES, (31, 27))]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(size),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)[order].view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    docs.mapInArrow(describe, SETS).write.parquet(path)


def _shared_keys(sets: DataFrame) -> DataFrame:
    """``sets`` with only those keys that may be among another row's too.

    In a large corpus most first parts count as repeated though they aren't. Fewer parts are
    first than there are parts, so a filter of those alone is less full and tells them apart.
    """
    values = lambda rows: mix(rows.column("keys").flatten().to_numpy().view(np.uint64))
    total = sets.agg(F.sum(F.size("keys"))).first()[0] or 0
    bits = min(PART_CELL_BITS, max(PIECE_BITS, (8 * total).bit_length()))
    (shared,) = repeat_filter(sets.select("keys", F.lit("").alias("text")), values, bits)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            keep, bounds = shared(values(batch)), keys.offsets.to_numpy() - keys.offsets[0].as_py()
            ends = np.concatenate([[0], np.cumsum(keep)])[bounds].astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(ends), keys.flatten().filter(pa.array(keep)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], kept], names=batch.schema.names)

    return sets.mapInArrow(pick, SETS)


def _sets_of(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` besides ``text``, and ``shingles``: the set as sorted 64-bit hashes."""
    others = [f for f in docs.schema.fields if f.name != "text"]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [*(block.column(f.name) for f in others), binary_column(*shingle_sets(block.column("text")))],
                names=[*(f.name for f in others), "shingles"],
            )

    return docs.mapInArrow(sets, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others) + ", shingles binary")


def _link_groups(percent: int):
    """For batches ordered by ``task``: an edge from each set to the first one of its group."""

    def link(ids: list[int], sets: list[bytes]) -> pa.RecordBatch:
        links = Links(len(ids))
        SignatureTree([np.frombuffer(s, np.uint64) for s in sets], percent).link(links)
        number = np.array(ids, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array(number[links.labels()])], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets = None, [], []
        for batch in batches:
            for t, i, s in zip(*(batch.column(c).to_pylist() for c in ("task", "doc_id", "shingles"))):
                if t != task and ids:
                    yield link(ids, sets)
                    ids, sets = [], []
                task = t
                ids.append(i)
                sets.append(s)
        if ids:
            yield link(ids, sets)

    return run


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest doc_id that can be reached over similar pairs,
    the document's own if it is like no other.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    _describe(docs, percent, f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    own = ["n_shingles", "set_a", "set_b"]
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first_id = F.min("doc_id").alias("first_id")
    filled.groupBy(*own).agg(first_id).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    with_keys = _shared_keys(filled).where(F.size("keys") > 0).groupBy(*own).agg(first_id, F.first("keys").alias("keys"))
    members = with_keys.select(F.col("first_id").alias("src"), F.explode("keys").alias("key"))
    first_member = F.min("src").over(Window.partitionBy("key"))
    brought = members.withColumn("dst", first_member).where("src != dst").select("src", "dst")
    families = connected_components(brought).withColumnsRenamed({"house_id": "doc_id", "component_id": "family"})
    linked = connected_components(_links(docs, families, percent, folder))

    # Copies follow the document that stands for them.
    first = distinct.join(linked.withColumnRenamed("house_id", "first_id"), "first_id", "left").select(
        *own, F.coalesce("component_id", "first_id").alias("component_id")
    )
    return sets.join(first, own, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _links(docs: DataFrame, families: DataFrame, percent: int, folder: str) -> DataFrame:
    """Edges (src, dst) that connect exactly the documents connected through similar pairs."""
    spark = docs.sparkSession
    likely, _ = split_by_id(docs, families)
    _sets_of(likely.join(families, "doc_id")).write.parquet(f"{folder}/families")
    rows = spark.read.parquet(f"{folder}/families")
    # Similar sets are at most one level of size apart. Families that fit a task are not dealt.
    level = F.floor(F.log(F.octet_length("shingles") / 8) / float(np.log(100.1 / percent))).cast("int")
    counts = rows.groupBy("family", level.alias("level")).agg(F.count(F.lit(1)).alias("sets"))
    large = (
        counts.groupBy("family")
        .agg(F.sum("sets").alias("size"), F.map_from_entries(F.collect_list(F.struct("level", F.ceil(F.col("sets") / (FAMILY // 2)).cast("int")))).alias("parts"))
        .where(F.col("size") > FAMILY)
        .select("family", "parts")
    )
    # Each part of a level meets every other part of it and of the levels beside it once.
    own = F.struct(F.col("level"), F.pmod(F.xxhash64("doc_id"), F.col("parts")[F.col("level")]).cast("int").alias("part"))
    near = F.filter(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.col("level") + d), lambda n: F.map_contains_key("parts", n))
    others = F.flatten(
        F.transform(near, lambda n: F.transform(F.sequence(F.lit(0), F.col("parts")[n] - 1), lambda k: F.struct(n.alias("level"), k.alias("part"))))
    )
    pairs = F.transform(others, lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    # A part meets itself wherever it meets another one, so that needs a task only if it's alone.
    pairs = F.when(F.size(pairs) > 1, F.filter(pairs, lambda pair: pair["a"] != pair["b"])).otherwise(pairs)
    tasks = rows.withColumn("level", level).join(large, "family", "left").withColumn("pair", F.explode_outer(F.when(F.col("parts").isNotNull(), pairs)))
    return (
        tasks.select(F.xxhash64("family", "pair").alias("task"), "doc_id", "shingles")
        .repartition("task")
        .sortWithinPartitions("task", "doc_id")
        .mapInArrow(_link_groups(percent), "src long, dst long")
    )


def one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest doc_id; all columns stay."""
    found = near_duplicates(docs, percent).where("component_id < doc_id").select("doc_id").distinct()
    found.write.parquet(path := f"{new_run_dir(docs.sparkSession, 'near-duplicates')}/dropped")
    found = docs.sparkSession.read.parquet(path)
    likely, others = split_by_id(docs, found)
    return others.unionByName(likely.join(found, "doc_id", "left_anti").select(*docs.columns))
