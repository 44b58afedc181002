"""Packing token pieces into as few fixed-length sequences as possible.

A grouping genetic algorithm works on the sequences themselves, not on single
pieces: a crossover carries whole well-filled sequences of one packing into
another, dissolves the sequences that held the same pieces, and puts the displaced
pieces back by best fit. Pieces are dealt into blocks of bounded size; several
islands evolve packings of each block side by side as rows of a DataFrame, and
pass their elites on between epochs. Sequences that a block leaves badly filled
are taken apart and packed again with those of other blocks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registerkit.llm.shipping import ship_library
from registerkit.llm.text_arrays import binary_column, blocks, ragged
from registerkit.llm.tokenizing import ENCODED_BYTES, column_encoder, load_tokenizer, read_tokenizer, with_end_ids
from registerkit.workspace import new_run_dir

CAPACITY = 2048
# Pieces evolved together; bounds the memory and time of a task.
BLOCK_PIECES = 4000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6
# A sequence filled less than this share after the first level is packed again with others.
WELL_FILLED = 0.995


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, id_bytes: int = 4
) -> DataFrame:
    """The ids of every whole text and ``end_id``, longer documents cut into pieces.

    Returns ``doc_id, piece, start, length, ids`` with ids as little-endian unsigned
    integers of ``id_bytes`` bytes (2 will do for vocabularies of up to 65,536 ids); every
    piece but a document's last has ``capacity`` ids. NULL and empty texts give one piece
    that holds the end id.
    """
    ship_library(docs.sparkSession)
    definition = read_tokenizer(tokenizer_path)
    if max(load_tokenizer(definition).get_vocab_size(with_added_tokens=True), end_id + 1) > 1 << 8 * id_bytes:
        raise ValueError(f"the vocabulary's ids don't fit in {id_bytes} bytes")
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(shipped.value)
        for batch in blocks(batches, "text", ENCODED_BYTES):
            ids, bounds = encoder.encode(batch.column("text"))
            ids, bounds = with_end_ids(ids, bounds, end_id)
            size = np.diff(bounds)
            count = -(-size // capacity)
            piece = ragged(np.zeros(len(size), np.int64), count)
            doc = np.repeat(np.arange(len(size)), count)
            start = piece * capacity
            length = np.minimum(size[doc] - start, capacity)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    binary_column(ids.astype(f"<u{id_bytes}"), np.append(bounds[doc] + start, bounds[-1])),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


class Packing:
    """Sequences of pieces with the free room of each; supports best fit."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.members: dict[int, list[int]] = {}
        self.room: list[tuple[int, int]] = []
        self.next = 0

    def add(self, pieces: list[int]) -> None:
        """Take over a sequence as it is."""
        self.members[self.next] = pieces
        insort(self.room, (self.capacity - sum(map(self.lengths.__getitem__, pieces)), self.next))
        self.next += 1

    def best_fit(self, pieces: list[int]) -> None:
        """Put each piece, longest first, where the least room remains after it."""
        for p in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            need = self.lengths[p]
            i = bisect_left(self.room, (need, -1))
            if i == len(self.room):
                self.add([p])
                continue
            free, k = self.room.pop(i)
            self.members[k].append(p)
            insort(self.room, (free - need, k))

    def sequences(self) -> list[list[int]]:
        return list(self.members.values())


def fitness(packing: list[list[int]], lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, those with the room gathered in few."""
    return -len(packing), sum((sum(map(lengths.__getitem__, s)) / capacity) ** 2 for s in packing)


def crossover(
    parent: list[list[int]], donor: list[list[int]], lengths: list[int], capacity: int, rng: np.random.Generator
) -> list[list[int]]:
    """``parent`` with well-filled sequences of ``donor`` put in whole."""
    full = [s for s in donor if sum(map(lengths.__getitem__, s)) >= WELL_FILLED * capacity and len(s) > 1]
    given = [full[i] for i in np.flatnonzero(rng.random(len(full)) < 0.3)]
    taken = {p for s in given for p in s}
    child, displaced = Packing(lengths, capacity), []
    kept = []
    for s in parent:
        # Sequences that share pieces with the given ones go, and so do some badly filled ones.
        if taken.isdisjoint(s) and (sum(map(lengths.__getitem__, s)) >= WELL_FILLED * capacity or rng.random() < 0.5):
            kept.append(s)
        else:
            displaced += [p for p in s if p not in taken]
    for s in given + kept:
        child.add(list(s))
    child.best_fit(displaced)
    return child.sequences()


def evolve(
    lengths: list[int], elites: list[list[list[int]]], seed: int, capacity: int = CAPACITY, generations: int = GENERATIONS
) -> list[list[int]]:
    """The best packing of an island after some generations, starting from ``elites``."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    population = list(elites)
    while len(population) < POPULATION:
        # Random orders of arrival give varied packings; the first is longest first.
        start = Packing(lengths, capacity)
        early = np.flatnonzero(rng.random(len(lengths)) < 0.5 * (len(population) > 0)).tolist()
        for p in early:
            start.best_fit([p])
        start.best_fit(sorted(set(range(len(lengths))) - set(early)))
        population.append(start.sequences())
    score = lambda packing: fitness(packing, lengths, capacity)
    scores = list(map(score, population))
    for _ in range(generations):
        if -max(scores)[0] <= least:
            break
        a, b = rng.choice(len(population), 2, replace=False)
        child = crossover(population[a], population[b], lengths, capacity, rng)
        worst = min(range(len(population)), key=scores.__getitem__)
        if (s := score(child)) > scores[worst]:
            population[worst], scores[worst] = child, s
    return population[max(range(len(population)), key=scores.__getitem__)]


def _evolve_islands(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths, island = row["lengths"], row["island"]
                # The island's own elite and that of its neighbour in the ring.
                elites = [_grouped(row["elites"][(island + k) % len(row["elites"])]) for k in (0, 1) if row["elites"]]
                best = evolve(lengths, elites, seed=island + ISLANDS * len(elites), capacity=capacity)
                sequence = np.empty(len(lengths), np.int32)
                for k, s in enumerate(best):
                    sequence[s] = k
                count, filled = fitness(best, lengths, capacity)
                out = {k: row[k] for k in ("block", "uids", "lengths")}
                out |= {"elite": {"count": count, "filled": filled, "island": island, "sequence": sequence}}
                yield pa.RecordBatch.from_pylist([out], schema=_ELITE)

    return run


_ELITE = pa.schema(
    [
        ("block", pa.int64()),
        ("uids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        (
            "elite",
            pa.struct(
                [("count", pa.int64()), ("filled", pa.float64()), ("island", pa.int32()), ("sequence", pa.list_(pa.int32()))]
            ),
        ),
    ]
)
_ELITE_DDL = (
    "block long, uids array<long>, lengths array<long>, "
    "elite struct<count: long, filled: double, island: int, sequence: array<int>>"
)


def _grouped(sequence: list[int]) -> list[list[int]]:
    """Pieces by sequence, from the sequence number of each piece."""
    out: list[list[int]] = [[] for _ in range(max(sequence) + 1)]
    for piece, k in enumerate(sequence):
        out[k].append(piece)
    return out


def _pack_level(pieces: DataFrame, level: int, capacity: int) -> DataFrame:
    """Pack ``uid, length`` block by block; returns ``uid, length, sequence_id, offset, filled``."""
    spark = pieces.sparkSession
    count = -(-max(1, pieces.count()) // BLOCK_PIECES)
    tasks = min(ISLANDS * count, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = (
        pieces.groupBy(F.pmod(F.xxhash64("uid"), F.lit(count)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("uid", "length"))).alias("p"))
        .select("block", F.col("p.uid").alias("uids"), F.col("p.length").alias("lengths"))
        .withColumn("elites", F.array().cast("array<array<int>>"))
    )
    for _ in range(EPOCHS):
        evolved = (
            rows.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
            .repartition(tasks, "block", "island")
            .mapInArrow(_evolve_islands(capacity), _ELITE_DDL)
        )
        rows = evolved.groupBy("block").agg(
            F.first("uids").alias("uids"),
            F.first("lengths").alias("lengths"),
            F.sort_array(F.collect_list("elite"), asc=False).alias("ranked"),
        )
        by_island = F.array_sort("ranked", lambda a, b: a["island"] - b["island"])
        rows = rows.withColumn("elites", F.transform(by_island, lambda e: e["sequence"]))
    sequence = F.posexplode(F.arrays_zip("uids", "lengths", F.col("ranked")[0]["sequence"].alias("k")))
    placed = rows.select("block", sequence.alias("at", "p")).select(
        F.col("p.uids").alias("uid"), F.col("p.lengths").alias("length"), "block", F.col("p.k").alias("k")
    )
    own = Window.partitionBy("block", "k")
    return placed.select(
        "uid",
        "length",
        # Block, place in the block and level; a block has far fewer than 2**14 sequences.
        ((F.col("block") * (1 << 14) + F.col("k")) * 4 + level).alias("sequence_id"),
        (F.sum("length").over(own.orderBy("uid")) - F.col("length")).alias("offset"),
        F.sum("length").over(own).alias("filled"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` column of 1 to ``capacity``; its other columns are
    kept, and ``sequence_id`` and ``offset`` are added. Pieces of one sequence follow
    each other without gaps from offset 0. Equal rows are placed separately; an
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    folder = new_run_dir(spark, "packing")
    pieces.withColumn("uid", F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    whole = F.col("length") >= capacity
    alone = pieces.where(whole).select(
        "uid", (F.col("uid") * 4 + 3).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    _pack_level(pieces.where(~whole).select("uid", "length"), 0, capacity).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    well_filled = F.col("filled") >= WELL_FILLED * capacity
    again = _pack_level(first.where(~well_filled).select("uid", "length"), 1, capacity)
    columns = ["uid", "sequence_id", "offset"]
    placed = alone.unionByName(first.where(well_filled).select(columns)).unionByName(again.select(columns))
    return pieces.join(placed, "uid").drop("uid")
