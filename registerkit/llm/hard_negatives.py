"""Hard negatives for contrastive training: vectors of another label that score nearly like a positive.

The vectors are spread over many trees of bounding boxes (``box_tree.py``), each of a
bounded number of rows. Anchors are searched in blocks of bounded size, each against all
trees: first for their positives, the best rows of their own label, then for the best rows
of other labels within a window below each positive's score.

Components are rounded down to multiples of 1/``scale`` and scores are inner products of the
resulting integers. They are exact below 2**53. Rows with a NULL id, label or vector, or a
component that is NULL or not finite, take no part. Of rows with one id the least (by label,
then vector) counts. Missing components of shorter vectors count as 0. Other columns are not
read, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerkit.llm.box_tree import BoxTree, Query, tiles
from registerkit.llm.shipping import ship_library
from registerkit.workspace import new_run_dir

TREE_ROWS = 8192
# Anchors sent to all tasks at a time: about 10 MB at 64 components.
BLOCK_ANCHORS = 20_000
TREE_DDL = "kind string, width int, ids binary, labels binary, ends binary, vectors binary"
FOUND_DDL = "anchor_id long, place int, found_id long, score long"


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` (integers) of the rows that take part, one for each id."""
    unfit = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    ).where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = rows.where(~F.exists("vector", unfit)).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.Array) -> np.ndarray:
    """List values as rows of one matrix, shorter ones filled with 0."""
    lengths = np.diff(column.offsets.to_numpy())
    filled = np.zeros((len(column), lengths.max(initial=0)))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return filled


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tree, of at most TREE_ROWS vectors that came one after another."""

    def tree(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        vectors, ids = _matrix(rows["vector"].combine_chunks()), rows["vec_id"].to_numpy()
        leaves = tiles(vectors, ids)
        order = np.concatenate(leaves)
        largest = np.abs(vectors).max(initial=0)
        kind = "<i2" if largest < 1 << 15 else "<i4" if largest < 1 << 31 else "<f8"
        values = {
            "kind": kind,
            "width": vectors.shape[1],
            "ids": ids[order].astype("<i8").tobytes(),
            "labels": rows["label"].to_numpy()[order].astype("<i8").tobytes(),
            "ends": np.cumsum([len(leaf) for leaf in leaves]).astype("<i8").tobytes(),
            "vectors": vectors[order].astype(kind).tobytes(),
        }
        types = [("kind", pa.string()), ("width", pa.int32()), *((n, pa.binary()) for n in ("ids", "labels", "ends", "vectors"))]
        return pa.RecordBatch.from_pylist([values], schema=pa.schema(types))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            part = batch.slice(0, TREE_ROWS - sum(map(len, held)))
            held.append(part)
            batch = batch.slice(len(part))
            if sum(map(len, held)) == TREE_ROWS:
                yield tree(pa.Table.from_batches(held))
                held = []
    if held:
        yield tree(pa.Table.from_batches(held))


def _read_tree(row: dict) -> BoxTree:
    ids, labels, ends = (np.frombuffer(row[name], "<i8") for name in ("ids", "labels", "ends"))
    return BoxTree(np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), row["width"]), ids, labels, ends)


def build_trees(rows: DataFrame, path: str) -> None:
    """Write trees over ``rows`` (as of ``usable``) to the new folder ``path``.

    Rows are dealt by their first component, equal ones by id, so copies of a vector spread too.
    """
    spark = rows.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, -(-rows.count() // TREE_ROWS))
    first = [F.coalesce(F.get("vector", F.lit(0)), F.lit(0)), "vec_id"]
    rows.repartitionByRange(parts, *first).sortWithinPartitions(*first).mapInArrow(_pack, TREE_DDL).write.parquet(path)


def search_trees(trees: DataFrame, anchors: DataFrame, k: int, same_label: bool, path: str) -> DataFrame:
    """The ``k`` best rows in every window of every anchor: ``anchor_id, place, found_id, score, rank``.

    ``anchors`` has ``vec_id, label, vector, lows, highs``; ``place`` numbers its windows.
    What each task finds is written to the new folder ``path``, block by block.
    """
    spark = anchors.sparkSession

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shipped.value
        vectors, lows, highs = (_matrix(rows[name].combine_chunks()) for name in ("vector", "lows", "highs"))
        counts = np.diff(rows["lows"].combine_chunks().offsets.to_numpy())
        queries = [
            Query(i, label, vector, low[:n], high[:n], k, same_label)
            for i, label, vector, low, high, n in zip(
                rows["vec_id"].to_pylist(), rows["label"].to_pylist(), vectors, lows, highs, counts
            )
        ]
        # What one tree yields raises the bar for the next.
        for batch in batches:
            for at in range(len(batch)):
                tree = _read_tree(batch.slice(at, 1).to_pylist()[0])
                for query in queries:
                    tree.search(query)
        for query in queries:
            for place, (scores, ids) in enumerate(query.best):
                if len(ids):
                    columns = [np.full(len(ids), query.query_id), np.full(len(ids), place, np.int32), ids, scores.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "place", "found_id", "score"])

    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).where(F.size("lows") > 0)
        shipped = spark.sparkContext.broadcast(chosen.toArrow().combine_chunks())
        trees.mapInArrow(search, FOUND_DDL).write.mode("append").parquet(path)
        shipped.unpersist()
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
    return spark.read.schema(FOUND_DDL).parquet(path).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """Negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` is a condition on ``vec_id``.
    An anchor's positives are its ``positives`` best rows of the same label. Returned are the
    ``negatives`` best rows of other labels that score from ``least`` to ``most`` percent of the
    positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    folder = new_run_dir(spark, "hard-negatives")
    usable(vectors, scale).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    build_trees(rows, f"{folder}/trees")
    trees = spark.read.schema(TREE_DDL).parquet(f"{folder}/trees")

    anchors = rows.where(is_anchor)
    ends = [F.array(F.lit(end)).alias(name) for name, end in (("lows", float("-inf")), ("highs", float("inf")))]
    found = search_trees(trees, anchors.select("*", *ends), positives, True, f"{folder}/positives")
    low, high = F.ceil(F.col("score") * least / 100), F.floor(F.col("score") * most / 100)
    found = found.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"), low.alias("low"), high.alias("high"))
    found.where("low <= high").write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")

    # Positives with equal scores share a window.
    ranges = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("ranges"))
    searched = anchors.join(ranges, anchors["vec_id"] == ranges["anchor_id"]).select(
        "vec_id", "label", "vector", "ranges", F.col("ranges.low").cast("array<double>").alias("lows"), F.col("ranges.high").cast("array<double>").alias("highs")
    )
    chosen = search_trees(trees, searched.drop("ranges"), negatives, False, f"{folder}/negatives")
    places = ranges.select("anchor_id", F.posexplode("ranges").alias("place", "range")).select("anchor_id", "place", "range.*")
    return (
        windows.join(places, ["anchor_id", "low", "high"]).join(chosen, ["anchor_id", "place"])
        .select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("found_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )
    )
