"""A Merkle tree over a dataset: one digest for all documents, and proofs for each of them.

Every source has a tree of its own, whose leaves are its documents by ascending doc_id. Runs
of 16 nodes are hashed into one until a single node is left. The roots of all sources, in
order, form a tree in the same way.

Trees are kept as append logs. A builder owns 4096 leaves at an aligned place and appends
each node as soon as the run below it is complete, so children always come before their
parent. The place of any node in that log follows from the sizes of the subtrees before it,
which is how proofs find siblings without an index. The builders' last nodes are the leaves
of the next layer of builders, until each tree has a single one. However large a source is,
no task holds more than one builder's nodes.

NULL fields and an unknown source have digests of their own, and documents without a source
come first. Rows that share a doc_id stay leaves of their own, ordered by digest. Columns
other than those hashed are ignored. An empty dataset has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerkit.llm.shipping import ship_library
from registerkit.workspace import new_run_dir

RUN = 16
# Levels that a builder adds to its leaves, which are RUN ** BUILT_LEVELS in number.
BUILT_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEX = 64

LOG = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("leaves", pa.int64()),
                 ("levels", pa.int32()), ("top", pa.string()), ("log", pa.string())])
LOG_DDL = "tree string, block long, size long, leaves long, levels int, top string, log string"
PATH_DDL = "tree string, block long, path array<string>, subroot string"


def digest(text: str) -> str:
    """SHA-256 of a text in lower-case hex."""
    return sha256(text.encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """Digest of a document's fields: each ``-`` if NULL, else its UTF-8 length, a colon and its value."""
    told = lambda f: F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(told, fields)), 256)


def position(level: int, place: int, leaves: int, levels: int) -> int:
    """Where the node number ``place`` of a level stands in the log of a tree with so many leaves and levels above them.

    Before it come its descendants and all that was complete before them.
    """
    covered = min((place + 1) * RUN**level, leaves)
    below = sum(-(-covered // RUN**k) for k in range(level))
    return below + place + sum(place // RUN ** (k - level) for k in range(level + 1, levels + 1))


def append_log(leaves: list[str], levels: int) -> list[str]:
    """The digests of a tree in the order in which its nodes are complete."""
    log: list[str] = []
    for done, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(1, levels + 1):
            if done % RUN**level and done < len(leaves):
                break
            place = (done - 1) // RUN**level
            last = -(-done // RUN ** (level - 1))
            run = range(place * RUN, last)
            log.append(digest("".join(log[position(level - 1, i, len(leaves), levels)] for i in run)))
    return log


def sibling_paths(log: str, leaves: int, levels: int) -> Iterator[list[str]]:
    """For each leaf of a log the siblings on its way up: for every level those before it and those after it."""

    @cache
    def run(level: int, number: int) -> list[str]:
        last = min((number + 1) * RUN, -(-leaves // RUN**level))
        places = (position(level, i, leaves, levels) * HEX for i in range(number * RUN, last))
        return [log[at : at + HEX] for at in places]

    for leaf in range(leaves):
        path = []
        for level in range(levels):
            number, place = divmod(leaf // RUN**level, RUN)
            path += ["".join(run(level, number)[:place]), "".join(run(level, number)[place + 1 :])]
        yield path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf's digest leads to, given its siblings."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


def _builder(built_levels: int) -> Callable[[pa.Table], pa.Table]:
    """A function that builds one builder's log from its leaves."""

    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        first = nodes.slice(0, 1).to_pylist()[0]
        leaves, levels = nodes["digest"].to_pylist(), 0
        # A tree of several builders needs all their levels; a single one ends at its root.
        while levels < built_levels and (first["size"] > RUN**built_levels or RUN**levels < len(leaves)):
            levels += 1
        log = append_log(leaves, levels)
        row = {"tree": first["tree"], "block": first["place"] // RUN**built_levels, "size": first["size"], "leaves": len(leaves),
               "levels": levels, "top": log[-1], "log": "".join(log)}
        return pa.Table.from_pylist([row], schema=LOG)

    return build


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``place`` in their ``tree``, in ``order``, and its ``size``; staged in the new folder ``path``.

    Rows are sorted across tasks, and only counts per task and tree are summed up.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", *order]
    sorted_rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    sorted_rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    staged = spark.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    )
    placed = staged.join(starts, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def write_logs(nodes: DataFrame, path: str, built_levels: int) -> list[DataFrame]:
    """Build the trees of ``nodes`` (``tree, place, size, digest``) into the new folder ``path``: one table per layer of builders."""
    spark, width = nodes.sparkSession, RUN**built_levels
    largest = nodes.agg(F.max("size")).first()[0] or 0
    layers: list[DataFrame] = []
    while largest:
        block = F.floor(F.col("place") / width).alias("block")
        built = nodes.select("tree", "place", "size", "digest").groupBy("tree", block).applyInArrow(_builder(built_levels), LOG_DDL)
        built.write.parquet(f"{path}/{len(layers)}")
        layers.append(spark.read.schema(LOG_DDL).parquet(f"{path}/{len(layers)}"))
        largest = -(-largest // width) if largest > width else 0
        size = F.ceil(F.col("size") / width).alias("size")
        nodes = layers[-1].where(F.col("size") > width).select("tree", F.col("block").alias("place"), size, F.col("top").alias("digest"))
    return layers


def _descend(built_levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that leads each builder's path on to all of its leaves."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                paths = [own + row["path"] for own in sibling_paths(row["log"], row["leaves"], row["levels"])]
                first = row["block"] * RUN**built_levels
                columns = [
                    pa.array([row["tree"]] * len(paths), pa.string()),
                    pa.array(range(first, first + len(paths)), pa.int64()),
                    pa.array(paths, pa.list_(pa.string())),
                    pa.array([row["subroot"]] * len(paths), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "block", "path", "subroot"])

    return descend


def paths_to_builders(layers: list[DataFrame], starts: DataFrame, built_levels: int) -> DataFrame:
    """The first layer's builders with the ``path`` that leads up from each one's last node.

    ``starts`` has ``tree, path, subroot``: what leads up from each tree's root.
    """
    above = None
    for layer in reversed(range(len(layers))):
        # A tree's root is in the layer where it has a single builder.
        logs = layers[layer]
        roots = logs.where(F.col("size") <= RUN**built_levels).join(starts, "tree")
        joined = roots if above is None else roots.unionByName(logs.join(above, ["tree", "block"]))
        above = joined.mapInArrow(_descend(built_levels), PATH_DDL) if layer else joined
    return above


def _prove(entries: pa.Table, builders: pa.Table) -> pa.Table:
    entries = entries.sort_by("place")
    row = builders.to_pylist()[0]
    proofs, folded = [], []
    for own, claim in zip(sibling_paths(row["log"], row["leaves"], row["levels"]), entries["claim"].to_pylist()):
        path = own + row["path"]
        proofs.append(digest("".join(path)))
        folded.append(fold(claim, path))
    kept = entries.select(["doc_id", "digest"])
    return kept.append_column("subroot", pa.array([row["subroot"]] * len(proofs))).append_column(
        "proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(folded))


def verify_documents(docs: DataFrame, claim: Column | None = None, built_levels: int = BUILT_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and hold a digest of each document against it.

    ``claim`` is that digest (see ``leaf_digest``), by default the document's own. Returns
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the digests of the
    document, its source and the dataset, a digest of the siblings that prove it, and the
    root to which they lead from the claim.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = new_run_dir(spark, "manifest")
    leaf = leaf_digest(*map(F.col, FIELDS))
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    docs.select(tree, F.col("doc_id").cast("long"), leaf.alias("digest"), (leaf if claim is None else claim).alias("claim")).write.parquet(
        f"{folder}/leaves"
    )
    entries = numbered(spark.read.parquet(f"{folder}/leaves"), ["doc_id", "digest"], f"{folder}/sorted")
    layers = write_logs(entries, f"{folder}/sources", built_levels)
    if not layers:
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")

    # The sources' roots are the leaves of one more tree.
    subroots = [logs.where(F.col("size") <= RUN**built_levels).select("tree", "top") for logs in layers]
    tops = subroots[0]
    for more in subroots[1:]:
        tops = tops.unionByName(more)
    tops = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest")), ["source"], f"{folder}/tops")
    upper = write_logs(tops, f"{folder}/dataset", built_levels)
    root = upper[-1].first()["top"]
    start = spark.createDataFrame([("", [], None)], "tree string, path array<string>, subroot string")
    ways = paths_to_builders(upper, start, built_levels).mapInArrow(_descend(built_levels), PATH_DDL).select(F.col("block").alias("place"), "path")
    starts = tops.join(ways, "place").select(F.col("source").alias("tree"), "path", F.col("digest").alias("subroot"))

    builders = paths_to_builders(layers, starts, built_levels).select("tree", "block", "log", "leaves", "levels", "path", "subroot")
    block = F.floor(F.col("place") / RUN**built_levels).alias("block")
    proven = entries.select("tree", "place", "doc_id", "digest", "claim").groupBy("tree", block).cogroup(builders.groupBy("tree", "block")).applyInArrow(
        _prove, "doc_id long, digest string, subroot string, proof_sha256 string, folded_root string"
    )
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
