"""Connected components of ids linked through shared group keys.

Groups (an address, a position) are linked as stars to their smallest member,
so a group of n ids contributes n - 1 edges, never n² pairs. Components are then
found by turning the edges into stars around each component's smallest node, in
alternating steps that hang larger neighbours and then smaller ones on the least
neighbour. The number of rounds grows with the logarithm of the longest chain.
Every round is written to the cluster's shared folder, which keeps lineage short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.workspace import new_run_dir


def star_edges(members: DataFrame, group_cols: list[str] | str, node: str) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest node."""
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    roots = members.groupBy(*groups).agg(F.min(node).alias("_root"))
    return (
        members.join(roots, on=groups, how="inner")
        .where(F.col(node) != F.col("_root"))
        .select(F.col(node).alias("src"), F.col("_root").alias("dst"))
        .distinct()
    )


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_m"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.least("_m", "src").alias("dst"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    others = edges.join(least, "src").where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return others.unionByName(least.select("src", F.col("_m").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list (src, dst) with its component's smallest node.

    Returns ``house_id, component_id`` (node, label) for every node that has an
    edge to another node, whatever the length of its chains.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    larger, smaller = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    current = edges.where(F.col("src") != F.col("dst")).select(larger, smaller).distinct()
    before = None
    for step in count():
        current.write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        # Edges are settled when a round leaves the same ones.
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        current = _hang_smaller(_hang_larger(current))
    roots = current.select(F.col("dst").alias("src"), "dst").distinct()
    return current.unionByName(roots).select(F.col("src").alias("house_id"), F.col("dst").alias("component_id"))
