"""Exact-size stratified sampling by seeded hash keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SIGN_BIT = -(2**63)


def smallest_keys_per_group(
    df: DataFrame,
    group: str,
    key: str,
    fraction: float = 0.01,
    bucket_bits: int = 16,
    tiebreak: tuple[str, ...] = ("source_file", "line_no"),
) -> DataFrame:
    """Rows holding the ceil(n * ``fraction``) smallest ``key`` values of each group.

    ``key`` is a uniformly spread long (a seeded hash), so the rows of a group are
    a uniform random sample of it. ``fraction`` is read as 1/m for a whole m
    (0.01 is one row in a hundred) so the stratum size is computed exactly.

    Steps, none of which gathers a whole group: keys are cut into 2^bucket_bits
    ordered buckets; counts per (group, bucket) are partial-aggregated; a running
    sum over each group's buckets finds the bucket containing the cut-off and how
    many of its rows to take; rows in earlier buckets are kept outright and only
    the cut-off bucket (about n / 2^bucket_bits rows of a group) is ranked.
    """
    per = round(1 / fraction)
    ordered_bits = F.col(key).bitwiseXOR(F.lit(_SIGN_BIT))
    with_bucket = df.withColumn("_bucket", F.shiftrightunsigned(ordered_bits, 64 - bucket_bits))

    counts = with_bucket.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    part = Window.partitionBy(group)
    running = part.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        group,
        "_bucket",
        F.sum("_c").over(running).alias("_cum"),
        (F.sum("_c").over(running) - F.col("_c")).alias("_before"),
        F.sum("_c").over(part).alias("_n"),
    )
    take = F.floor((F.col("_n") + per - 1) / per)
    cuts = cum.where((F.col("_before") < take) & (F.col("_cum") >= take)).select(
        F.col(group).alias("_g"),
        F.col("_bucket").alias("_cut"),
        (take - F.col("_before")).alias("_left"),
    )

    joined = with_bucket.join(cuts, with_bucket[group].eqNullSafe(cuts["_g"]), "inner")
    whole = joined.where(F.col("_bucket") < F.col("_cut"))
    edge = joined.where(F.col("_bucket") == F.col("_cut"))
    w = Window.partitionBy(group).orderBy(key, *tiebreak)
    edge = edge.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_left")).drop("_r")
    return whole.unionByName(edge).drop("_bucket", "_g", "_cut", "_left")
