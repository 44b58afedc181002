"""Exact and approximate order statistics per group, without gathering a group in one task.

* ``discrete_lower_median``: for small discrete domains such as years. Counts per
  (group, value) are aggregated map-side, then a running sum over the few hundred
  distinct values per group finds the median exactly.
* ``exact_median``: for continuous values. A quantile sketch (partial-aggregated,
  mergeable) brackets the middle ranks to a narrow value interval; only the values
  inside that interval are counted exactly, so the per-group window stays small
  even when one group holds a third of the data.
* ``approx_quantiles``: Spark's mergeable ``percentile_approx`` per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def discrete_lower_median(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Per group: ``n`` non-NULL values and ``median``, the value at rank ceil(n/2).

    Suited to low-cardinality values: the window runs over distinct values only.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    part = Window.partitionBy(*groups) if groups else Window.partitionBy()
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *groups,
        value,
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(part).alias("_n"),
    )
    target = F.floor((F.col("_n") + 1) / 2)
    return (
        ranked.where(F.col("_cum") >= target)
        .groupBy(*groups)
        .agg(F.min(value).alias("median"), F.first("_n").alias("n"))
    )


def approx_quantiles(
    df: DataFrame, value: str, groups: list[str], fractions: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group, ``percentile_approx`` at each fraction as columns ``q0, q1, ...``.

    The rank error is at most n / ``accuracy``; the sketch merges across map tasks.
    """
    pct = F.percentile_approx(F.col(value), fractions, accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(pct.alias("_q"), F.count(F.lit(1)).alias("n"))
        .select(*groups, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(fractions))])
    )


def exact_median(
    df: DataFrame,
    value: str,
    groups: list[str],
    accuracy: int = 10_000,
    margin: float = 5.0,
) -> DataFrame:
    """Per group: ``n`` and the exact median of ``value`` (mean of the two middle values).

    ``value`` must be free of NULL and NaN. A ``percentile_approx`` sketch with
    rank error at most n/``accuracy`` gives values ``lo`` and ``hi`` whose ranks
    lie ``margin`` times that error below and above the middle, so the middle
    ranks fall inside [lo, hi]. Rows in that interval are counted per distinct
    value (at most about 2*margin*n/accuracy values per group), ranks are
    completed with the exact count below ``lo``, and the middle values read off.
    """
    d = margin / accuracy
    bracket = approx_quantiles(df, value, groups, [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy)
    bracket = bracket.select(*groups, "n", F.col("q0").alias("_lo"), F.col("q1").alias("_hi"))
    joined = df.select(*groups, value).join(bracket, on=groups, how="inner")
    # One aggregation: every row below the bracket folds into a single NULL-valued
    # row per group (its count is the rank offset); rows inside keep their value.
    inside = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    counts = (
        joined.where((F.col(value) < F.col("_lo")) | inside)
        .groupBy(*groups, "n", F.when(inside, F.col(value)).alias(value))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    part = Window.partitionBy(*groups)
    running = part.orderBy(F.asc_nulls_first(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *groups,
        value,
        "n",
        F.sum("_c").over(running).alias("_cum"),
        (F.sum("_c").over(running) - F.col("_c")).alias("_start"),
    ).where(F.col(value).isNotNull())
    lower_rank = F.floor((F.col("n") + 1) / 2)
    upper_rank = F.floor(F.col("n") / 2) + 1

    def at_rank(rank: Column) -> Column:
        return F.min(F.when((F.col("_start") < rank) & (F.col("_cum") >= rank), F.col(value)))

    picked = ranked.groupBy(*groups).agg(
        F.first("n").alias("n"),
        at_rank(lower_rank).alias("_lower"),
        at_rank(upper_rank).alias("_upper"),
    )
    # The sketch's rank bound puts both middle ranks inside the bracket; if that
    # ever failed, the job stops rather than return a wrong median.
    missed = F.raise_error(F.lit("median bracket missed the middle ranks; raise the accuracy"))
    covered = F.col("_lower").isNotNull() & F.col("_upper").isNotNull()
    return picked.select(
        *groups,
        "n",
        F.when(covered, (F.col("_lower") + F.col("_upper")) / 2).otherwise(missed).alias("median"),
    )
