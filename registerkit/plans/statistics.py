"""Approximate and robust statistics over the register, sampling and text terms.

Sketch-based jobs use Spark's mergeable aggregate sketches (HyperLogLog,
quantile summaries, frequent items), so each map task keeps a small summary per
group and a hot region is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.functions.cleaning import usable_double
from registerkit.functions.text import terms
from registerkit.operators.quantiles import approx_quantiles, exact_median
from registerkit.plans.summaries import cleaned_register

# Robust z-score scale: makes the median absolute deviation comparable to a standard deviation.
MAD_SCALE = 1.4826


def approx_distinct_localities(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct locality names per region with an HLL sketch.

    With ``lg_k`` = 12 the relative standard error is about 1.6 %; small sets
    are held as exact coupon lists, so counts below a few hundred are exact.
    """
    clean = cleaned_register(spark, data_dir).where(
        F.col("region").isNotNull() & F.col("locality_name").isNotNull()
    )
    return clean.groupBy("region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("locality_name", lg_k)).alias("distinct_localities")
    )


def approx_area_quantiles_by_region(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 50th, 90th and 99th area percentiles per region (rank error n/accuracy)."""
    clean = cleaned_register(spark, data_dir).where(
        F.col("region").isNotNull() & usable_double(F.col("square"))
    )
    q = approx_quantiles(clean, "square", ["region"], [0.5, 0.9, 0.99], accuracy)
    return q.select("region", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def approx_median_year_by_region(
    spark: SparkSession, data_dir: str, accuracy: int = 1_000_000
) -> DataFrame:
    """Per region: dated buildings and an approximate median year (rank error n/accuracy)."""
    clean = cleaned_register(spark, data_dir).where(
        F.col("region").isNotNull() & F.col("maintenance_year").isNotNull()
    )
    q = approx_quantiles(clean, "maintenance_year", ["region"], [0.5], accuracy)
    return q.select("region", F.col("n").alias("buildings"), F.col("q0").cast("int").alias("median_year"))


def approx_top_localities(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.01,
    max_tracked: int = 20_000,
) -> DataFrame:
    """Locality names holding at least ``min_share`` of named rows, with estimated counts.

    A frequent-items sketch of ``max_tracked`` counters bounds each estimate's
    error to far below 0.1 % of the rows. Names are kept when the estimate
    reaches three quarters of the share, which keeps every true heavy hitter and
    no name under half the share.
    """
    named = cleaned_register(spark, data_dir).where(F.col("locality_name").isNotNull())
    k = int(1 / (min_share * 0.75)) + 1
    top = named.agg(
        F.expr(f"approx_top_k(locality_name, {k}, {max_tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        top.select(F.explode("top").alias("t"), "n")
        .select(F.col("t.item").alias("locality_name"), F.col("t.count").cast("long").alias("est_count"), "n")
        .where(F.col("est_count") >= F.col("n") * F.lit(min_share * 0.75))
        .select("locality_name", "est_count")
    )


def stratified_sample_by_region(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible sample of ceil(n * fraction) rows from each region (NULL region too).

    Every row gets a seeded hash key; a stratum keeps its rows with the smallest
    keys. The cut-off key is found without gathering a stratum: keys are bucketed
    (counts per stratum and bucket are partial-aggregated), a running sum over the
    buckets finds the bucket holding the cut, and only that bucket's rows are
    ranked exactly.
    """
    from registerkit.operators.sampling import smallest_keys_per_group

    clean = cleaned_register(spark, data_dir)
    keyed = clean.withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("source_file"), F.col("line_no"))
    )
    picked = smallest_keys_per_group(keyed, "region", "_key", fraction)
    return picked.select("source_file", "line_no", "house_id", "region", "square", "maintenance_year")


def area_outlier_scores(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Buildings whose area is extreme for their region by a robust z-score.

    ``robust_z = (square - median) / (1.4826 * MAD)``; rows with ``|robust_z| >
    threshold`` are returned. Medians are exact and computed without collecting a
    region in one task (see ``operators.quantiles.exact_median``).
    """
    from registerkit.workspace import new_run_dir

    staged = f"{new_run_dir(spark, 'area_outlier_scores')}/rows"
    cleaned_register(spark, data_dir).where(
        F.col("region").isNotNull() & F.col("house_id").isNotNull() & usable_double(F.col("square"))
    ).select("house_id", "source_file", "line_no", "region", "square").write.mode("overwrite").parquet(staged)
    # The rows are read four times below; staging them once avoids re-cleaning the register.
    clean = spark.read.parquet(staged)
    medians = exact_median(clean, "square", ["region"]).select(
        "region", F.col("median").alias("region_median")
    )
    with_med = clean.join(medians, "region")
    deviations = with_med.select("region", F.abs(F.col("square") - F.col("region_median")).alias("dev"))
    mads = exact_median(deviations, "dev", ["region"]).select("region", F.col("median").alias("mad"))
    scored = with_med.join(mads, "region").where(F.col("mad") > 0).withColumn(
        "robust_z", (F.col("square") - F.col("region_median")) / (F.lit(MAD_SCALE) * F.col("mad"))
    )
    return scored.where(F.abs("robust_z") > threshold).select(
        "house_id", "source_file", "line_no", "region", "square", "region_median", "robust_z"
    )


def description_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most used description terms: total uses and rows using them.

    Uses and rows are counted in one aggregation over two exploded streams (all
    terms, and each row's distinct terms), partially aggregated before the
    shuffle so frequent terms are combined map-side.
    """
    described = cleaned_register(spark, data_dir).where(F.col("description").isNotNull())
    words = described.select(terms("description").alias("t"))
    uses = words.select(F.explode("t").alias("term"), F.lit(1).alias("u"), F.lit(0).alias("b"))
    rows = words.select(F.explode(F.array_distinct("t")).alias("term"), F.lit(0).alias("u"), F.lit(1).alias("b"))
    counts = uses.unionByName(rows).groupBy("term").agg(
        F.sum("u").cast("long").alias("occurrences"), F.sum("b").cast("long").alias("buildings")
    )
    return counts.orderBy(F.desc("occurrences"), F.asc("term")).limit(k)
