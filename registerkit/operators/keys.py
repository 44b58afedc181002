"""Building-id checks: rows whose id is missing or claimed by more than one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.schema import LINEAGE_COLUMNS
from registerkit.workspace import new_run_dir

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


def flag_keys(clean: DataFrame, key: str = "house_id") -> DataFrame:
    """Add ``reason``: 'null_key', 'duplicate_key' or NULL for a loadable row.

    ``clean`` holds distinct cleaned rows. An id on two or more of them sends all
    its rows to quarantine. The conflicting ids are found first, from the id column
    alone, and staged in the cluster's shared folder. Their size is then known, so
    while they are few they go to the rows, which need not be shuffled for the join;
    when they are many, the adaptive planner splits a hot id. For that case rows
    without an id join on a hash of their own, which spreads them over all tasks;
    whatever they meet there, their reason is the missing id.
    """
    spark = clean.sparkSession
    folder = new_run_dir(spark, "conflicting_ids")
    (
        clean.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= 2)
        .select(F.col(key).alias("_join"), F.lit(True).alias("_dup"))
        .write.parquet(folder)
    )
    own = [c for c in LINEAGE_COLUMNS if c in clean.columns] or clean.columns
    spread = clean.withColumn("_join", F.coalesce(F.col(key), F.xxhash64(*own)))
    joined = spread.join(spark.read.parquet(folder), on="_join", how="left")
    reason = (
        F.when(F.col(key).isNull(), F.lit(NULL_KEY))
        .when(F.col("_dup"), F.lit(DUPLICATE_KEY))
        .otherwise(F.lit(None).cast("string"))
    )
    return joined.withColumn("reason", reason).select(*clean.columns, "reason")


def quarantine_rows(flagged_raw: DataFrame) -> DataFrame:
    """Quarantined rows with their raw and parsed id and the reason."""
    return flagged_raw.where(F.col("reason").isNotNull()).select(
        "source_file",
        "line_no",
        F.col("raw_house_id"),
        F.col("house_id").alias("parsed_house_id"),
        "reason",
    )
