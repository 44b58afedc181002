"""Positions for buildings whose own coordinates are missing or wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.geo import coordinate_issue
from registerkit.functions.text import normalize_address

# What a building must share with others besides region and locality, closest first.
LEVELS = {"address": ["_address"], "street": ["_street"], "locality": []}


def repair_positions(rows: DataFrame) -> DataFrame:
    """``issue, latitude, longitude, basis, matched_rows`` for every row of ``rows`` with a coordinate issue.

    Swapped coordinates are exchanged. Other rows take the mean position of the sound rows
    at their address, else on their street, else in their locality, always within one region
    and locality. Where there are none, the position stays NULL. Means are aggregated per
    address, street and locality before they meet the rows to repair.
    """
    address = normalize_address("address")
    rows = rows.select(
        "*", coordinate_issue(F.col("latitude"), F.col("longitude")).alias("issue"),
        address.alias("_address"), F.btrim(F.substring_index(address, ",", 1), F.lit(" ")).alias("_street"),
    )
    sound = rows.where("issue IS NULL")
    found = rows.where("issue IS NOT NULL")
    for basis, more in LEVELS.items():
        place = ["region", "locality_name", *more]
        mean = F.struct(
            F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
            F.lit(basis).alias("basis"), F.count(F.lit(1)).alias("matched_rows"),
        )
        # Rows without one of these share it with nothing: NULL equals no other value in the join.
        found = found.join(sound.groupBy(*place).agg(mean.alias(f"_{basis}_mean")), place, "left")
    swapped = F.struct(
        F.col("longitude").alias("latitude"), F.col("latitude").alias("longitude"),
        F.lit("exchanged").alias("basis"), F.lit(0).cast("long").alias("matched_rows"),
    )
    best = F.when(F.col("issue") == "swapped", swapped).otherwise(F.coalesce(*(f"_{basis}_mean" for basis in LEVELS)))
    return found.withColumn("_best", best).select(
        "source_file", "line_no", "house_id", "issue", "_best.latitude", "_best.longitude", "_best.basis",
        F.coalesce("_best.matched_rows", F.lit(0)).alias("matched_rows"),
    )
