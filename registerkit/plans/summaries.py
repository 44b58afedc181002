"""Register summary jobs: read the raw register, clean it, summarise.

Each job takes a Spark session and the folder holding the register tables and
returns a lazy DataFrame. They share one input plan: distinct register rows,
cleaned (``cleaned_register``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.operators import register, summaries
from registerkit.operators.quantiles import discrete_lower_median
from registerkit.schema import MAX_YEAR, MIN_YEAR
from registerkit.sources.tables import house_records


def cleaned_register(
    spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR
) -> DataFrame:
    """Distinct register rows with the cleaning rules applied."""
    return register.clean_distinct(house_records(spark, data_dir), min_year, max_year)


def clean_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register row, typed by the cleaning rules; nothing dropped or merged."""
    return register.clean(house_records(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing year / area / coordinate counts over the cleaned register."""
    return summaries.missing_profile(cleaned_register(spark, data_dir))


def missing_profile_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing-value profile per region, NULL region as its own group."""
    return summaries.missing_profile(cleaned_register(spark, data_dir), ["region"]).select(
        "region", "rows", "missing_years", "missing_squares", "missing_coordinates"
    )


def year_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and lower median year built over rows with a valid year."""
    return summaries.year_statistics(cleaned_register(spark, data_dir))


def year_statistics_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: dated buildings, mean year and exact lower median year."""
    clean = cleaned_register(spark, data_dir).where(
        F.col("region").isNotNull() & F.col("maintenance_year").isNotNull()
    )
    means = clean.groupBy("region").agg(
        F.count(F.lit(1)).alias("buildings"), F.avg("maintenance_year").alias("average_year")
    )
    medians = discrete_lower_median(clean, "maintenance_year", ["region"])
    return means.join(medians.select("region", "median"), "region").select(
        "region", "buildings", "average_year", F.col("median").cast("int").alias("median_year")
    )


def top_regions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` regions with most buildings; ties by name in code-point order."""
    return summaries.top_values(cleaned_register(spark, data_dir), "region", k)


def top_localities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most common locality names, namesakes in different regions merged."""
    return summaries.top_values(cleaned_register(spark, data_dir), "locality_name", k)


def buildings_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings in every non-NULL region."""
    return summaries.count_by(cleaned_register(spark, data_dir), "region")


def area_extremes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the largest and smallest building by area (lowest id wins ties)."""
    return summaries.group_extremes(cleaned_register(spark, data_dir)).orderBy(
        "region", "extreme"
    )


def area_range_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest area per region, floored at 0.01 for a log axis."""
    return summaries.extreme_range(cleaned_register(spark, data_dir))


def decade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per decade of construction, ascending."""
    return summaries.histogram(cleaned_register(spark, data_dir), "decade")


def decade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decade histogram with its chart labels (``1960-е``)."""
    return summaries.labelled_histogram(decade_histogram(spark, data_dir))


def cumulative_stock_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running building stock by decade and its share of all dated buildings."""
    return summaries.cumulative_share(decade_histogram(spark, data_dir))


def decade_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per (region, decade) with at least one building."""
    clean = cleaned_register(spark, data_dir)
    return (
        clean.where(F.col("region").isNotNull() & F.col("decade").isNotNull())
        .groupBy("region", "decade")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def largest_over_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 largest buildings with an area strictly above 60 m²."""
    return summaries.top_rows_above(cleaned_register(spark, data_dir), "square", 60.0, 25)


def ranking_series(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Both top-ten bar charts as one long table: series, position, label, value."""
    clean = cleaned_register(spark, data_dir)

    def series(key: str, name: str) -> DataFrame:
        top = summaries.top_values(clean, key, k)
        ranked = summaries.with_position(top, [F.desc("count"), F.asc(key)])
        return ranked.select(
            F.lit(name).alias("series"),
            "position",
            F.col(key).alias("label"),
            F.col("count").alias("value"),
        )

    return series("region", "regions").unionByName(series("locality_name", "localities"))


def localities_by_region(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` localities inside each region; namesakes in different regions stay apart."""
    return summaries.top_per_group(cleaned_register(spark, data_dir), "region", "locality_name", k)


def region_area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by total floor area (NaN and NULL areas ignored)."""
    return summaries.region_area_ranking(cleaned_register(spark, data_dir))
