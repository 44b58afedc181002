"""Model-based jobs: year imputation, service-area clusters and duplicate matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.operators import imputation
from registerkit.plans.summaries import cleaned_register
from registerkit.sinks.json_files import write_json
from registerkit.workspace import new_run_dir


def year_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the year built for every register row that lacks it.

    A first model, trained without the rows whose id ends in 0, is measured on
    those: its mean absolute error is written next to that of the region-median
    baseline. The model that fills the missing years is trained on all rows with a
    known year and saved in the run folder.
    """
    run = new_run_dir(spark, "year_imputation_model")
    clean = cleaned_register(spark, data_dir).where(F.col("house_id").isNotNull())
    clean.write.mode("overwrite").parquet(f"{run}/input")
    clean = spark.read.parquet(f"{run}/input")
    labelled = clean.where(F.col("maintenance_year").isNotNull())
    held_out = (F.col("house_id") % 10) == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    measured = imputation.fit(train, stage_dir=f"{run}/measured_rows")
    write_json(imputation.mean_absolute_errors(*measured, test), f"{run}/held_out_error.json")
    model, enc = imputation.fit(labelled, stage_dir=f"{run}/training_rows")
    model.write().overwrite().save(f"{run}/model")
    missing = clean.where(F.col("maintenance_year").isNull())
    scored = model.transform(imputation.featurize(missing, enc))
    return scored.select("source_file", "line_no", "house_id", imputation.clip_year().alias("predicted_year"))


def coordinate_clusters(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Cluster well-located buildings by position into ``k`` service areas (k-means)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from registerkit.plans.places import located_rows

    rows = located_rows(cleaned_register(spark, data_dir))
    vectors = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_lat double, center_lon double",
    )
    return (
        model.transform(vectors)
        .join(F.broadcast(centers), "cluster")
        .select("source_file", "line_no", "house_id", "cluster", "center_lat", "center_lon")
    )


def duplicate_building_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows that describe one building under different ids, grouped.

    Returns every row of an id matched to another id: its lineage, id, the
    group (smallest matched id) and the number of ids in the group.
    """
    from registerkit.operators.matching import match_groups
    from registerkit.plans.places import located_rows

    # The rows are needed for matching and for the result; they are cleaned once.
    staged = f"{new_run_dir(spark, 'duplicate_building_matching')}/rows"
    columns = ["source_file", "line_no", "house_id", "address", "latitude", "longitude"]
    cleaned_register(spark, data_dir).select(*columns).write.parquet(staged)
    rows = located_rows(spark.read.parquet(staged)).where(F.col("house_id").isNotNull())
    groups = match_groups(rows.select("house_id", "address", "latitude", "longitude"))
    sizes = groups.groupBy("match_group").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        rows.join(groups, "house_id")
        .join(sizes, "match_group")
        .where(F.col("group_size") >= 2)
        .select("source_file", "line_no", "house_id", "match_group", "group_size", "address", "latitude", "longitude")
    )
