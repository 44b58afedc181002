"""The year model against the region medians, on rows it never saw."""

from __future__ import annotations

from pyspark.sql import functions as F

from registerkit.operators import imputation
from registerkit.plans.summaries import cleaned_register


def test_model_beats_region_medians(spark, sf001):
    rows = cleaned_register(spark, sf001).where("house_id IS NOT NULL AND maintenance_year IS NOT NULL")
    held_out = F.col("house_id") % 10 == 0
    model, encodings = imputation.fit(rows.where(~held_out))
    errors = imputation.mean_absolute_errors(model, encodings, rows.where(held_out)).first()
    assert errors["held_out_rows"] > 0
    assert errors["model_mae"] <= 0.95 * errors["baseline_mae"]


def test_rows_without_region_take_the_overall_median(spark):
    schema = "region string, maintenance_year int, square double, population int"
    rows = spark.createDataFrame([("R", 1950, 1.0, 1), ("R", 1950, 1.0, 1), ("R", 1950, 1.0, 1), (None, 2000, None, None)], schema)
    found = imputation.featurize(rows, imputation.fit_encodings(rows)).where("region IS NULL").first()
    assert found["region_median"] == 1950
