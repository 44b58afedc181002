"""Learning the year built from other attributes, to fill the years the register lacks.

A gradient-boosted tree model (Spark ML, absolute loss, so it targets the median
year) is trained on the rows with a known year. The region enters as a target
encoding computed with an aggregation over the training rows (its median year),
so the feature vector stays small whatever the number of regions. Area and
residents enter as numbers; a missing value becomes a sentinel the trees can split
on. Localities and coordinates are left out: on held-out rows they added noise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.operators.quantiles import discrete_lower_median
from registerkit.schema import MAX_YEAR, MIN_YEAR

FEATURES = [
    "region_median",
    "log_square",
    "population_f",
]


@dataclass
class Encodings:
    regions: DataFrame
    overall_median: float


def fit_encodings(train: DataFrame, year: str = "maintenance_year") -> Encodings:
    """Each named region's median year, and the median over all training rows."""
    regions = discrete_lower_median(train.where(F.col("region").isNotNull()), year, ["region"]).select(
        "region", F.col("median").cast("double").alias("region_median")
    )
    overall = discrete_lower_median(train, year, []).first()["median"]
    return Encodings(regions, float(overall))


def featurize(rows: DataFrame, enc: Encodings) -> DataFrame:
    """Rows with the numeric feature columns the model reads.

    A row without a region, or of one never seen in training, takes the overall median.
    """
    sq = F.col("square")
    return rows.join(enc.regions, "region", "left").select(
        *rows.columns,
        F.coalesce(F.col("region_median"), F.lit(enc.overall_median)).alias("region_median"),
        F.when(sq.isNull() | F.isnan(sq), F.lit(-1.0))
        .otherwise(F.log1p(F.greatest(sq, F.lit(0.0))))
        .alias("log_square"),
        F.coalesce(F.col("population").cast("double"), F.lit(-1.0)).alias("population_f"),
    )


def year_model(seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="maintenance_year",
        lossType="absolute",
        maxIter=20,
        maxDepth=6,
        stepSize=0.3,
        subsamplingRate=1.0,
        maxBins=64,
        seed=seed,
    )
    return Pipeline(stages=[assembler, gbt])


def clip_year(pred: str = "prediction") -> F.Column:
    """A prediction rounded to a whole year within the plausible range."""
    return F.least(F.greatest(F.round(F.col(pred)), F.lit(MIN_YEAR)), F.lit(MAX_YEAR)).cast("int")


def fit(train: DataFrame, seed: int = 42, stage_dir: str | None = None) -> tuple[PipelineModel, Encodings]:
    """Fit the encodings and the model on labelled rows.

    The boosting rounds read the training rows many times, so with ``stage_dir``
    the featurised rows are written once and training reads them back.
    """
    enc = fit_encodings(train)
    rows = featurize(train, enc).select("maintenance_year", *FEATURES)
    if stage_dir:
        rows.write.mode("overwrite").parquet(stage_dir)
        rows = train.sparkSession.read.parquet(stage_dir)
    model = year_model(seed).fit(rows)
    return model, enc


def mean_absolute_errors(model: PipelineModel, enc: Encodings, test: DataFrame) -> DataFrame:
    """One row: the model's and the region-median baseline's mean absolute error."""
    scored = model.transform(featurize(test, enc))
    return scored.agg(
        F.avg(F.abs(clip_year() - F.col("maintenance_year"))).alias("model_mae"),
        F.avg(F.abs(F.col("region_median") - F.col("maintenance_year"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("held_out_rows"),
    )
