"""Cleaning rules and register summaries on hand-made edge rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from registerkit.functions.cleaning import parse_double, parse_id, parse_truncated
from registerkit.operators import register, summaries
from tests.edge_rows import edge_frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _by_id(df, col):
    return [r[col] for r in df.orderBy("house_id").collect()]


def test_clean_values(spark, ansi):
    clean = register.clean_distinct(edge_frame(spark))
    assert clean.count() == 10
    assert _by_id(clean, "house_id") == [1, 2, 3, 4, 5, 6, 7, 8, 9, 1000]
    assert _by_id(clean, "maintenance_year") == [1960, 1969, 1800, None, 2025, None, None, 1970, 1981, None]
    squares = _by_id(clean, "square")
    assert squares == [2661.1, 2661.1, 60.0, 60.01, 0.0, 0.0, None, 75.5, 9000.0, None]
    row2 = clean.where("house_id = 2").first()
    assert row2["population"] == 12 and row2["region"] == "Север" and row2["latitude"] == 55.8
    assert clean.where("house_id = 1").first()["description"] == 'Дом "А"'
    assert _by_id(clean, "region")[8] is None
    assert _by_id(clean, "decade") == [1960, 1960, 1800, None, 2020, None, None, 1970, 1980, None]


def test_cast_table(spark, ansi):
    texts = ["12.0", "12.7", "1e3", ".5", "-12.7", "NaN", "3000000000", "1,5", "abc", None, " 7 ", "1_000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        parse_id("t").alias("id"),
        parse_truncated("t", "int").alias("i"),
        parse_double("t").alias("d"),
    ).collect()
    assert [r["id"] for r in got] == [12, 12, None, None, -12, None, 3000000000, 1, None, None, 7, None]
    assert [r["i"] for r in got] == [12, 12, 1000, 0, -12, None, None, 1, None, None, 7, None]
    d = [r["d"] for r in got]
    assert math.isnan(d[5]) and d[7] == 1.5 and d[8] is None and d[11] is None


def test_summaries(spark, ansi):
    clean = register.clean_distinct(edge_frame(spark))
    prof = summaries.missing_profile(clean).first()
    assert (prof["missing_years"], prof["missing_squares"], prof["missing_coordinates"]) == (4, 2, 3)
    ys = summaries.year_statistics(clean).first()
    assert ys["median_year"] == 1969
    assert abs(ys["average_year"] - 1950.8333333) < 1e-6
    regions = [tuple(r) for r in summaries.top_values(clean, "region").collect()]
    assert regions == [("Север", 4), ("Юг", 3), ("Восток", 1), ("Запад", 1)]
    towns = [tuple(r) for r in summaries.top_values(clean, "locality_name").collect()]
    assert towns == [("Бор", 3), ("Мирный", 3), ("Ключи", 2)]
    ext = {(r["region"], r["extreme"]): r["house_id"] for r in summaries.group_extremes(clean).collect()}
    assert ext == {
        ("Запад", "max"): 8,
        ("Запад", "min"): 8,
        ("Север", "max"): 1,
        ("Север", "min"): 3,
        ("Юг", "max"): 4,
        ("Юг", "min"): 5,
    }
    hist = [tuple(r) for r in summaries.histogram(clean).collect()]
    assert hist == [(1800, 1), (1960, 2), (1970, 1), (1980, 1), (2020, 1)]
    top = [r["house_id"] for r in summaries.top_rows_above(clean).collect()]
    assert top == [9, 1, 2, 8, 4]


def test_nan_ranks_highest_and_is_not_above_threshold(spark):
    rows = [("1", "10", "R"), ("2", "NaN", "R"), ("3", "70", "R")]
    raw = spark.createDataFrame(rows, "house_id string, square string, region string")
    for c in ["latitude", "longitude", "maintenance_year", "population", "locality_name", "address",
              "full_address", "communal_service_id", "description"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    clean = register.clean(raw)
    ext = {r["extreme"]: r["house_id"] for r in summaries.group_extremes(clean).collect()}
    assert ext == {"max": 2, "min": 1}
    assert [r["house_id"] for r in summaries.top_rows_above(clean).collect()] == [3]


def test_repeated_lines_count_once(spark):
    df = edge_frame(spark)
    doubled = df.unionByName(df.where("house_id = '9'"))
    assert register.clean_distinct(doubled).count() == 10
