"""Physical plans: top-k without a full sort, Python only where bytes need it, pruned scans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from registerkit.functions.cleaning import parse_double
from registerkit.operators import keys, register, summaries
from registerkit.operators.matching import match_groups
from registerkit.plans import feed, summaries as jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_top_k_plans_use_bounded_sort(spark, sf001):
    clean = jobs.cleaned_register(spark, sf001)
    for df in (summaries.top_values(clean, "region"), summaries.top_values(clean, "locality_name"), summaries.top_rows_above(clean)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.top_regions(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "full_address" not in scan


def test_hot_groups_are_reduced_before_the_shuffle(spark, sf001):
    """Per-group winners are pre-aggregated in every map task (partial aggregates)."""
    for df in (jobs.area_extremes_by_region(spark, sf001), feed.update_latest_state(spark, sf001)):
        plan = _plan(df)
        assert "partial_max" in plan and "Exchange hashpartitioning" in plan


def test_top_localities_per_region_trim_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.localities_by_region(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_copies_are_looked_for_after_the_shuffle_only(spark, sf001):
    plan = _plan(register.distinct_rows(spark.read.parquet(f"{sf001}/house_records.parquet")))
    before_shuffle = plan.split("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle and "Exchange" not in before_shuffle


def test_rows_are_not_shuffled_to_find_few_conflicting_ids(spark):
    n = F.col("id")
    rows = spark.range(2_000_000).select(
        F.when(n > 0, F.greatest(n, F.lit(2))).alias("house_id"), F.lit("a.csv").alias("source_file"), n.alias("line_no")
    )
    flagged = keys.flag_keys(rows)
    assert "BroadcastHashJoin" in _plan(flagged) and "hashpartitioning" not in _plan(flagged)
    found = {r["line_no"]: r["reason"] for r in flagged.where("reason IS NOT NULL").collect()}
    assert found == {0: keys.NULL_KEY, 1: keys.DUPLICATE_KEY, 2: keys.DUPLICATE_KEY}


def test_matching_reads_each_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(address):
        read.add(1)
        return address

    rows = spark.createDataFrame(
        [(1, "ул. Озёрная, д. 5", 55.0, 40.0), (2, "улица Озерная, 5", 55.0, 40.0), (3, "ул. Лесная, д. 5", 55.0, 40.0)],
        "house_id long, address string, latitude double, longitude double",
    )
    groups = match_groups(rows.withColumn("address", F.udf(counted)("address"))).collect()
    assert {(r["house_id"], r["match_group"]) for r in groups} == {(1, 1), (2, 1)}
    assert read.value == 3


def test_numbers_are_cleaned_without_regular_expressions(spark):
    text = spark.createDataFrame([(" 1 2 3\t4,\r\n5\x0b\x0c",)], "v string")
    parsed = text.select(parse_double("v").alias("v"))
    assert parsed.first()["v"] == 1234.5
    assert "regexp" not in _plan(parsed)
