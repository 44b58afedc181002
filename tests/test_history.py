"""Handovers and monthly stock against SQL, loops over single buildings and the merged register."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from registerkit.operators.timeline import monthly_stock, organisation_changes, with_previous
from registerkit.plans import feed, history, history_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [(history.org_transfers, "ORG_TRANSFERS_SQL"), (history.region_stock_history, "REGION_STOCK_HISTORY_SQL")])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, getattr(history_sql, sql))


def test_last_month_is_the_merged_register(spark, sf001):
    stock = history.region_stock_history(spark, sf001)
    last = stock.agg(F.max("month")).first()[0]
    got = {r.region: (r.buildings, pytest.approx(r.total_area)) for r in stock.where(F.col("month") == last).collect()}
    area = F.coalesce(F.sum(F.when(~F.isnan("square"), F.col("square"))), F.lit(0.0))
    merged = feed.merged_register(spark, sf001).groupBy("region").agg(F.count(F.lit(1)).alias("n"), area.alias("area"))
    assert {r.region: (r.n, r.area) for r in merged.collect()} == got


def test_handovers_of_a_hot_building_follow_each_other(spark, tmp_path):
    rng, start = random.Random(8), datetime(2024, 1, 1)
    # Building 1 has half of all events; equal times leave the order to the event's id.
    events = [(i, 1 if i % 2 else rng.randint(2, 40), start + timedelta(hours=rng.randint(0, 300)), rng.randint(1, 3)) for i in range(4000)]
    register = [(1, 2), (2, None), (3, 3)]
    known, expected = dict(register), set()
    for i, house, at, org in sorted(events, key=lambda e: (e[2], e[0])):
        if known.get(house) not in (None, org):
            expected.add((i, house, at, known[house], org))
        known[house] = org
    reports = spark.createDataFrame(events + events[:50], "update_id long, house_id long, changed_at timestamp, communal_service_id long")
    found = organisation_changes(reports, spark.createDataFrame(register, "house_id long, communal_service_id long"), str(tmp_path / "carried"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_values_cross_empty_tasks(spark, tmp_path):
    rows = spark.createDataFrame([("a", i, 10 * i) for i in range(5)] + [("b", 0, 7)], "k string, at int, v int")
    found = with_previous(rows, "k", ["at"], "v", str(tmp_path / "rows"))
    assert {(r.k, r.at): r.previous for r in found.collect()} == {**{("a", i): 10 * (i - 1) if i else None for i in range(5)}, ("b", 0): None}
    assert with_previous(rows.limit(0), "k", ["at"], "v", str(tmp_path / "none")).collect() == []


def test_areas_leave_nothing_behind(spark):
    register = spark.createDataFrame([(1, "N", 0.1), (2, "N", float("nan")), (3, "N", None), (4, None, float("inf"))], "house_id long, region string, square double")
    at = lambda month: datetime(2024, month, 28)
    events = spark.createDataFrame(
        [(1, 5, "upsert", at(1), 1e15 + 0.3), (2, 5, "delete", at(2), None), (3, 4, "delete", at(3), None), (4, 1, "delete", at(4), None),
         (5, 1, "upsert", at(6), 0.7), (6, 9, "delete", at(6), None)],
        "update_id long, house_id long, op string, changed_at timestamp, square double",
    )
    rows = monthly_stock(register, events, at(1).date().replace(day=1), at(6).date().replace(day=1)).collect()
    got = {(r.month.month, r.region): (r.buildings, r.total_area) for r in rows}
    assert got == {
        (1, "N"): (3, 0.1), (2, "N"): (3, 0.1), (3, "N"): (3, 0.1), (4, "N"): (2, 0.0), (5, "N"): (2, 0.0), (6, "N"): (3, 0.7),
        (1, None): (2, float("inf")), (2, None): (1, float("inf")),
    }
