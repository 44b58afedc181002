"""Fuzzy matching of buildings and the register merged from it."""

from __future__ import annotations

from pyspark.sql import functions as F

from registerkit.operators.consolidation import consolidate
from registerkit.operators.matching import house_numbers, match_groups, street_name
from registerkit.operators.register import clean_distinct
from registerkit.plans.consolidation import consolidated_register

# A degree of latitude is about 111 km: 0.0001 is 11 metres.
HOME = (55.0, 40.0)


def _matched(spark, *rows):
    """Groups of row numbers that were matched, from rows of address and metres to the north."""
    frame = spark.createDataFrame(
        [(i, address, HOME[0] + metres / 111_195, HOME[1]) for i, (address, metres) in enumerate(rows)],
        "house_id long, address string, latitude double, longitude double",
    )
    return {r.house_id: r.match_group for r in match_groups(frame).collect()}


def test_addresses_are_taken_apart(spark):
    addresses = ["ул. Лесная, д. 5, к. 1", "УЛ.ЛЕСНАЯ,  дом 5 корпус 1", "Лесная 5 к1", "ш. Щёлковское, 12а стр. 3", "д. 7", "ул. Новая", None, " "]
    rows = spark.createDataFrame([(a,) for a in addresses], "a string").select(street_name(F.col("a")), house_numbers(F.col("a"))).collect()
    assert [tuple(r) for r in rows] == [
        ("лесная", "5 к 1"), ("лесная", "5 к 1"), ("лесная", "5 к 1"), ("щелковское", "12а с 3"), (None, "7"), ("новая", None), (None, None), (None, None),
    ]


def test_typing_errors_match_and_other_numbers_do_not(spark):
    got = _matched(
        spark,
        ("ул. Весенняя, д. 5, к. 1", 0), ("ул.Веенняя, д.5, к.1", 20), ("ул. Весенняя, д. 1, к. 5", 5), ("ул. Весенняя, д. 7, к. 1", 5),
        ("ул. Весенняя, д. 5", 5), ("пер. Вессенняц, д. 5, к. 1", -20), ("ул. Весенняя, д. 5, к. 1", 300), ("ул. Садовая, д. 5, к. 1", 5),
        (None, 0), ("д. 5, к. 1", 0),
    )
    assert got == {0: 0, 1: 0, 5: 0}


def test_matches_lead_on_and_copies_are_cheap(spark):
    chain = [("ул. Речная, д. 1", 40 * i) for i in range(6)]
    assert _matched(spark, *chain) == {i: 0 for i in range(6)}
    copies = [("ул. Речная, д. 1", 0)] * 3000
    assert _matched(spark, *copies) == {i: 0 for i in range(3000)}


def test_fields_come_from_the_best_row(spark):
    rows = spark.createDataFrame(
        [
            (1, 7, "b", 2, None, None, 1950, float("nan"), None, "N"),
            (0, 9, "a", 3, 55.0, 40.0, None, 5.0, 3, "S"),
            (0, 8, "a", 2, 40.0, 55.0, None, None, 4, None),
            (0, 5, "a", 4, None, 40.0, None, None, None, None),
        ],
        "precedence int, house_id long, source_file string, line_no long, latitude double, longitude double, "
        "maintenance_year int, square double, population int, region string",
    )
    for name in ("locality_name", "address"):
        rows = rows.withColumn(name, F.lit(None).cast("string"))
    rows = rows.withColumn("communal_service_id", F.lit(None).cast("long"))
    groups = spark.createDataFrame([(7, 7), (8, 7), (9, 7)], "house_id long, match_group long")
    got = {r.building_id: tuple(r)[1:9] for r in consolidate(rows, groups).collect()}
    assert got == {7: ([7, 8, 9], 3, 55.0, 40.0, 1950, 5.0, 4, "S"), 5: ([5], 1, None, None, None, None, None, None)}
