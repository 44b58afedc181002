"""The nearest known point against a comparison of all of them."""

from __future__ import annotations

import math
import random

from registerkit.operators.nearest import nearest_known


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p[:2]] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def _check(spark, stage, positions, known):
    found = nearest_known(
        spark.createDataFrame(positions, "latitude double, longitude double"),
        spark.createDataFrame(known, "latitude double, longitude double, label string"),
        str(stage),
    ).collect()
    assert len(found) == len(set(positions))
    for lat, lon, label, km in found:
        least = min(_km((lat, lon), k) for k in known)
        assert abs(km - least) < 1e-6
        assert label == min(k[2] for k in known if _km((lat, lon), k) < least + 1e-9)


def test_towns_empty_land_poles_and_the_date_line(spark, tmp_path):
    rng = random.Random(4)
    town = [(55 + rng.gauss(0, 0.02), 37 + rng.gauss(0, 0.03), rng.choice("ABC")) for _ in range(1500)]
    far = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.choice("DEF")) for _ in range(40)]
    same = [(60.0, 30.0, "Z"), (60.0, 30.0, "Y"), (60.0, 30.0, "Ы")]
    edges = [(70.0, 179.99, "east"), (89.9, 0.0, "north")]
    positions = [(55 + rng.gauss(0, 0.05), 37 + rng.gauss(0, 0.05)) for _ in range(60)]
    positions += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    positions += [(60.0, 30.0), (60.0, 30.0), (70.0, -179.99), (89.9, 180.0), (90.0, 5.0), (0.0, 0.0)]
    _check(spark, tmp_path / "all", positions, town + far + same + edges)


def test_one_known_point_or_none(spark, tmp_path):
    _check(spark, tmp_path / "one", [(50.0, 50.0), (-50.0, -130.0)], [(50.0, 50.0, "A")])
    none = nearest_known(
        spark.createDataFrame([(1.0, 1.0)], "latitude double, longitude double"),
        spark.createDataFrame([], "latitude double, longitude double, label string"),
        str(tmp_path / "none"),
    )
    assert none.collect() == []
