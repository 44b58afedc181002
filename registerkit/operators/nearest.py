"""The nearest known point of every position, exactly and however far away.

Known points are gathered in cubes of space, each divided into 8 x 8 x 8 smaller ones, five
levels deep. A search goes down that tree: of the cubes still in question it opens those
that may hold a point as near as one that is certain to exist. Only a few cubes per position
are left at each level, in towns as in empty land, and only the smallest ones, about 400
metres wide, are compared point by point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.functions.geo import haversine_km, unit_vector

LEVELS = 5
# Cubes along an edge of the whole are 8 ** LEVELS; their numbers take so many bits.
BITS = 3 * LEVELS
# Straight distances are rounded; this much (six millimetres) never decides.
SLACK = 1e-9
AXES = ("x", "y", "z")


def _cube(level: int) -> Column:
    """The number of the cube of a level that holds the point ``x, y, z``."""
    number = F.lit(0).cast("long")
    for axis in AXES:
        along = F.least(F.floor((F.col(axis) + 1) * (1 << (BITS - 1))), F.lit((1 << BITS) - 1))
        number = F.shiftleft(number, BITS) + F.shiftright(along, 3 * (LEVELS - level))
    return number


def _reach(box: Column) -> tuple[Column, Column]:
    """The least and the greatest distance that a point in a box may have from ``x, y, z``."""
    low, high = F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        below, above = box[f"{axis}_min"] - F.col(axis), F.col(axis) - box[f"{axis}_max"]
        low += F.pow(F.greatest(below, above, F.lit(0.0)), 2)
        high += F.pow(F.greatest(F.abs(below), F.abs(above)), 2)
    return F.sqrt(low), F.sqrt(high)


def nearest_known(positions: DataFrame, known: DataFrame, stage_dir: str) -> DataFrame:
    """``latitude, longitude, label, distance_km``: the nearest point of ``known`` for each distinct position.

    Both have ``latitude, longitude`` in degrees, ``known`` a ``label`` too. At equal distance
    the least label counts. Without any known point there are no rows. The known points are
    staged in the new folder ``stage_dir``.
    """
    spark = positions.sparkSession
    place = ["latitude", "longitude"]
    point = [c.alias(a) for a, c in zip(AXES, unit_vector(F.col("latitude"), F.col("longitude")))]
    points = known.groupBy(*place).agg(F.min("label").alias("label")).select("*", *point)
    points.select("*", *(_cube(level).alias(f"cube{level}") for level in range(1, LEVELS + 1))).write.parquet(f"{stage_dir}/points")
    points = spark.read.parquet(f"{stage_dir}/points")
    cubes = [f"cube{level}" for level in range(1, LEVELS + 1)]
    ends = [F.min(a).alias(f"{a}_min") for a in AXES] + [F.max(a).alias(f"{a}_max") for a in AXES]
    points.groupBy(*cubes).agg(*ends).write.parquet(f"{stage_dir}/cubes")
    smallest = spark.read.parquet(f"{stage_dir}/cubes")

    target = [*place, *AXES]
    search = positions.select(*place).distinct().select(*place, *point, F.lit(float("inf")).alias("best"), F.lit(0).cast("long").alias("cube"))
    for level, own in enumerate(cubes, 1):
        above = F.col(cubes[level - 2]) if level > 1 else F.lit(0).cast("long")
        bounds = [getattr(F, end)(f"{a}_{end}").alias(f"{a}_{end}") for end in ("min", "max") for a in AXES]
        boxes = smallest.groupBy(above.alias("cube"), F.col(own).alias("own")).agg(*bounds)
        inside = boxes.groupBy("cube").agg(F.collect_list(F.struct("own", *(f"{a}_{end}" for end in ("min", "max") for a in AXES))).alias("boxes"))
        # The first level is a single row of at most 512 cubes.
        joined = search.join(F.broadcast(inside) if level == 1 else inside, "cube")
        reached = joined.withColumn("boxes", F.transform("boxes", lambda b: F.struct(b["own"].alias("own"), *(c.alias(n) for n, c in zip(("low", "high"), _reach(b))))))
        nearer = reached.withColumn("best", F.least("best", F.array_min("boxes.high")))
        open_boxes = lambda boxes: F.filter(boxes, lambda b: b["low"] <= F.col("best") + SLACK)
        found = nearer.groupBy(*target).agg(F.flatten(F.collect_list(open_boxes("boxes"))).alias("boxes"), F.min("best").alias("best"))
        search = found.select(*target, "best", F.explode(open_boxes("boxes")["own"]).alias("cube"))
    candidates = points.select(F.col(cubes[-1]).alias("cube"), "label", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    near = search.join(candidates, "cube").groupBy(*place).agg(F.min(F.struct(distance.alias("distance_km"), "label")).alias("near"))
    return near.select(*place, "near.label", "near.distance_km")
