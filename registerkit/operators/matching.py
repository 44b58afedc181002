"""Finding register rows that describe one building under different ids.

Two rows match if they have the same house and block numbers in the same roles, street
names at most two typing errors apart, and positions at most 50 metres apart. Case,
punctuation and street-type words play no part.

Rows that agree in address and position (to about ten metres) are first taken together,
linked to their smallest id. Only what is left is compared, and only within neighbouring
cells of space and between equal numbers, so copies cost nothing and a comparison stays as
small as the number of different spellings and spots of one house number within 200 metres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from registerkit.functions.text import terms
from registerkit.operators.components import connected_components
from registerkit.workspace import new_run_dir

# Street-type and building words dropped before comparing street names.
ADDRESS_STOP_WORDS = [
    "ул", "улица", "пр", "кт", "проспект", "наб", "набережная", "ш", "шоссе",
    "пер", "переулок", "мкр", "микрорайон", "б", "р", "бульвар", "пл", "площадь",
    "д", "дом", "к", "корп", "корпус", "стр", "строение", "г", "город",
]
# Words that say which part of a building a number names, by the sign that stands for them.
NUMBER_ROLES = {"к": "корпус|корп|к", "с": "строение|стр|с"}

MAX_TYPING_ERRORS = 2
# Streets with shorter names must agree in every letter.
SHORTEST_NAME = 4
MAX_METRES = 50.0
CELL_METRES = 200.0


def street_name(address: Column) -> Column:
    """The letters of an address that name the street, in lower case and without spaces; NULL if none."""
    words = F.array_except(F.filter(terms(address), lambda t: ~t.rlike("[0-9]")), F.array(*map(F.lit, ADDRESS_STOP_WORDS)))
    return F.nullif(F.translate(F.array_join(words, ""), "ё", "е"), F.lit(""))


def house_numbers(address: Column) -> Column:
    """House, block and structure numbers in order, with their roles: ``5 к 1``; NULL if none."""
    text = F.concat(F.lit(" "), F.array_join(terms(address), " "))
    for sign, words in NUMBER_ROLES.items():
        text = F.regexp_replace(text, f" (?:{words}) ?(?=[0-9])", f" {sign} ")
    found = F.regexp_extract_all(text, F.lit("(?<= )(?:[кс] )?[^ ]*[0-9][^ ]*"), F.lit(0))
    return F.nullif(F.array_join(found, " "), F.lit(""))


def _cell(part: Column, shift: float = 0.0) -> Column:
    return F.floor((part * EARTH_RADIUS_KM * 1000 + shift) / CELL_METRES)


def match_groups(rows: DataFrame) -> DataFrame:
    """``house_id, match_group``: ids matched to at least one other id (group = smallest id).

    ``rows`` has ``house_id, address, latitude, longitude`` with usable positions. Ids are
    in one group if matches lead from one to the other. Rows without a street name or a
    house number match nothing. What is read from the addresses, and the distinct spots, are
    staged in the cluster's shared folder, so each address is taken apart once.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "matching")
    address = F.col("address")
    spots = rows.select(
        "house_id",
        street_name(address).alias("street"),
        house_numbers(address).alias("numbers"),
        F.round("latitude", 4).alias("lat"),
        F.round("longitude", 4).alias("lon"),
    )
    # Filtering before the write would take every address apart a second time.
    spots.write.parquet(f"{folder}/spots")
    spots = spark.read.parquet(f"{folder}/spots").where("street IS NOT NULL AND numbers IS NOT NULL")
    spot = ["street", "numbers", "lat", "lon"]
    nodes = spots.groupBy(*spot).agg(F.min("house_id").alias("node"), F.max("house_id").alias("_last"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    shared = spots.join(nodes.where("node != _last"), spot).where("house_id != node").select(F.col("house_id").alias("src"), F.col("node").alias("dst"))

    # A node stands in one cell and looks into all that its surroundings touch.
    point = unit_vector(F.col("lat"), F.col("lon"))
    names = [*spot, "node"]
    standing = nodes.select(*names, *(_cell(p).alias(n) for p, n in zip(point, "xyz")))
    looking = nodes.select(*(F.col(n).alias(f"_{n}") for n in names), *point_ranges(point))
    for axis in "xyz":
        looking = looking.withColumn(axis, F.explode(axis))
    near = haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) * 1000 <= MAX_METRES
    short = F.least(F.length("street"), F.length("_street")) < SHORTEST_NAME
    errors = F.levenshtein("street", "_street", MAX_TYPING_ERRORS)
    alike = F.when(short, F.col("street") == F.col("_street")).otherwise(errors >= 0)
    pairs = (
        standing.join(looking.withColumnRenamed("_numbers", "numbers"), ["numbers", "x", "y", "z"])
        .where(F.col("node") > F.col("_node")).where(near & alike)
        .select(F.col("node").alias("src"), F.col("_node").alias("dst"))
    )
    return connected_components(shared.unionByName(pairs)).withColumnRenamed("component_id", "match_group")


def point_ranges(point: tuple[Column, Column, Column]) -> list[Column]:
    """For each axis the cells within reach of a point."""
    return [F.sequence(_cell(p, -MAX_METRES), _cell(p, MAX_METRES)).alias(n) for p, n in zip(point, "xyz")]
