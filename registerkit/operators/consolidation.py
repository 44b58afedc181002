"""One row per physical building from several registers that describe it differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.functions.geo import coordinate_issue

# Fields that a building takes one by one from the best row that has them.
FIELDS = ["maintenance_year", "square", "population", "region", "locality_name", "address", "communal_service_id"]
CONSOLIDATED_COLUMNS = ["building_id", "house_ids", "source_rows", "latitude", "longitude", *FIELDS]


def consolidate(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge rows whose ids describe one building.

    ``rows`` are cleaned register rows with ``precedence``, the rank of their register;
    ``groups`` (``house_id, match_group``) says which ids belong together, any other id is a
    building of its own. Rows rank by precedence, id, file and line, and each field takes its
    first value that is neither NULL nor NaN. Latitude and longitude come together, from the
    first row with a usable position. Every field is one aggregate with partial results per
    task, so a building with very many rows is no burden.
    """
    rank = [F.col(c) for c in ("precedence", "house_id", "source_file", "line_no")]
    first = lambda value, usable: F.min(F.when(usable, F.struct(*rank, value.alias("value"))))["value"]

    def field(name: str) -> Column:
        usable = F.col(name).isNotNull()
        return first(F.col(name), usable & ~F.isnan(name) if name == "square" else usable).alias(name)

    position = F.struct("latitude", "longitude")
    sound = coordinate_issue(F.col("latitude"), F.col("longitude")).isNull()
    merged = (
        rows.join(groups, "house_id", "left")
        .groupBy(F.coalesce("match_group", "house_id").alias("building_id"))
        .agg(
            F.sort_array(F.collect_set("house_id")).alias("house_ids"),
            F.count(F.lit(1)).alias("source_rows"),
            first(position, sound).alias("position"),
            *map(field, FIELDS),
        )
    )
    return merged.select("building_id", "house_ids", "source_rows", "position.*", *FIELDS)
