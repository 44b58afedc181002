"""Register rows: removing delivered copies and applying the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.cleaning import (
    blank_to_null,
    bucket_floor,
    parse_double,
    parse_id,
    parse_truncated,
    parse_year,
)
from registerkit.operators.partitions import row_partitions
from registerkit.schema import LINEAGE_COLUMNS, MAX_YEAR, MIN_YEAR, TEXT_COLUMNS


def distinct_rows(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Count a line delivered twice once.

    A register row is identified by its export file and physical line, and rows
    equal in those are full copies, so de-duplicating on the two lineage columns
    gives the same rows as a distinct over all columns while shuffling only on a
    near-unique, skew-free key.

    Rows are brought together before they are compared. Looking for copies in each
    part of the input first would sort it as a whole in memory and find next to none.
    A large register is dealt over as many tasks as its rows need (``row_partitions``).
    """
    columns = key or LINEAGE_COLUMNS
    parts = row_partitions(raw.count())
    together = raw.repartition(*columns) if parts <= raw.sparkSession.sparkContext.defaultParallelism else raw.repartition(parts, *columns)
    return together.dropDuplicates(columns)


def clean(
    raw: DataFrame,
    min_year: int = MIN_YEAR,
    max_year: int = MAX_YEAR,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Apply the cleaning rules, one typed row out per text row in.

    Text columns are space-trimmed with blanks as NULL; numbers are parsed after
    deleting whitespace and reading commas as decimal dots; the year is kept only
    within ``min_year``..``max_year``; ``decade`` is derived from it. Lineage
    columns, and the columns named in ``keep``, are carried through when present.
    """
    year = parse_year("maintenance_year", min_year, max_year)
    cols = [
        parse_id("house_id").alias("house_id"),
        parse_double("latitude").alias("latitude"),
        parse_double("longitude").alias("longitude"),
        year.alias("maintenance_year"),
        parse_double("square").alias("square"),
        parse_truncated("population", "int").alias("population"),
    ]
    cols += [blank_to_null(c).alias(c) for c in TEXT_COLUMNS[:4]]
    cols += [
        parse_truncated("communal_service_id", "long").alias("communal_service_id"),
        blank_to_null("description").alias("description"),
        bucket_floor(year, 10).alias("decade"),
    ]
    cols += [F.col(c) for c in [*LINEAGE_COLUMNS, *keep] if c in raw.columns]
    return raw.select(*cols)


def clean_distinct(raw: DataFrame, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> DataFrame:
    """Distinct register rows, cleaned: the input of every register summary."""
    return clean(distinct_rows(raw), min_year, max_year)
