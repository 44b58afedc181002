"""Column lists and fixed parameters of the building register."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The twelve columns of a register export, in file order.
RAW_COLUMNS = [
    "house_id",
    "latitude",
    "longitude",
    "maintenance_year",
    "square",
    "population",
    "region",
    "locality_name",
    "address",
    "full_address",
    "communal_service_id",
    "description",
]

RAW_SCHEMA = StructType([StructField(name, StringType(), True) for name in RAW_COLUMNS])

TEXT_COLUMNS = ["region", "locality_name", "address", "full_address", "description"]
NUMERIC_COLUMNS = [
    "house_id",
    "latitude",
    "longitude",
    "maintenance_year",
    "square",
    "population",
    "communal_service_id",
]

# Lineage columns every register row carries: the export file and its physical line.
LINEAGE_COLUMNS = ["source_file", "line_no"]

# Oldest plausible year of construction, and the register's reporting year.
MIN_YEAR = 1800
MAX_YEAR = 2025

# Warehouse column order: the cleaned columns, the decade, the lineage and load time.
WAREHOUSE_COLUMNS = RAW_COLUMNS + ["decade", "source_filename", "loaded_at"]

# Updatable building attributes carried by the change feed, in report order.
UPDATE_FIELDS = [
    "maintenance_year",
    "square",
    "population",
    "communal_service_id",
    "description",
]
