"""Readers for the register's stored tables.

Each table is a Parquet dataset named after the table inside a data folder. Readers
return lazy DataFrames, so projections and filters applied later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTER_TABLES = (
    "house_records",
    "house_updates",
    "register_files",
    "region_codes",
    "service_orgs",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def house_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows as parsed from export CSVs: 12 text columns plus lineage."""
    return read_table(spark, data_dir, "house_records")


def municipal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipal offices' own register, with the columns of ``house_records`` and ids of its own."""
    return read_table(spark, data_dir, "municipal_records")


def house_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buildings change feed, one row per delivered event."""
    return read_table(spark, data_dir, "house_updates")


def register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered export files with their raw bytes."""
    return read_table(spark, data_dir, "register_files")


def region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical region names with their federal district."""
    return read_table(spark, data_dir, "region_codes")


def service_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managing organisations referenced by ``communal_service_id``."""
    return read_table(spark, data_dir, "service_orgs")
