"""Merging the register with the municipal offices' own one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.operators import register
from registerkit.operators.consolidation import CONSOLIDATED_COLUMNS, consolidate
from registerkit.operators.matching import match_groups
from registerkit.plans.places import located_rows
from registerkit.sinks import warehouse
from registerkit.sources.tables import house_records, municipal_records
from registerkit.workspace import new_run_dir


def consolidate_registers(registers: list[DataFrame], target: str, work_dir: str) -> int:
    """Replace the table at ``target`` with one row per building of the raw ``registers``.

    Earlier registers take precedence over later ones. Returns the number of buildings.
    """
    spark = registers[0].sparkSession
    for precedence, raw in enumerate(registers):
        cleaned = register.clean_distinct(raw).where("house_id IS NOT NULL")
        cleaned.withColumn("precedence", F.lit(precedence)).write.mode("append").parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")
    groups = match_groups(located_rows(rows))
    return warehouse.replace_table(consolidate(rows, groups), target, key="building_id", columns=CONSOLIDATED_COLUMNS)


def consolidated_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register and the municipal register as one table with a row per physical building."""
    run = new_run_dir(spark, "consolidated_register")
    consolidate_registers([house_records(spark, data_dir), municipal_records(spark, data_dir)], f"{run}/buildings", run)
    return warehouse.read_table(spark, f"{run}/buildings")
