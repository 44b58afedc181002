"""Warehouse refresh: clean the register, quarantine bad ids, replace the table.

The refresh first computes every row's verdict (loadable, or quarantined with a
reason) and writes that staged table once, so the warehouse load, the quarantine
list, the report and the reconciliation all read one durable result instead of
recomputing the cleaning. Checks run before the warehouse is touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.operators import keys, register
from registerkit.operators.quality import CheckFailed
from registerkit.plans.report import analytics_report
from registerkit.schema import MAX_YEAR, MIN_YEAR, RAW_COLUMNS
from registerkit.sinks import warehouse
from registerkit.sinks.json_files import write_json
from registerkit.sources.tables import house_records
from registerkit.workspace import new_run_dir

LOAD_COLUMNS = RAW_COLUMNS + ["decade", "source_filename"]


def verdicts(raw: DataFrame, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> DataFrame:
    """Distinct cleaned register rows with ``raw_house_id`` and ``reason`` (NULL = load)."""
    distinct = register.distinct_rows(raw).withColumn("raw_house_id", F.col("house_id"))
    cleaned = register.clean(distinct, min_year, max_year, keep=("raw_house_id",))
    return keys.flag_keys(cleaned)


def key_quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Rows kept out of the warehouse: lineage, raw and parsed id, and the reason."""
    return keys.quarantine_rows(flagged)


def load_rows(flagged: DataFrame) -> DataFrame:
    """Loadable rows shaped for the warehouse: cleaned columns, decade, lineage."""
    ok = flagged.where(F.col("reason").isNull())
    return warehouse.with_lineage(ok).select(*LOAD_COLUMNS)


@dataclass
class RefreshResult:
    target: str
    quarantine: str
    report: str
    accepted_rows: int
    loaded_rows: int


def refresh_register(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    work_dir: str,
    min_year: int = MIN_YEAR,
    max_year: int = MAX_YEAR,
) -> RefreshResult:
    """Replace the warehouse table at ``target`` from raw register rows.

    Steps: stage verdicts once; write the quarantine table and the analytics
    report; check the loadable rows have unique ids; replace the table ordered
    by ``house_id``; reconcile the loaded count with the accepted count.
    """
    staged_path = f"{work_dir}/staged"
    verdicts(raw, min_year, max_year).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    quarantine_path = f"{work_dir}/quarantine"
    key_quarantine_rows(staged).write.mode("overwrite").parquet(quarantine_path)

    report_path = f"{work_dir}/analytics.json"
    write_json(analytics_report(staged.drop("reason", "raw_house_id")), report_path)

    # Replacing validates the rows first (ids present and unique) and counts what it writes.
    written = warehouse.replace_table(load_rows(staged), target, key="house_id")
    loaded = warehouse.read_table(spark, target).count()
    if loaded != written:
        raise CheckFailed(f"warehouse holds {loaded} rows; {written} were loaded")
    return RefreshResult(target, quarantine_path, report_path, written, int(loaded))


def register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse table from the register and return the table as loaded."""
    run = new_run_dir(spark, "register_refresh")
    result = refresh_register(spark, house_records(spark, data_dir), f"{run}/houses", run)
    return warehouse.read_table(spark, result.target).select(*LOAD_COLUMNS, "loaded_at")


def key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows kept out of the warehouse because of a missing or conflicting id."""
    return key_quarantine_rows(verdicts(house_records(spark, data_dir)))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse, then compare its rows with the rows accepted for loading."""
    run = new_run_dir(spark, "load_reconciliation")
    result = refresh_register(spark, house_records(spark, data_dir), f"{run}/houses", run)
    return warehouse.reconcile(spark, result.target, result.accepted_rows)


def warehouse_top25(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 largest buildings above 60 m², queried from the refreshed warehouse table."""
    from registerkit.operators.summaries import top_rows_above

    run = new_run_dir(spark, "warehouse_top25")
    result = refresh_register(spark, house_records(spark, data_dir), f"{run}/houses", run)
    return top_rows_above(warehouse.read_table(spark, result.target))


def register_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the warehouse table twice with the same rows; read it back.

    Shows that a full replace leaves one copy of each row however often it runs.
    """
    run = new_run_dir(spark, "register_table_replace")
    staged_path = f"{run}/staged"
    verdicts(house_records(spark, data_dir)).write.mode("overwrite").parquet(staged_path)
    rows = load_rows(spark.read.parquet(staged_path))
    target = f"{run}/houses"
    expected = None
    for _ in range(2):
        written = warehouse.replace_table(rows, target)
        if expected is not None and written != expected:
            raise CheckFailed(f"replace wrote {written} rows, expected {expected}")
        expected = written
    return warehouse.read_table(spark, target).select(
        "house_id", "maintenance_year", "square", "region", "locality_name", "decade", "source_filename"
    )


def warehouse_catalog_refresh(spark: SparkSession, data_dir: str, name: str = "analytics.houses") -> DataFrame:
    """Refresh the warehouse as the catalog table ``name``, twice; read it back by name.

    Database and table are created if missing, in the run's folder. A table that
    exists keeps its definition and place, and all its rows are replaced.
    """
    run = new_run_dir(spark, "warehouse_catalog_refresh")
    verdicts(house_records(spark, data_dir)).write.parquet(f"{run}/staged")
    rows = load_rows(spark.read.parquet(f"{run}/staged"))
    warehouse.ensure_table(spark, name, f"{run}/houses", database_location=f"{run}/database")
    for _ in range(2):
        written = warehouse.replace_catalog_table(rows, name)
        loaded = spark.table(name).count()
        if loaded != written:
            raise CheckFailed(f"{name} holds {loaded} rows; {written} were loaded")
    return spark.table(name)


def file_lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows delivered, distinct rows, rows loaded and rows quarantined."""
    raw = house_records(spark, data_dir)
    delivered = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    flagged = verdicts(raw)
    fate = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    return delivered.join(fate, "source_file", "left").select(
        "source_file",
        "rows",
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
    )
