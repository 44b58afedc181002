"""Jobs over the register's past: handovers between organisations and stock month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.operators.timeline import month_of, monthly_stock, organisation_changes
from registerkit.plans.feed import loaded_register
from registerkit.sources.tables import house_updates, service_orgs
from registerkit.workspace import new_run_dir


def org_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every handover of a building from one managing organisation to another.

    Events that don't name an organisation change nothing, and the first organisation
    known for a building is no handover. Names are NULL for organisations not listed.
    """
    reports = house_updates(spark, data_dir).where("op = 'upsert' AND communal_service_id IS NOT NULL")
    stage = f"{new_run_dir(spark, 'org_transfers')}/carried"
    changes = organisation_changes(reports, loaded_register(spark, data_dir), stage)
    orgs = service_orgs(spark, data_dir)
    for side in ("from", "to"):
        named = orgs.select(F.col("org_id").alias(f"{side}_org_id"), F.col("org_name").alias(f"{side}_org_name"))
        changes = changes.join(named, f"{side}_org_id", "left")
    return changes.select(
        "update_id", "house_id", "changed_at", "from_org_id", "from_org_name", "to_org_id", "to_org_name"
    )


def region_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings and floor area of every region at the end of each month of the change feed."""
    events = house_updates(spark, data_dir)
    month = month_of(F.col("changed_at"))
    first, last = events.agg(F.min(month), F.max(month)).first()
    if first is None:
        return spark.createDataFrame([], "month date, region string, buildings bigint, total_area double")
    return monthly_stock(loaded_register(spark, data_dir), events, first, last)
