"""Batch jobs over the buildings change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.operators import updates
from registerkit.plans.refresh import load_rows, verdicts
from registerkit.schema import UPDATE_FIELDS
from registerkit.sources.tables import house_records, house_updates

# A change is late when it reaches the feed more than this long after it happened.
LATE_AFTER_MICROS = 3_600_000_000


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with repeated deliveries removed."""
    return updates.dedup_events(house_updates(spark, data_dir))


def loaded_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a warehouse refresh loads from the register (one per building)."""
    return load_rows(verdicts(house_records(spark, data_dir)))


def update_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct change event."""
    return events(spark, data_dir).select(*updates.EVENT_COLUMNS)


def update_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning (latest) event of every building in the feed."""
    return updates.latest_events(
        events(spark, data_dir), ["op", "maintenance_year", "square"]
    ).select("house_id", "update_id", "op", "changed_at", "maintenance_year", "square")


def update_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as a version of its building with validity interval and flags.

    Built by range partitioning rather than a per-building window, so a building
    receiving a large share of the feed is spread over many tasks.
    """
    from registerkit.operators import versions
    from registerkit.workspace import new_run_dir

    stage = f"{new_run_dir(spark, 'update_history_versions')}/paired"
    return versions.history_versions(spark, events(spark, data_dir), stage)


def update_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct buildings per UTC day, source system and operation."""
    ev = events(spark, data_dir).withColumn("day", updates.utc_day(F.col("changed_at")))
    return ev.groupBy("day", "source_system", "op").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("house_id").alias("houses")
    )


def update_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that reached the feed more than an hour after they happened."""
    lag = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (
        events(spark, data_dir)
        .where(lag > F.lit(LATE_AFTER_MICROS))
        .select(
            "update_id",
            "house_id",
            "changed_at",
            "received_at",
            F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
        )
    )


def hot_house_update_rates(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` buildings with most events, with their first and last change times."""
    return (
        events(spark, data_dir)
        .groupBy("house_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
        .orderBy(F.desc("events"), F.asc("house_id"))
        .limit(k)
    )


def update_unknown_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation: events, and distinct buildings, naming buildings the register lacks."""
    known = loaded_register(spark, data_dir).select("house_id")
    unknown = events(spark, data_dir).join(known, on="house_id", how="left_anti")
    return unknown.groupBy("op").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("house_id").alias("houses")
    )


def merged_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded register with the change feed applied (latest change per building wins)."""
    winners = updates.latest_events(events(spark, data_dir), ["op", *UPDATE_FIELDS])
    return updates.merge_latest(loaded_register(spark, data_dir), winners)


def update_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a refreshed warehouse table and return the merged table.

    The merge is written as a new table version next to the loaded one and
    re-running it on the same feed reproduces the same rows.
    """
    from registerkit.sinks import warehouse
    from registerkit.workspace import new_run_dir

    run = new_run_dir(spark, "update_merge_batch")
    table = f"{run}/houses"
    # Replacing a table reads its rows several times; they are prepared once.
    loaded_register(spark, data_dir).write.parquet(f"{run}/loaded")
    warehouse.replace_table(spark.read.parquet(f"{run}/loaded"), table)
    merge_feed(spark, events(spark, data_dir), table, f"{run}/merge")
    return warehouse.read_table(spark, table).select(
        "house_id", *UPDATE_FIELDS, "region", "locality_name", "address", "last_update_id"
    )


def merge_feed(spark: SparkSession, feed_events: DataFrame, table: str, stage_dir: str) -> int:
    """Merge de-duplicated feed events into the warehouse table at ``table`` in place.

    The merged rows are staged first (a table cannot be overwritten while it is
    being read), then replace the table ordered by ``house_id``; the written
    count is reconciled with the staged count. Returns the rows in the table.
    """
    from registerkit.operators.quality import CheckFailed
    from registerkit.sinks import warehouse

    winners = updates.latest_events(feed_events, ["op", "source_system", *UPDATE_FIELDS])
    merged = updates.merge_into_table(warehouse.read_table(spark, table), winners)
    merged.write.mode("overwrite").parquet(stage_dir)
    staged = spark.read.parquet(stage_dir)
    expected = staged.count()
    written = warehouse.replace_table(staged, table, columns=staged.columns)
    if written != expected:
        raise CheckFailed(f"merge wrote {written} rows, expected {expected}")
    return written


def register_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings added, removed or changed by the feed, and which fields changed."""
    before = loaded_register(spark, data_dir)
    return updates.snapshot_diff(before, merged_register(spark, data_dir))
