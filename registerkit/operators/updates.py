"""Change-feed operators: de-duplication, latest state, versions and merging.

The feed is delivered at least once, so copies of an event (same ``update_id``)
are dropped first. The winning event of a building is the one with the latest
``changed_at``, ties to the higher ``update_id``; arrival time plays no part.
Winners are found with one struct ``max`` aggregation, which keeps only local
winners per map task, so a building receiving a large share of events does not
gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerkit.schema import UPDATE_FIELDS

EVENT_COLUMNS = [
    "update_id",
    "house_id",
    "op",
    "changed_at",
    "received_at",
    "maintenance_year",
    "square",
    "population",
    "communal_service_id",
    "description",
    "source_system",
]


def dedup_events(feed: DataFrame) -> DataFrame:
    """One row per ``update_id`` (copies are identical, so any copy will do)."""
    return feed.dropDuplicates(["update_id"])


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def latest_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The winning event per ``house_id``: latest ``changed_at``, then highest ``update_id``."""
    cols = columns or [c for c in EVENT_COLUMNS if c not in ("house_id", "changed_at", "update_id")]
    winner = F.max(
        F.struct(F.col("changed_at"), F.col("update_id"), *[F.col(c) for c in cols])
    ).alias("w")
    return events.groupBy("house_id").agg(winner).select(
        "house_id", "w.update_id", "w.changed_at", *[f"w.{c}" for c in cols]
    )


def history_versions(events: DataFrame) -> DataFrame:
    """One version per event with its validity interval ``[valid_from, valid_to)``.

    Events of a building are ordered by (changed_at, update_id); ``valid_to`` is
    the next event's ``changed_at`` (NULL for the current one).
    """
    w = Window.partitionBy("house_id").orderBy("changed_at", "update_id")
    nxt = F.lead("changed_at").over(w)
    return events.select(
        "update_id",
        "house_id",
        F.col("changed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        (F.col("op") == "delete").alias("is_deleted"),
        F.lead("update_id").over(w).isNull().alias("is_current"),
        *UPDATE_FIELDS,
    )


def merge_latest(register_rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply each building's winning event to the register rows.

    A winning delete removes the building; a winning upsert sets the five
    updatable fields (NULL included) and keeps region, locality and address from
    the register (NULL for a new building). Buildings without events pass through
    with ``last_update_id`` NULL. One full outer join on ``house_id``.
    """
    base = register_rows.select("house_id", *UPDATE_FIELDS, "region", "locality_name", "address")
    w = winners.select(
        "house_id",
        F.col("update_id").alias("_uid"),
        F.col("op").alias("_op"),
        *[F.col(c).alias(f"_{c}") for c in UPDATE_FIELDS],
    )
    joined = base.join(w, on="house_id", how="full_outer")
    has_event = F.col("_uid").isNotNull()
    return joined.where(~has_event | (F.col("_op") != "delete")).select(
        "house_id",
        *[F.when(has_event, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in UPDATE_FIELDS],
        "region",
        "locality_name",
        "address",
        F.col("_uid").alias("last_update_id"),
    )


def merge_into_table(table: DataFrame, winners: DataFrame, feed_name: str = "change_feed") -> DataFrame:
    """Warehouse rows with each building's winning event applied, all columns kept.

    As ``merge_latest``, and: ``decade`` follows the new year, rows an event
    changed get a new ``loaded_at``, buildings the feed inserts carry
    ``source_filename`` = ``feed_name:<source_system>``, and ``last_update_id``
    and ``last_changed_at`` record the applied event. An event that isn't newer
    than the recorded one changes nothing, so merging the same winners again, or an
    older part of the feed, leaves the row as it is. A deleted building leaves no
    record behind: an older upsert merged later brings it back.
    """
    from registerkit.functions.cleaning import bucket_floor

    w = winners.select(
        "house_id",
        F.col("update_id").alias("_uid"),
        F.col("changed_at").alias("_at"),
        F.col("op").alias("_op"),
        F.col("source_system").alias("_sys"),
        *[F.col(c).alias(f"_{c}") for c in UPDATE_FIELDS],
    )
    base = table
    for name, kind in (("last_update_id", "long"), ("last_changed_at", "timestamp")):
        if name not in table.columns:
            base = base.withColumn(name, F.lit(None).cast(kind))
    joined = base.join(w, on="house_id", how="full_outer")
    event = F.struct(F.col("_at").alias("at"), F.col("_uid").alias("id"))
    applied = F.struct(F.col("last_changed_at").alias("at"), F.col("last_update_id").alias("id"))
    has_event = F.col("_uid").isNotNull() & (event > applied)
    kept = [c for c in base.columns if c not in ("house_id", *UPDATE_FIELDS, "decade", "source_filename", "loaded_at", "last_update_id", "last_changed_at")]
    year = F.when(has_event, F.col("_maintenance_year")).otherwise(F.col("maintenance_year"))
    return joined.where(~has_event | (F.col("_op") != "delete")).select(
        "house_id",
        *[F.when(has_event, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in UPDATE_FIELDS],
        *kept,
        bucket_floor(year).alias("decade"),
        F.coalesce(F.col("source_filename"), F.concat(F.lit(f"{feed_name}:"), F.col("_sys"))).alias("source_filename"),
        F.when(has_event, F.current_timestamp()).otherwise(F.col("loaded_at")).alias("loaded_at"),
        F.when(has_event, F.col("_uid")).otherwise(F.col("last_update_id")).alias("last_update_id"),
        F.when(has_event, F.col("_at")).otherwise(F.col("last_changed_at")).alias("last_changed_at"),
    )


def snapshot_diff(before: DataFrame, after: DataFrame, fields: list[str] = UPDATE_FIELDS) -> DataFrame:
    """Buildings added, removed or changed between two snapshots, with changed field names.

    NULL equals NULL and NaN equals NaN (Spark's null-safe equality already treats
    NaN as equal to NaN).
    """
    b = before.select("house_id", *[F.col(f).alias(f"b_{f}") for f in fields], F.lit(True).alias("_b"))
    a = after.select("house_id", *[F.col(f).alias(f"a_{f}") for f in fields], F.lit(True).alias("_a"))
    j = b.join(a, on="house_id", how="full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"b_{f}").eqNullSafe(F.col(f"a_{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        j.select(
            "house_id",
            change.alias("change"),
            F.when(F.col("_b").isNotNull() & F.col("_a").isNotNull(), diffs).otherwise(empty).alias(
                "changed_fields"
            ),
        )
        .where(F.col("change").isNotNull())
    )
