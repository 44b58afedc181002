"""Change-feed merge rules on a small register and feed built by the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from registerkit.operators import updates
from registerkit.streaming.feed import apply_batch, current_state, init_merge_target

FEED_SCHEMA = (
    "update_id long, house_id long, op string, changed_at timestamp, received_at timestamp, "
    "maintenance_year int, square double, population int, communal_service_id long, "
    "description string, source_system string"
)
TABLE_SCHEMA = (
    "house_id long, maintenance_year int, square double, population int, communal_service_id long, "
    "description string, region string, locality_name string, address string, decade int, "
    "source_filename string, loaded_at timestamp"
)


def t(day, hour=0):
    return datetime(2024, 1, day, hour)


def _table(spark):
    rows = [
        (1, 1960, 100.0, 10, 7, "a", "R", "L", "A1", 1960, "f.csv", t(1)),
        (2, 1970, 200.0, 20, 7, "b", "R", "L", "A2", 1970, "f.csv", t(1)),
        (3, 1980, 300.0, 30, 7, "c", "R", "L", "A3", 1980, "f.csv", t(1)),
        (4, 1990, float("nan"), 40, 7, None, "R", None, "A4", 1990, "f.csv", t(1)),
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMA)


def _feed(spark):
    rows = [
        # building 1: a later upsert wins over an earlier one that arrives late
        (10, 1, "upsert", t(5), t(5), 1961, 101.0, 11, 8, "x", "portal"),
        (11, 1, "upsert", t(3), t(9), 1900, 1.0, 1, 1, "late", "portal"),
        # building 2: upsert then delete at the same time; the higher id (delete) wins
        (12, 2, "upsert", t(4), t(4), 1999, 9.0, 9, 9, "y", "inspection"),
        (13, 2, "delete", t(4), t(4), None, None, None, None, None, "inspection"),
        # building 5 is new; building 6 is deleted without existing
        (14, 5, "upsert", t(6), t(6), 2001, 50.0, 5, None, None, "bulk_import"),
        (15, 6, "delete", t(6), t(6), None, None, None, None, None, "registry_sync"),
        # building 3: upsert with unknown values sets them to NULL
        (16, 3, "upsert", t(7), t(7), None, None, None, None, None, "portal"),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    return feed.unionByName(feed.where("update_id = 10"))  # a redelivered copy


def test_merge_rules(spark):
    events = updates.dedup_events(_feed(spark))
    winners = updates.latest_events(events, ["op", "source_system", *updates.UPDATE_FIELDS])
    merged = {r["house_id"]: r for r in updates.merge_into_table(_table(spark), winners).collect()}
    assert sorted(merged) == [1, 3, 4, 5]
    assert (merged[1]["maintenance_year"], merged[1]["decade"], merged[1]["last_update_id"]) == (1961, 1960, 10)
    assert merged[3]["maintenance_year"] is None and merged[3]["decade"] is None and merged[3]["region"] == "R"
    assert merged[4]["last_update_id"] is None and merged[4]["loaded_at"] == t(1)
    assert merged[5]["region"] is None and merged[5]["source_filename"] == "change_feed:bulk_import"


def test_merge_twice_changes_nothing(spark, tmp_path):
    events = updates.dedup_events(_feed(spark))
    winners = updates.latest_events(events, ["op", "source_system", *updates.UPDATE_FIELDS])
    updates.merge_into_table(_table(spark), winners).write.parquet(str(tmp_path / "once"))
    once = spark.read.parquet(str(tmp_path / "once"))
    older = updates.latest_events(events.where("update_id = 11"), ["op", "source_system", *updates.UPDATE_FIELDS])
    def norm(df):
        return sorted(str(tuple(r)) for r in df.select(*once.columns).collect())
    assert norm(once) == norm(updates.merge_into_table(once, winners))
    # Part of the feed that is older than what the table holds changes nothing either.
    assert norm(once) == norm(updates.merge_into_table(once, older))


def test_batches_in_any_split_match_one_merge(spark):
    feed = _feed(spark)
    events = updates.dedup_events(feed)
    winners = updates.latest_events(events, ["op", *updates.UPDATE_FIELDS])
    register = _table(spark)
    want = sorted(str(tuple(r)) for r in updates.merge_latest(register, winners).collect())
    state = register.select(
        "house_id", *updates.UPDATE_FIELDS, "region", "locality_name", "address",
        F.lit(None).cast("long").alias("last_update_id"),
        F.lit(None).cast("timestamp").alias("last_changed_at"),
        F.lit(False).alias("is_deleted"),
    )
    # Arrival order: by received_at, so the late event comes after the later change.
    for ids in ([12, 14], [10, 13, 16], [11, 15, 10]):
        state = apply_batch(state, feed.where(F.col("update_id").isin(ids)).dropDuplicates(["update_id"]))
    got = state.where(~F.col("is_deleted")).select(
        "house_id", *updates.UPDATE_FIELDS, "region", "locality_name", "address", "last_update_id"
    )
    assert sorted(str(tuple(r)) for r in got.collect()) == want


def test_merge_target_is_written_densely(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, 1970, 50.0, 3, 7, "brick", "North", "Town", "Main 1")],
        "house_id long, maintenance_year int, square double, population int, communal_service_id long, "
        "description string, region string, locality_name string, address string",
    )
    init_merge_target(rows, str(tmp_path / "target"), buckets=2)
    assert list(tmp_path.glob("target/batch=-1/bucket=*/*.zstd.parquet"))
    assert current_state(spark, str(tmp_path / "target")).count() == 1
