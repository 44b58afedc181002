"""Validity intervals by range partitioning against a per-building window."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from registerkit.operators import updates, versions


def test_versions_match_window(spark, tmp_path):
    rnd = random.Random(5)
    start = datetime(2024, 1, 1)
    rows = []
    for uid in range(1, 3001):
        house = 1 if uid % 2 == 0 else rnd.randrange(2, 60)  # building 1 is hot
        at = start + timedelta(hours=rnd.randrange(0, 2000))  # repeated times give ties
        op = "delete" if uid % 13 == 0 else "upsert"
        rows.append((uid, house, op, at, at, 1900 + uid % 100, float(uid), uid % 50, 7700000000 + uid, None, "portal"))
    # Values that a detour over floating-point columns would change.
    rows.append((3001, 60, "upsert", start, start, None, float("nan"), None, 9007199254740993, None, "portal"))
    rows.append((3002, 60, "upsert", start, start, None, None, None, None, None, "portal"))
    schema = (
        "update_id long, house_id long, op string, changed_at timestamp, received_at timestamp, "
        "maintenance_year int, square double, population int, communal_service_id long, "
        "description string, source_system string"
    )
    ev = spark.createDataFrame(rows, schema)
    want = {str(tuple(r)) for r in updates.history_versions(ev).collect()}
    got_df = versions.history_versions(spark, ev, str(tmp_path / "paired"), partitions=7)
    got = {str(tuple(r)) for r in got_df.collect()}
    assert got == want
    assert got_df.where("is_current").count() == len({r[1] for r in rows})
