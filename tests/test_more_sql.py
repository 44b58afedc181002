"""Quality, place, lookup, statistics and change-feed jobs against SQL of their results."""

from __future__ import annotations

import pytest

from registerkit.plans import feed, more_sql, refresh, statistics
from tests.oracle import assert_same_rows


WAREHOUSE_CASES = [
    (refresh.warehouse_top25, "WAREHOUSE_TOP25_SQL"),
    (refresh.register_table_replace, "REGISTER_TABLE_REPLACE_SQL"),
    (refresh.load_reconciliation, "LOAD_RECONCILIATION_SQL"),
]


@pytest.mark.parametrize("job,sql", WAREHOUSE_CASES, ids=[c[1] for c in WAREHOUSE_CASES])
def test_warehouse_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, getattr(more_sql, sql))
