"""Register summary jobs against SQL stating their expected results at sf0.01."""

from __future__ import annotations

import pytest

from registerkit.plans import summaries, summaries_sql
from tests.oracle import assert_same_rows

CASES = [
    ("missing_profile", "MISSING_PROFILE_SQL", False),
    ("missing_profile_by_region", "MISSING_PROFILE_BY_REGION_SQL", False),
    ("year_statistics", "YEAR_STATISTICS_SQL", False),
    ("year_statistics_by_region", "YEAR_STATISTICS_BY_REGION_SQL", False),
    ("top_regions", "TOP_REGIONS_SQL", True),
    ("top_localities", "TOP_LOCALITIES_SQL", True),
    ("buildings_per_region", "BUILDINGS_PER_REGION_SQL", False),
    ("area_extremes_by_region", "AREA_EXTREMES_BY_REGION_SQL", False),
    ("decade_histogram", "DECADE_HISTOGRAM_SQL", True),
    ("decade_labels", "DECADE_LABELS_SQL", True),
    ("cumulative_stock_by_decade", "CUMULATIVE_STOCK_BY_DECADE_SQL", True),
    ("decade_by_region", "DECADE_BY_REGION_SQL", False),
    ("largest_over_60", "LARGEST_OVER_60_SQL", True),
    ("ranking_series", "RANKING_SERIES_SQL", False),
    ("area_range_by_region", "AREA_RANGE_BY_REGION_SQL", True),
    ("localities_by_region", "LOCALITIES_BY_REGION_SQL", False),
    ("region_area_ranking", "REGION_AREA_RANKING_SQL", False),
    ("clean_register", "CLEAN_REGISTER_SQL", False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, ordered):
    df = getattr(summaries, job)(spark, sf001)
    assert_same_rows(df, sf001, getattr(summaries_sql, sql), ordered=ordered)
