"""Sketch-based jobs within their stated error of exact answers at sf0.01."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from registerkit.plans import statistics
from registerkit.plans.summaries import cleaned_register


def _clean_rows(spark, sf):
    return cleaned_register(spark, sf).select("region", "locality_name", "square", "maintenance_year").collect()


def _position_range(sorted_vals, v):
    lo = next(i for i, x in enumerate(sorted_vals) if x == v) + 1
    hi = len(sorted_vals) - next(i for i, x in enumerate(reversed(sorted_vals)) if x == v)
    return lo, hi


def _within(sorted_vals, v, target, slack):
    lo, hi = _position_range(sorted_vals, v)
    return lo - slack <= target <= hi + slack


def test_area_quantiles(spark, sf001):
    by = defaultdict(list)
    for r in _clean_rows(spark, sf001):
        if r["region"] is not None and r["square"] is not None and not math.isnan(r["square"]):
            by[r["region"]].append(r["square"])
    got = {r["region"]: r for r in statistics.approx_area_quantiles_by_region(spark, sf001).collect()}
    assert set(got) == set(by)
    for region, vals in by.items():
        s = sorted(vals)
        n = len(s)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within(s, got[region][col], math.ceil(q * n), max(1, n / 1000)), (region, col)


def test_median_year(spark, sf001):
    by = defaultdict(list)
    for r in _clean_rows(spark, sf001):
        if r["region"] is not None and r["maintenance_year"] is not None:
            by[r["region"]].append(r["maintenance_year"])
    got = {r["region"]: r for r in statistics.approx_median_year_by_region(spark, sf001).collect()}
    for region, vals in by.items():
        s = sorted(vals)
        assert got[region]["buildings"] == len(s)
        assert _within(s, got[region]["median_year"], math.ceil(len(s) / 2), len(s) / 1_000_000)


def test_distinct_localities(spark, sf001):
    by = defaultdict(set)
    for r in _clean_rows(spark, sf001):
        if r["region"] is not None and r["locality_name"] is not None:
            by[r["region"]].add(r["locality_name"])
    got = {r["region"]: r["distinct_localities"] for r in statistics.approx_distinct_localities(spark, sf001).collect()}
    for region, names in by.items():
        exact = len(names)
        if exact < 10:
            assert got[region] == exact
        else:
            assert abs(got[region] - exact) <= 0.1 * exact


def test_heavy_hitters(spark, sf001):
    counts = Counter(r["locality_name"] for r in _clean_rows(spark, sf001) if r["locality_name"] is not None)
    n = sum(counts.values())
    got = {r["locality_name"]: r["est_count"] for r in statistics.approx_top_localities(spark, sf001).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n


def test_stratified_sample_sizes(spark, sf001):
    sizes = Counter(r["region"] for r in _clean_rows(spark, sf001))
    got = Counter(r["region"] for r in statistics.stratified_sample_by_region(spark, sf001).collect())
    assert got == Counter({k: -(-v // 100) for k, v in sizes.items()})
