"""Distributed algorithms against brute-force answers on rows the tests build."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from registerkit.operators.components import connected_components
from registerkit.operators.quantiles import discrete_lower_median, exact_median
from registerkit.operators.sampling import smallest_keys_per_group


def _groups_with_hot_key(n=4000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([0.0, -5.0, 60.0]) if i % 17 == 0 else round(rnd.lognormvariate(6, 1.5), 2)
        rows.append((g, v, i))
    return rows


def test_exact_median_matches_brute_force(spark):
    rows = _groups_with_hot_key() + [("single", 3.5, 99999), ("pair", 1.0, 100000), ("pair", 4.0, 100001)]
    df = spark.createDataFrame(rows, "g string, v double, i long")
    got = {r["g"]: r["median"] for r in exact_median(df.where("g is not null"), "v", ["g"]).collect()}
    by = defaultdict(list)
    for g, v, _ in rows:
        if g is not None:
            by[g].append(v)
    for g, vals in by.items():
        s = sorted(vals)
        n = len(s)
        want = (s[(n + 1) // 2 - 1] + s[n // 2]) / 2
        assert math.isclose(got[g], want), (g, got[g], want)


def test_discrete_lower_median(spark):
    rows = [("x", y) for y in (1960, 1970, 1981, 2000)] + [("y", 1950)] + [(None, 1990), (None, 1991)]
    df = spark.createDataFrame(rows, "g string, y int")
    got = {r["g"]: (r["median"], r["n"]) for r in discrete_lower_median(df, "y", ["g"]).collect()}
    assert got == {"x": (1970, 4), "y": (1950, 1), None: (1990, 2)}


def test_stratified_sample_sizes_and_membership(spark):
    rows = _groups_with_hot_key(3000)
    df = spark.createDataFrame(rows, "g string, v double, i long").withColumn(
        "source_file", F.lit("f")
    ).withColumn("line_no", F.col("i"))
    keyed = df.withColumn("_key", F.xxhash64(F.lit(1), "source_file", "line_no"))
    picked = smallest_keys_per_group(keyed, "g", "_key", 0.01, bucket_bits=4)
    counts = {r["g"]: r["count"] for r in picked.groupBy("g").count().collect()}
    sizes = defaultdict(int)
    for g, _, _ in rows:
        sizes[g] += 1
    assert counts == {g: -(-n // 100) for g, n in sizes.items()}
    # The same rows as taking the smallest keys by brute force.
    local = keyed.select("g", "i", "_key").collect()
    want = set()
    for g in sizes:
        keys = sorted((r["_key"], r["i"]) for r in local if r["g"] == g)
        want |= {i for _, i in keys[: -(-sizes[g] // 100)]}
    assert {r["i"] for r in picked.collect()} == want
    again = smallest_keys_per_group(keyed, "g", "_key", 0.01, bucket_bits=4)
    assert {r["i"] for r in again.collect()} == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["house_id"]: r["component_id"] for r in connected_components(df).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    nodes = list(range(1500))
    random.Random(4).shuffle(nodes)
    chain = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    labels = connected_components(chain).collect()
    assert len(labels) == 1500 and {r["component_id"] for r in labels} == {0}
