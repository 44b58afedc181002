"""Hard negatives against a comparison of all made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from registerkit.llm import hard_negatives as mining
from registerkit.llm.box_tree import BoxTree, Query, tiles


def _expected(rows, is_anchor, scale=256):
    """Every score by hand."""
    kept = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        candidate = (label, [math.floor(scale * x) for x in vector])
        kept[i] = min(kept.get(i, candidate), candidate)
    out = set()
    for a, (label, vector) in kept.items():
        if not is_anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(v, vector)) for i, (_, v) in kept.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if kept[i][0] == label][:5]:
            fits = [i for i in ranked if kept[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:3], 1)}
    return out


def _frame(spark, rows):
    # The extra columns carry names that the operator uses for columns of its own.
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, label int, score int, vector string")


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 30)
    rng = random.Random(3)
    vector = lambda: [rng.randint(-60, 120) / 64 for _ in range(6)]
    rows = [(i, vector(), rng.randint(0, 3)) for i in range(700)]
    copy = vector()
    rows += [(700 + i, copy, i % 4) for i in range(200)]
    rows += [(900, None, 1), (905, vector(), None), (910, [1.0, None], 1), (915, [float("nan")] * 6, 1), (920, [float("inf")] * 6, 2)]
    rows += [(925, [], 1), (930, [1.5], 2), (935, vector() + [1.0], 3), (940, [0.0] * 6, 0), (None, vector(), 1)]
    rows += [rows[5], rows[10], (15, vector(), 2)]
    found = mining.hard_negatives(_frame(spark, rows), F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, lambda i: i % 5 == 0)


def test_nothing_to_find(spark):
    assert mining.hard_negatives(_frame(spark, []), F.lit(True)).collect() == []
    assert mining.hard_negatives(_frame(spark, [(1, [1.0], 1), (2, [1.0], 1)]), F.lit(True)).collect() == []


def test_boxes_save_work_and_lose_nothing():
    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (40, 4))
    vectors = (centres[rng.integers(0, 40, 20_000)] + rng.integers(-4, 5, (20_000, 4))).astype(float)
    ids = np.arange(20_000)
    leaves = tiles(vectors, ids)
    order = np.concatenate(leaves)
    assert sorted(order) == list(ids) and max(map(len, leaves)) <= 256
    tree = BoxTree(vectors[order], ids[order], ids[order] % 3, np.cumsum([len(leaf) for leaf in leaves]))
    query = Query(7, 1, vectors[7], np.array([-np.inf, 1000.0]), np.array([np.inf, 5000.0]), 4, False)
    seen = []
    take = query.take
    query.take = lambda scores, *rest: (seen.append(len(scores)), take(scores, *rest))
    tree.search(query)
    scores = vectors @ vectors[7]
    for (found, named), low, high in zip(query.best, query.lows, query.highs):
        fits = np.flatnonzero((ids % 3 != 1) & (scores >= low) & (scores <= high))
        best = fits[np.lexsort((fits, -scores[fits]))][:4]
        assert named.tolist() == best.tolist() and found.tolist() == scores[best].tolist()
    assert sum(seen) < 10_000
