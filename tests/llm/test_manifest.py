"""The dataset manifest against a plain recursive tree over made-up documents."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from registerkit.llm.merkle_manifest import append_log, leaf_digest, position, verify_documents

from .corpus import frame, odd_texts, prose


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the bottom up."""
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    proofs = [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[at : at + 16] for at in range(0, len(nodes), 16)]
        for run in runs:
            for own, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf] += [d for i, (d, _) in enumerate(run) if i != own]
        nodes = [(_h(*(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


def _expected(rows):
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = {}
    for r in rows:
        leaf = _h(*(told(r[name]) for name in ("doc_id", "source", "lang", "n_chars", "text")))
        sources.setdefault(r.source, []).append((r.doc_id, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in sorted(sources[s])]) for s in order}
    root, above = _tree([trees[s][0] for s in order])
    return root, sorted(
        (i, leaf, trees[s][0], _h(*proof, *up))
        for s, up in zip(order, above)
        for (i, leaf), proof in zip(sorted(sources[s]), trees[s][1])
    )


# Small builders, so that a few hundred documents need several layers of them.
@pytest.mark.parametrize("levels", [1, 3])
def test_matches_a_plain_tree(spark, levels):
    texts = odd_texts() + [prose(i, 5) for i in range(600)]
    hot = F.when(F.col("doc_id") > 320, "hot").when(F.col("doc_id") % 40 == 0, F.concat(F.lit("é"), "doc_id")).when(F.col("doc_id") % 3 == 0, "")
    docs = frame(spark, texts + [(3, ""), (3, ""), (5, None)]).withColumn("source", hot.cast("string")).cache()
    altered = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    claim = leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), altered)
    rows = verify_documents(docs, claim, levels).collect()
    root, expected = _expected(docs.collect())
    assert sorted((r.doc_id, r.leaf, r.subroot, r.proof_sha256) for r in rows) == expected
    changed = {i for i, t in enumerate(texts) if i % 2 == 0 and t and t != t.upper()}
    for r in rows:
        assert r.root == root
        assert r.verified == (r.folded_root == root) == (r.doc_id not in changed)


def test_one_document_and_none(spark):
    (row,) = verify_documents(frame(spark, ["alone"])).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == _h()
    assert verify_documents(frame(spark, [])).collect() == []


@pytest.mark.parametrize("leaves,levels", [(1, 0), (1, 3), (16, 1), (17, 2), (300, 3), (4096, 3)])
def test_positions_follow_completion(leaves, levels):
    log = append_log([_h(str(i)) for i in range(leaves)], levels)
    counts = [-(-leaves // 16**level) for level in range(levels + 1)]
    places = [position(level, i, leaves, levels) for level in range(levels + 1) for i in range(counts[level])]
    assert sorted(places) == list(range(len(log)))
    for level in range(1, levels + 1):
        for i in range(counts[level]):
            run = [position(level - 1, k, leaves, levels) for k in range(i * 16, min(i * 16 + 16, counts[level - 1]))]
            own = position(level, i, leaves, levels)
            assert own == run[-1] + 1 and log[own] == _h(*(log[p] for p in run))
