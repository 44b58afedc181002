"""Near duplicates, window dedup and shared passages against brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from registerkit.llm import shingle_join
from registerkit.llm.repeat_filter import _sketched, repeat_filter
from registerkit.llm.shingle_join import near_duplicates, one_of_each
from registerkit.llm.signature_tree import similar_groups
from registerkit.llm.suffix_dedup import _compare_neighbours, shared_passages
from registerkit.llm.window_dedup import remove_repeated_windows
from tests.llm.corpus import frame, odd_texts, prose, words


def edited(text: str, changes: int, seed: int) -> str:
    """``text`` with some words replaced."""
    rng, out = random.Random(seed), text.split()
    for k in rng.sample(range(len(out)), changes):
        out[k] = f"new{seed}x{k}"
    return " ".join(out)


def corpus() -> list:
    texts = odd_texts()
    for base in range(3):
        text = prose(100 + base, 200)
        texts += [edited(text, changes, 10 * base + changes) for changes in (0, 1, 2, 3, 4, 6, 9)]
    # A chain in which only neighbours are alike, and a passage that many documents share.
    chain = prose(200, 400).split()
    texts += [" ".join(chain[k : k + 250]) for k in range(0, 150, 20)]
    passage = prose(300, 60)
    # Words of its own stand before and after the passage in every document.
    return texts + [f"{prose(400 + k, 150)} before{k} {passage} after{k} {prose(500 + k, 90)}" for k in range(30)]


def components(texts: list) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in enumerate(texts):
        w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i, j in combinations(sets, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("family", [3000, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, family):
    """Also when families are dealt into parts of two sets."""
    monkeypatch.setattr(shingle_join, "FAMILY", family)
    texts = corpus()
    found = near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts)


def test_a_shared_passage_brings_no_sets_together(spark, monkeypatch):
    """Also when the filter is so full that every part passes as repeated."""
    monkeypatch.setattr(shingle_join, "repeat_filter", lambda *_, **__: [lambda values: np.ones(len(values), bool)])
    compared, links = [], shingle_join._links
    monkeypatch.setattr(shingle_join, "_links", lambda docs, families, *rest: compared.append(families.count()) or links(docs, families, *rest))
    # Made-up texts: two of 40 are alike, and all share a passage of 20 words.
    passage = prose(300, 20)
    texts = [f"{prose(400 + k, 150)} before{k} {passage} after{k} {prose(500 + k, 90)}" for k in range(40)]
    texts.append(edited(texts[7], 2, 1))
    found = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: 7 if i == 40 else i for i in range(41)}
    assert compared[0] < 20


def test_similar_sets_share_a_first_part():
    rng = np.random.default_rng(5)
    for _ in range(400):
        one = np.unique(rng.integers(0, 1 << 63, rng.integers(4, 300), dtype=np.uint64))
        new = rng.integers(0, 1 << 63, len(one) // 10, dtype=np.uint64)
        other = np.unique(np.concatenate([one[len(one) // 10 :], new]))
        common = len(np.intersect1d(one, other))
        assert 100 * common >= 80 * (len(one) + len(other) - common)
        bounds, keys = np.array([0, len(one), len(one) + len(other)]), (set(), set())
        for parts in shingle_join.set_parts(np.concatenate([one, other]), bounds, 80):
            first = shingle_join.first_parts(parts, np.diff(bounds), np.ones(len(parts.hashes), bool), 80)
            for owner, key in zip(parts.owner[first], parts.hashes[first]):
                keys[owner].add(key)
        assert keys[0] & keys[1]


def test_keys_of_one_set_are_dropped(spark):
    rows = [(i, 9, i, i, [7, -5, 100 + i, 200 + i] if i else []) for i in range(50)]
    kept = shingle_join._shared_keys(spark.createDataFrame(rows, shingle_join.SETS).repartition(4)).collect()
    assert {r.doc_id for r in kept} == set(range(50))
    assert all({7, -5} <= set(r["keys"]) for r in kept if r.doc_id)
    # A few single keys may pass, as cells are shared.
    assert sum(len(r["keys"]) for r in kept) <= 2 * 49 + 5


@pytest.mark.parametrize("bits", [16, 22, 25])
def test_repeated_values_pass_the_filter(spark, bits):
    """Also if a value is repeated in one block only, or once in each of several."""
    docs = frame(spark, [f"{i} {i % 40} common common" for i in range(1000, 1200)]).repartition(5)
    number = lambda word: np.uint64(hash_of[word])
    names = [str(i) for i in range(1000, 1200)] + [str(i) for i in range(40)] + ["common"]
    hash_of = dict(zip(names, np.random.default_rng(5).integers(1, 1 << 63, len(names), dtype=np.uint64).tolist()))
    values = lambda block: np.array([number(w) for t in block.column("text").to_pylist() for w in t.split()], np.uint64)
    twice, often = repeat_filter(docs, values, bits, least=(2, 100))
    of = lambda words: np.array([number(w) for w in words], np.uint64)
    assert twice(of(names[200:])).all() and twice(of(names[:200])).sum() < 10
    assert often(of(["common"])).all() and not often(of(names[:-1])).any()


def test_larger_filters_are_merged_from_as_many_rows():
    values = np.random.default_rng(6).integers(0, 1 << 29, 100_000)
    assert len(_sketched(values, 29, 2)) == len(_sketched(values >> 5, 24, 2)) == 128


def test_one_of_each_group_stays(spark):
    texts = corpus()
    docs = frame(spark, texts)
    kept = one_of_each(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in components(texts).items() if i == c}
    assert one_of_each(frame(spark, [])).count() == 0


def test_signature_tree_equals_all_pairs():
    rng = np.random.default_rng(2)
    sets = []
    for _ in range(40):
        base = rng.integers(0, 1 << 63, rng.integers(1, 80), dtype=np.uint64)
        for _ in range(rng.integers(1, 12)):
            keep = rng.random(len(base)) < rng.choice([0.97, 0.9, 0.8])
            keep[0] = True
            sets.append(np.unique(base[keep]))
    root = list(range(len(sets)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i, j in combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[i], sets[j]))
        if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    assert similar_groups(sets, 80).tolist() == [find(i) for i in range(len(sets))]


def test_windows_of_earlier_documents_go(spark):
    texts = corpus() + [(3, prose(1, 120)), (1000, "a b"), (None, prose(1, 120))]
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    first: dict = {}
    for i, text in pairs:
        w = words(text)
        for k in range(len(w) - 12):
            if i is not None:
                first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    expected = []
    for i, text in pairs:
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if i is not None and first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.append((i or -1, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    rows = remove_repeated_windows(frame(spark, texts)).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.text) for r in rows) == sorted(expected)
    assert remove_repeated_windows(frame(spark, [])).count() == 0


def test_shared_passages_are_found_and_clean_documents_left_alone(spark):
    texts = corpus()
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - 49):
            holders[tuple(w[k : k + 50])].add(i)
    expected = {i for docs in holders.values() if len(docs) > 1 for i in docs}
    found = shared_passages(frame(spark, texts)).collect()
    assert {r.doc_id for r in found} == expected
    for r in found:
        w = words(texts[r.doc_id])[r.start : r.start + r.n_words]
        assert len(w) == r.n_words >= 50 and r.other_doc_id != r.doc_id
    passage = [r.n_words for r in found if r.doc_id >= len(texts) - 30]
    assert passage == [60] * 30
    assert shared_passages(frame(spark, [])).count() == 0


def test_a_passage_is_found_after_a_shorter_quote_of_it(spark):
    texts, expected = [], set()
    for k in range(60):
        passage = prose(1000 + k, 50).split()
        begin = k % 14
        quote = passage[begin : begin + 36]
        ends = lambda name: [f"{name}{k}x{i}" for i in range(40)]
        expected |= {(len(texts), 76 * (1 + k % 3) + 40, 50), (len(texts) + 1, 40, 50)}
        texts += [" ".join((quote + ends("a")) * (1 + k % 3) + ends("b") + passage), " ".join(ends("c") + passage + ends("d"))]
    found = {(r.doc_id, r.start, r.n_words) for r in shared_passages(frame(spark, texts)).collect()}
    assert found == expected


def test_only_words_of_shared_passages_are_reported(spark):
    """Parts of a text stand in different documents, so that long extensions meet that no one document has."""
    rng, texts = random.Random(12), []
    for k in range(80):
        text = [f"w{k}x{i}" for i in range(90)]
        texts.append(" ".join(text))
        for copy in range(3):
            begin = rng.randint(0, 45)
            part = text[begin : begin + rng.randint(36, 58)]
            texts.append(" ".join([f"l{k}x{copy}x{i}" for i in range(rng.randint(0, 30))] + part + [f"r{k}x{copy}"] * rng.randint(0, 9)))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for at in range(len(text.split()) - 49):
            holders[tuple(text.split()[at : at + 50])].add(i)
    expected = {
        (i, at + n) for i, text in enumerate(texts) for at in range(len(text.split()) - 49)
        if len(holders[tuple(text.split()[at : at + 50])]) > 1 for n in range(50)
    }
    found = shared_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.start + n) for r in found for n in range(r.n_words)} == expected


def test_runs_are_compared_across_batches_and_tasks():
    """However the sorted suffixes are cut, each meets the nearest ones of other documents."""
    rng = np.random.default_rng(4)
    rows = sorted(
        (int(rng.integers(3)), 0, rng.integers(1, 3, 16).astype(">u4").tobytes(), int(rng.choice([1, 1, 1, 1, 2, 3])), place)
        for place in range(300)
    )
    around = np.ones(16, ">u4").tobytes()
    names = ["first", "second", "doc_id", "place", "after", "before"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    columns = zip(*((a, b, doc, place, after, around) for a, b, after, doc, place in rows))
    table = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)
    common = lambda a, b: next((i for i in range(16) if a[4 * i : 4 * i + 4] != b[4 * i : 4 * i + 4]), 16)
    expected = {
        place: max(common(after, y[2]) for y in rows if y[0] == lead and y[3] != doc) for lead, _, after, doc, place in rows
    }
    for tasks, size in ((1, 300), (1, 7), (9, 5), (60, 2), (300, 1)):
        longest, edges = {}, []
        for cut in np.array_split(np.arange(300), tasks):
            part = table.slice(int(cut[0]), len(cut))
            for found in _compare_neighbours(part.slice(i, size) for i in range(0, len(part), size)):
                edges += [r for r in found.to_pylist() if r["other"] is None]
                for r in found.to_pylist():
                    if r["other"] is not None:
                        longest[r["place"]] = max(r["right_words"], longest.get(r["place"], 0))
        edges.sort(key=lambda r: (r["first"], r["after"], r["doc_id"], r["place"]))
        for found in _compare_neighbours([pa.RecordBatch.from_pylist(edges, table.schema)]):
            for r in found.to_pylist():
                if r["other"] is not None:
                    longest[r["place"]] = max(r["right_words"], longest.get(r["place"], 0))
        assert longest == expected
