"""Web address rules and the character models behind them, on made-up addresses."""

from __future__ import annotations

import random

import numpy as np

from registerkit.llm.url_filter import KINDS, Rule, _likelihoods, judge_urls

RULES = [
    Rule("bad.test", "/", "block"),
    Rule("fine.test", "/", "allow"),
    Rule("bad.test", "/docs/", "allow"),
]


def _parts(url: str | None) -> tuple[str, str]:
    """Host and path, character by character."""
    if url is None or "://" not in url:
        return "", ""
    rest = url[url.index("://") + 3 :]
    host = ""
    while rest and rest[0] not in "/?#":
        host, rest = host + rest[0], rest[1:]
    path = ""
    while rest and rest[0] not in "?#":
        path, rest = path + rest[0], rest[1:]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def _rule(host: str, path: str) -> Rule | None:
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def _frame(spark, urls):
    # The extra columns carry names that the operator uses for columns of its own.
    return spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, text string, score int")


def _addresses(rng: random.Random, n: int) -> list[tuple[str, bool]]:
    """Addresses of two kinds of site, with whether they are good ones."""
    good, bad = ["news", "school", "library", "garden"], ["casino", "poker", "jackpot", "slots"]
    made = []
    for _ in range(n):
        fine = rng.random() < 0.5
        words = good if fine else bad
        made.append((f"{rng.choice(words)}-{rng.choice(words)}{rng.randint(0, 99)}", fine))
    return made


def test_hosts_paths_and_rules_match_a_plain_reading(spark):
    urls = [
        None, "", "no scheme", "http://", "http://BAD.test", "http://bad.test/", "https://a.Bad.test/docs/x?y#z", "http://notbad.test/",
        "http://bad.test/docs", "http://fine.test?q=http://bad.test/", "x://É.fine.test/ä\nb#c", "a://b://c/d", "http://bad.test/docs/",
        "http://fine.test/" + "long/" * 20_000,
    ] + ["http://bad.test/"] * 3
    rows = {r.page_id: r for r in judge_urls(_frame(spark, urls), RULES).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path = _parts(url)
        rule = _rule(host, path)
        assert (rows[i].host, rows[i].path) == (host, path)
        assert rows[i].rule == (rule and rule.host + rule.path)
        if rule:
            assert rows[i].verdict == rule.verdict
    assert all(rows[i].verdict == "allow" for i in range(3))


def test_unknown_hosts_are_told_apart(spark):
    rng = random.Random(5)
    known = [f"http://{name}.{'fine' if fine else 'bad'}.test/{name}" for name, fine in _addresses(rng, 1500)]
    unknown = _addresses(rng, 400)
    urls = known + [f"http://{name}.other.test/{name}" for name, _ in unknown]
    rows = sorted(judge_urls(_frame(spark, urls), RULES).where("rule IS NULL").collect())
    right = [(r.verdict == "allow") == fine for r, (_, fine) in zip(rows, unknown)]
    assert len(right) == 400 and np.mean(right) > 0.95


def test_without_examples_everything_is_allowed(spark):
    assert judge_urls(_frame(spark, []), RULES).collect() == []
    assert {r.verdict for r in judge_urls(_frame(spark, ["http://a.test/", None]), []).collect()} == {"allow"}


def test_probabilities_add_up_and_back_off():
    rng = np.random.default_rng(0)
    counts = np.where(rng.random(KINDS**4) < 1e-4, rng.integers(1, 9, KINDS**4), 0)
    chances = np.exp(_likelihoods(counts))
    assert np.allclose(chances.sum(axis=-1), 1) and chances.min() > 0
    full = counts.reshape([KINDS] * 4)
    a, b, c = np.argwhere((full.sum(axis=-1) == 0) & (full.sum(axis=(0, -1))[None] > 0))[0]
    seen = full.sum(axis=0)[b, c]
    other = next(x for x in range(KINDS) if full[x, b, c].sum() == 0 and x != a)
    # Two unseen contexts with the same ending predict alike, and likeliest what followed that ending.
    assert np.allclose(chances[a, b, c], chances[other, b, c])
    assert chances[a, b, c].argmax() in np.flatnonzero(seen)
