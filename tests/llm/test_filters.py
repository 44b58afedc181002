"""Quality rules, secrets, benchmark leaks and toxicity on made-up documents."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from registerkit.llm.decontamination import find_leaks, without_leaks
from registerkit.llm.quality import keep_natural, with_quality
from registerkit.llm.secret_scan import BASE_RULES, RULES, find_secrets, redact_secrets, trigram_query
from registerkit.llm.toxicity import held_out, score_toxicity, train
from tests.llm.corpus import frame, odd_texts, prose, words

JUNK = ["\n".join(["the same line again and again"] * 30), "buy$$$ now### " * 80, "AND THE OF!! " * 40]


def measures(text: str | None) -> tuple:
    w, text = words(text), text or ""
    count = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
    repeated = {i for k in range(len(w) - 7) if count[tuple(w[k : k + 8])] > 1 for i in range(k, k + 8)}
    lines = [line for line in text.split("\n") if words(line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdict(spark):
    texts = odd_texts() + JUNK + [prose(9, 300)]
    rows = {r.doc_id: r.quality for r in with_quality(frame(spark, texts).drop("quality")).collect()}
    for i, text in enumerate(texts):
        q = rows[i]
        expected = measures(text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == expected
        assert q.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (q.base_failed and q.kept)
    docs = frame(spark, texts)
    kept = keep_natural(docs)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert len(texts) - 1 in ids and not ids & set(range(len(odd_texts()), len(texts) - 1))
    assert keep_natural(frame(spark, [])).count() == 0


def test_short_junk_goes_and_short_prose_stays(spark):
    rng = random.Random(6)
    noise = lambda: "".join(rng.choice(string.ascii_uppercase + "#*$%&|<>") for _ in range(5))
    natural = "We met at the station in the morning, and the train was late as usual. Nobody knew why it had to wait there."
    texts = [" ".join(noise() for _ in range(n)) for n in (20, 30, 60)] + [natural, prose(14, 25), prose(15, 60)]
    assert {r.doc_id for r in keep_natural(frame(spark, texts)).collect()} == {3, 4, 5}


# Invented credentials in the formats that the rules look for.
SECRETS = [
    'x PassWord = "hunter2hunter2" y', "token: abc", "API_KEY=aaaaaa api-key=bbbbbb apikey='c/+=._-d'", "paſſword = notascii",
    "AKIA" + "B7" * 8 + " AKIAshort", "0123456789abcdef01234567 0123456789abcdef0123456", "token = secret = abcdefgh",
    "é 😀 secret:'0123456789abcdef0123456789abcdef'", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18,
]


def test_secrets_equal_a_plain_search(spark):
    texts = odd_texts() + SECRETS
    rows = {r.doc_id: r.spans for r in find_secrets(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = [
            (m.start(), k, rule.kind, m.end())
            for k, rule in enumerate(RULES)
            for m in re.finditer(rule.pattern, text or "")
            if len(m[rule.group]) >= rule.least
        ]
        assert [(s.kind, s.start, s.end) for s in rows[i]] == [(kind, a, b) for a, _, kind, b in sorted(expected)]
    assert [s.kind for s in rows[len(odd_texts())]] == ["assign"] and not rows[len(odd_texts()) + 3]
    assert find_secrets(frame(spark, [])).count() == 0


def test_every_match_satisfies_the_trigram_query():
    assert trigram_query(BASE_RULES[2].pattern) == []
    assert trigram_query(BASE_RULES[1].pattern) == [{frozenset({b"aki", b"kia"})}]
    for rule in RULES:
        for text in SECRETS:
            for m in re.finditer(rule.pattern, text):
                low = m[0].lower().encode()
                assert all(any(all(g in low for g in grams) for grams in clause) for clause in trigram_query(rule.pattern))


def test_redaction_keeps_rows_and_columns(spark):
    docs = frame(spark, odd_texts() + SECRETS)
    redacted = redact_secrets(docs)
    assert redacted.schema == docs.schema and redacted.count() == docs.count()
    assert all(not r.spans for r in find_secrets(redacted).collect())
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert texts[len(odd_texts())] == 'x [assign]" y'
    assert [texts[i] for i in range(len(odd_texts()))] == odd_texts()


def test_no_part_of_a_private_key_is_left(spark):
    # Keys made up for the test: random base64 between the lines that mark a key.
    rng = random.Random(5)
    body = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=k)) for k in (64, 64, 64, 22)]
    body[-1] += "=="
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF0123456789ABCDEF", ""]
    keys = [[first, *head, *body, *end] for head in ([], sealed) for end in ([last], [])]
    texts = [f"before {gap.join(key)}{gap}and after it" for key in keys for gap in ("\n", "\r\n", " ", "\\n", "\n    ")]
    cut = "\n".join([first, *body[:2], body[2][:9]])
    spoken = f"It begins with {first} and what follows are many lines of text. It ends with {last} as a rule."
    two = "\n".join([first, *body, "some words", first, *body, last, "the end"])
    docs = frame(spark, texts + [f"{first}\n{body[0][:17]}", cut, spoken, two])
    found = [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()]
    for text, redacted in zip(texts, found):
        assert redacted.startswith("before [private_key]") and redacted.endswith("and after it")
        assert not re.search("[A-Za-z0-9+/=]{12}", redacted.replace("private_key", "")), text
    assert found[-4:-2] == ["[private_key]"] * 2
    assert "and what follows are many lines of text. It ends with" in found[-2]
    assert found[-1] == "[private_key]\nsome words\n[private_key]\nthe end"
    spans = {r.doc_id: r.spans for r in find_secrets(docs).collect()}
    assert texts[0][spans[0][0].start : spans[0][0].end] == "\n".join(keys[0])


def test_leaks_are_found_whole_and_nearly_whole(spark):
    items = [prose(50, 40), prose(51, 15), "three short words", None, "", prose(50, 40)]
    near = prose(50, 40).split()
    near[-1] = "other"
    texts = odd_texts() + [
        f"{prose(60, 200)} {items[0].upper()}! {prose(61, 50)}", f"x {items[1]}, y", " ".join(near), f"a {items[2]} b", prose(62, 500),
        f"{' '.join(prose(50, 40).split()[:20])} {prose(63, 30)}",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    n = len(odd_texts())
    found = find_leaks(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id - n, r.item_id) for r in found} == {(0, 0), (0, 5), (1, 1), (2, 0), (2, 5), (3, 2)}
    assert {r.item_id for r in found if r.short_item} == {2}
    docs = frame(spark, texts)
    clean = without_leaks(docs, benchmark)
    assert clean.schema == docs.schema
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {n, n + 1, n + 2}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(frame(spark, []), benchmark).count() == 0


def test_an_item_without_its_last_words_is_found_alone_in_a_text(spark):
    items = [prose(70, 59), prose(71, 30)]
    part = lambda item, a, b: " ".join(items[item].split()[a:b])
    texts = [part(0, 0, 57), part(0, 3, 59), part(1, 0, 28), part(0, 0, 40), prose(72, 57), part(1, 0, 4), ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.start, r.n_words, round(r.similarity, 1)) for r in find_leaks(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 0, 0, 57, 96.4), (1, 0, 0, 56, 94.5), (2, 1, 0, 28, 92.3)}
    assert {r.doc_id for r in without_leaks(frame(spark, texts), benchmark).collect()} == {3, 4, 5, 6}


def test_items_count_as_found_by_the_same_share_at_any_length(spark):
    long = prose(80, 4500)
    part = lambda a, b: " ".join(long.split()[a:b])
    items = ["z" * 10_000 + " the", "yes", long]
    texts = ["the", f"{prose(82, 300)} the end, yes", part(1400, 3200), part(0, 3500), part(0, 3700), long, f"{prose(83, 50)} {long} {long}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in find_leaks(frame(spark, texts), benchmark).collect()}
    assert found == {(1, 1, 302), (4, 2, 0), (5, 2, 0), (6, 2, 50)}
    assert {r.doc_id for r in without_leaks(frame(spark, texts), benchmark).collect()} == {0, 1, 2, 3}


def test_leaks_equal_a_comparison_of_every_window(spark):
    rng = random.Random(12)
    # Few different words, so that shingles repeat within windows and items.
    made = lambda n: [rng.choice("abc") for _ in range(n)]
    items = [made(n) for n in (5, 9, 12, 12, 30, 60)]
    texts = [made(rng.randint(0, 90)) for _ in range(25)]
    for _ in range(40):
        altered = [rng.choice("abc") if rng.random() < 0.02 else w for w in rng.choice(items)]
        texts.append(made(rng.randint(0, 20)) + altered + made(rng.randint(0, 20)))
    bag = lambda ws: Counter(tuple(ws[i : i + 5]) for i in range(len(ws) - 4))
    expected = {}
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        n = min(len(item), len(text))
        for start in range(len(text) - n + 1) if n >= 5 else ():
            a, b = bag(text[start : start + n]), bag(item)
            score = 100 * (a & b).total() / (a | b).total()
            if score >= 80 and score > expected.get((d, i), (0, 0))[0]:
                expected[d, i] = score, start
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    found = find_leaks(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert len(expected) > 40
    assert {(r.doc_id, r.item_id): (r.similarity, r.start) for r in found} == expected


@pytest.fixture(scope="module")
def toxic_docs(spark):
    # Mild invented insults mark the toxic examples.
    marks = ["blockhead", "nitwit", "dunderhead"]
    texts = [prose(i, 80) + (f" you {marks[i % 3]} and {marks[i % 2]}" if i % 5 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    return frame(spark, texts + [None, ""]), labels


def test_toxicity_on_held_out_documents(spark, toxic_docs):
    docs, labels = toxic_docs
    scores = score_toxicity(docs, train(docs, labels)).withColumn("held_out", held_out(F.col("doc_id")))
    rows = scores.collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 600]
    right = sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in unseen)
    assert len(unseen) > 80 and right >= 0.95 * len(unseen)


def test_toxicity_without_examples(spark, toxic_docs):
    docs, labels = toxic_docs
    classifier = train(docs, labels.limit(0))
    assert all(r.score < 0.5 for r in score_toxicity(docs, classifier).collect())
