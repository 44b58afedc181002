"""Secrets in documents, found through a trigram index.

Each rule's regular expression yields a Boolean query of trigrams that every match
must contain. Blocks of documents are indexed by those trigrams (lower-cased), the
queries are answered by intersecting and uniting postings, and only the documents
left are searched with the expression. Rules without mandatory trigrams search all.

NULL and empty texts hold no secrets. Positions count code points; ``end`` is
exclusive. Repeated rows are scanned alike, extra columns are kept where stated,
and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm.shipping import ship_library
from registerkit.llm.text_arrays import blocks, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNMENT = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
# A private key reaches from its first line to its last. What stands between two such lines that
# a text only speaks of is left alone: five plain words in a row are no key. Without a last line
# the key ends with its long runs of base64 and a short one that doesn't look like a word.
_GAP = r"(?:\\[rn]|\W)+"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:(?!-----|(?:\s[a-z]+){5}\b)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----|"
    rf"(?:{_GAP}(?:Proc-Type|DEK-Info):\s*[^\s\\]+)*(?:{_GAP}[A-Za-z0-9+/=]{{24,}})*"
    rf"(?:{_GAP}(?=[A-Za-z]*(?:[0-9+/=]|[a-z][A-Z]|[A-Z]{{2}}))"
    r"(?:(?:[A-Za-z0-9+/=]{4})+(?![\w+/=])|[A-Za-z0-9+/=]+(?=\s*\Z)))?)?"
)
# Formats of widely used credentials besides the base rules.
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36}"),
)

# A query is a conjunction of clauses; a clause a set of alternatives, each a set of trigrams.
Query = list[set[frozenset[bytes]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams that any match of ``pattern`` must contain, lower-cased.

    The expression is read as literal characters, groups of alternatives and
    optional characters or groups; whatever else stands in it ends the current literal.
    """
    query: Query = []
    strings = {""}

    def flush() -> None:
        nonlocal strings
        grams = {frozenset(s[i : i + 3].encode() for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in grams:
            query.append(grams)
        strings = {""}

    token = re.compile(r"\(\?\w*:|\(|\)|\||\\x[0-9a-fA-F]{2}|\\.|\[(?:\\.|[^\]])*\]|[*+?]|\{[\d,]*\}|[^\\]", re.S)
    words = re.compile(r"\(([\w|?]+)\)")

    def end_of_part(i: int) -> int:
        """Where the character or the whole group that begins at ``i`` ends."""
        depth = 0
        while True:
            found = token.match(pattern, i)
            i = found.end()
            depth += found[0].startswith("(") - (found[0] == ")")
            if depth <= 0 or i == len(pattern):
                return i

    i = 0
    while i < len(pattern):
        end = end_of_part(i)
        if pattern[i] == "(" and pattern[end : end + 1] in ("?", "*"):
            flush()
            i = end + 1
            continue
        group = words.match(pattern, i)
        if group:
            options = {o for w in group[1].split("|") for o in _optional(w)}
            i = group.end()
        else:
            found = token.match(pattern, i)
            i = found.end()
            if found[0].startswith("(?") or found[0] == ")":
                continue
            literal = found[0][-1] if re.fullmatch(r"\w|[-_ ]|\\[-.]", found[0]) else None
            options = {literal} if literal else None
        repeat = re.compile(r"[*+?]|\{[\d,]*\}").match(pattern, i)
        if repeat:
            i = repeat.end()
        if options is None or repeat:
            flush()
        else:
            strings = {s + o.lower() for s in strings for o in options}
    flush()
    return query


def _optional(word: str) -> set[str]:
    """The spellings of a word in which ``?`` follows characters that may be missing."""
    spellings = {""}
    for part in re.findall(r"\w\??", word):
        spellings = {s + c for s in spellings for c in ({part} if len(part) == 1 else {part[0], ""})}
    return spellings


class TrigramIndex:
    """Postings of a block of texts for a fixed set of trigrams."""

    def __init__(self, texts: pa.Array, table: np.ndarray) -> None:
        data, bounds = text_bytes(texts)
        low = data.astype(np.uint32)
        low[(data >= 65) & (data <= 90)] += 32
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        at = np.flatnonzero(table[codes])
        text = np.searchsorted(bounds, at, side="right") - 1
        inside = at + 3 <= bounds[text + 1]
        pairs = np.unique(codes[at[inside]].astype(np.int64) << 32 | text[inside])
        found, start = np.unique(pairs >> 32, return_index=True)
        self.postings = dict(zip(found.tolist(), np.split(pairs & 0xFFFFFFFF, start[1:])))
        self.size = len(texts)

    def candidates(self, query: Query) -> np.ndarray:
        """The texts that satisfy every clause of ``query``; all of them if it has none."""
        none = np.empty(0, np.int64)
        left = np.arange(self.size)
        for clause in query:
            either = none
            for grams in clause:
                both = left
                for gram in grams:
                    both = np.intersect1d(both, self.postings.get(int.from_bytes(gram, "big"), none), assume_unique=True)
                either = np.union1d(either, both)
            left = either
        return left


def _scanner(rules: tuple[Rule, ...]):
    """A function from blocks to each text's spans ``(start, rule number, end)`` in order."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    compiled = [re.compile(rule.pattern) for rule in rules]
    table = np.zeros(1 << 24, bool)
    for gram in {g for q in queries for clause in q for grams in clause for g in grams}:
        table[int.from_bytes(gram, "big")] = True

    def scan(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        index = TrigramIndex(texts, table)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        content = texts.to_pylist()
        for number, (rule, query, expression) in enumerate(zip(rules, queries, compiled)):
            for i in index.candidates(query).tolist():
                for m in expression.finditer(content[i] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), number, m.end()))
        for spans in found:
            spans.sort()
        return found

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every document; a span has ``kind, start, end``.

    Matches of one kind don't overlap; spans are ordered by start, then as the
    rules are listed.
    """
    ship_library(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for block in blocks(batches, "text"):
            spans = [
                [{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in found] for found in scan(block.column("text"))
            ]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    )


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; all rows and columns stay.

    Overlapping spans are replaced together, by the kind of the first.
    """
    ship_library(docs.sparkSession)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(rules)
        for block in blocks(batches, "text"):
            column = block.schema.get_field_index("text")
            texts = block.column(column).to_pylist()
            for i, spans in enumerate(scan(block.column(column))):
                if spans:
                    texts[i] = _without(texts[i], spans, rules)
            yield block.set_column(column, block.schema.field(column), pa.array(texts, block.schema.field(column).type))

    return docs.mapInArrow(redact, docs.schema)


def _without(text: str, spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    out, end = [], 0
    for a, number, b in spans:
        if a >= end:
            out += [text[end:a], f"[{rules[number].kind}]"]
        end = max(end, b)
    return "".join(out) + text[end:]
