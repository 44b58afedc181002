"""Small made-up corpora with the odd rows every operator must take."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

# The last three columns carry names that operators use for columns of their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, quality string, key long, spans string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark: SparkSession, texts: list, first: int = 0) -> DataFrame:
    """One document for each text, or for each (doc_id, text)."""
    pairs = [t if isinstance(t, tuple) else (first + i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", None, None if t is None else len(t), "q", 1, None) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up text with some common words."""
    rng = random.Random(seed)
    made = lambda: "".join(rng.choice(["on", "ter", "ma", "li", "su", "éa", "ne"]) for _ in range(rng.randint(1, 4)))
    return " ".join(rng.choice(["the", "of", "and", "to", "in", "a"]) if rng.random() < 0.3 else made() for _ in range(words))


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, short, long, repeated and non-ASCII texts."""
    copy = prose(1, 120)
    return [
        None, "", " \n\t ", "one", "a b c d", copy, copy, copy + " end", "x " * 3000, "É è ß 漢字 😀 it's 42!",
        "Mixed CASE words\r\nand lines\r\n", prose(2, 5000), prose(3, 60) + " " + copy, None, "z" * 50_000,
    ]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")
