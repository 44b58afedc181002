"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier is trained by non-negative positive-unlabelled learning. The
risk over clean text isn't measured on examples called clean: it is the risk over
unlabelled text less the share that toxic text has in it, given the class prior, and
is kept from falling below zero. Features are the words of a text and their
beginnings in lower case, weighted by the logarithm of their count.

Training reads a bounded number of labelled documents; the scores read every whole
text. NULL and empty texts have no features and get the score of the classifier's
intercept. Repeated rows score alike, other columns are never read, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.llm.shipping import ship_library
from registerkit.llm.text_arrays import LOWER_VALUES, blocks, span_hashes, sums, words_of

# Documents the classifier is trained on at most: confirmed toxic ones, and others whose labels aren't used.
POSITIVES = 2000
UNLABELLED = 6000
# Bytes of a word's beginning that serve as a feature of their own.
STEM_BYTES = 6
# A feature must occur in this many toxic examples to be learned.
MIN_EXAMPLES = 4
# ... and be this many times as common there as in unlabelled text.
MIN_RATIO = 2.5
STEPS = 400
RATE = 0.05
DECAY = 2e-3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's distinct words and word beginnings, their values, and each text's bounds among them."""
    words = words_of(texts)
    text = words.text_of_word()
    stems = np.minimum(words.ends, words.starts + STEM_BYTES)
    stem = _stem_hashes(words.data, words.starts, stems)
    both = np.concatenate([words.hashes(lower=True), stem ^ np.uint64(0x5555555555555555)])
    owner = np.concatenate([text, text])
    order = np.lexsort((both, owner))
    both, owner = both[order], owner[order]
    new = np.ones(len(both), bool)
    new[1:] = (both[1:] != both[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    value = np.log2(1 + np.diff(np.append(start, len(both)))).astype(np.float32)
    return both[start], value, np.searchsorted(owner[start], np.arange(len(texts) + 1))


def _stem_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the word beginnings, lower-cased."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(STEM_BYTES):
        at = np.minimum(starts + k, len(data) - 1)
        value = np.where(starts + k < ends, LOWER_VALUES[data[at]] if len(data) else 0, np.uint64(0))
        out = (out ^ value) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Classifier:
    """Weights of known features, sorted by hash, and an intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def logits(self, found: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log-odds of being toxic for each text."""
        if not len(self.hashes):
            return np.full(len(bounds) - 1, self.intercept)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return sums(np.where(self.hashes[at] == found, self.weights[at] * value, 0.0), bounds) + self.intercept


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def fit(found: np.ndarray, value: np.ndarray, bounds: np.ndarray, positive: np.ndarray, prior: float) -> Classifier:
    """Train on texts given by their features; ``positive`` marks the confirmed toxic ones.

    Only features that are clearly more common in toxic examples than in unlabelled text are learned.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    known, which = np.unique(found, return_inverse=True)
    toxic = positive[owner]
    amount = lambda rows: np.bincount(which[rows], weights=value[rows], minlength=len(known))
    often = np.bincount(which[toxic], minlength=len(known)) >= MIN_EXAMPLES
    share = amount(toxic) / max(1, positive.sum()), amount(~toxic) / max(1, (~positive).sum())
    known = known[often & (share[0] >= MIN_RATIO * share[1])]
    if not len(known):
        return Classifier(known, np.empty(0), float(np.log(prior / (1 - prior))))
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    keep = known[at] == found
    at, owner, value = at[keep], owner[keep], value[keep]
    bounds = np.searchsorted(owner, np.arange(len(bounds)))
    w = np.zeros(len(known) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    toxic, other = positive / max(1, positive.sum()), ~positive / max(1, (~positive).sum())
    for step in range(1, STEPS + 1):
        z = sums(w[at] * value, bounds) + w[-1]
        as_toxic, as_clean = np.logaddexp(0, -z), np.logaddexp(0, z)
        # The risk over clean text, from unlabelled text less its toxic share.
        clean_risk = other @ as_clean - prior * (toxic @ as_clean)
        slope = _sigmoid(z)
        if clean_risk >= 0:
            g = prior * toxic * (slope - 1) + other * slope - prior * toxic * slope
        else:
            g = prior * toxic * slope - other * slope
        gradient = np.append(np.bincount(at, weights=g[owner] * value, minlength=len(known)), g.sum())
        gradient[:-1] += DECAY * w[:-1] * prior
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Classifier(known, w[:-1], float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a fifth of them, by the crc32 of the id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from at most ``POSITIVES + UNLABELLED`` labelled documents that aren't held out.

    The class prior is the share of toxic documents among all labels not held out.
    """
    ship_library(docs.sparkSession)
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select(
        F.col("doc_id").cast("long"), (F.col("toxic") == 1).alias("positive")
    )
    prior = usable.agg(F.avg(F.col("positive").cast("double"))).first()[0] or 0.0
    prior = min(0.9, max(0.001, prior))
    drawn = lambda rows, most, seed: rows.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
    chosen = drawn(usable.where("positive"), POSITIVES, 1).unionByName(
        drawn(usable.withColumn("positive", F.lit(False)), UNLABELLED, 2)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found, value, bounds = features(block.column("text"))
            lists = [
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(x)) for x in (found.view(np.int64), value)
            ]
            yield pa.RecordBatch.from_arrays([block.column("positive"), *lists], names=["positive", "found", "value"])

    # Bounded by the two limits above.
    examples = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "positive")
        .mapInArrow(extract, "positive boolean, found array<long>, value array<float>")
        .toArrow()
        .combine_chunks()
    )
    lists = examples["found"].combine_chunks()
    lengths = np.array(lists.value_lengths().to_numpy(zero_copy_only=False), np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    value = examples["value"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    positive = examples["positive"].to_numpy().astype(bool)
    return fit(flat, value, np.concatenate([[0], np.cumsum(lengths)]), positive, prior)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score`` for every document; 0.5 and more means toxic."""
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            logits = shared.value.logits(*features(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(_sigmoid(logits))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double"
    )
