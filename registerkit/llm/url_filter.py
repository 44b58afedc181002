"""Web addresses: a short list of rules, and a character model for all that no rule decides.

A rule names a host and the beginning of a path, and allows or blocks what it fits.
The addresses that rules decide are examples of accepted and rejected ones, read
without the host that the rule names. From all of them two smoothed Markov models of
variable order are counted, one per kind. They predict each character from up to three
before it, or from fewer where the longer context was never seen. An address is judged
by the difference of its logarithmic likelihoods per character. The limit for that is
calibrated on a fifth of the examples, which the models did not see.

Addresses that are NULL or have no ``://`` have no host and no path, fit no rule, and are
allowed, since nothing speaks against them. So is any address while examples of one kind
are lacking. Repeated rows are judged alike, columns other than the id and the address
are not read, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.llm.shipping import ship_library

ALLOW, BLOCK = "allow", "block"

# Characters the models tell apart, by number: 0 stands around each address, 1 to 26 are
# letters, 27 digits, 28 to 30 dot, slash and hyphen, and 31 all others.
KINDS = 32
ORDER = 3
_NUMBERS = np.full(256, 31, np.int64)
_NUMBERS[0] = 0
for _set, _first, _step in ((ascii_lowercase, 1, 1), (ascii_uppercase, 1, 1), ("0123456789", 27, 0), ("./-", 28, 1)):
    _NUMBERS[list(_set.encode())] = _first + _step * np.arange(len(_set))

# Scores are counted in steps of this size, within these ends, to place the limit.
SCORE_STEP = 0.01
SCORE_ENDS = 20.0


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A to Z only) and the path of an address, empty where there is none."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its ``host``, ``rule`` and ``verdict``, or NULL."""
    found = F.lit(None).cast("struct<host:string,rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        named = {"host": rule.host, "rule": rule.host + rule.path, "verdict": rule.verdict}
        found = F.when(fits, F.struct(*(F.lit(value).alias(name) for name, value in named.items()))).otherwise(found)
    return found


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all runs of four characters, by their last one, and where each text's runs start and end.

    Every text begins with ORDER zero bytes and ends with one.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    numbers = _NUMBERS[data]
    grams = numbers.copy()
    for back in range(1, ORDER + 1):
        grams[back:] += numbers[:-back] * KINDS**back
    return grams, offsets[:-1] - offsets[0] + ORDER, offsets[1:] - offsets[0]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        grams, starts, ends = _grams(batch.column("text"))
        accepted = np.repeat(batch.column("accepted").to_numpy(zero_copy_only=False), ends - starts + ORDER)
        inside = np.ones(len(grams), bool)
        for back in range(1, ORDER + 1):
            inside[starts - back] = False
        codes, counts = np.unique(2 * grams[inside] + accepted[inside], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "n"])


def _likelihoods(counts: np.ndarray) -> np.ndarray:
    """Logarithm of each character's probability after each context, given counts of all runs of four.

    Each order is smoothed with the one below by the number of different characters seen
    after the context, so a context never seen leaves the shorter one's probabilities.
    """
    chance = np.full(KINDS, 1 / KINDS)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, *[KINDS] * (order + 1)).sum(axis=0)
        different = (seen > 0).sum(axis=-1, keepdims=True)
        total = seen.sum(axis=-1, keepdims=True)
        chance = np.where(total > 0, (seen + different * chance) / np.maximum(total + different, 1), chance)
    return np.log(chance)


@dataclass
class UrlModel:
    """How much likelier each character is in accepted addresses than in rejected ones, and the limit.

    The table has KINDS ** 4 entries, 4 MB, however many addresses were counted.
    """

    ratios: np.ndarray
    limit: float = -np.inf

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The mean of the ratios over each text's characters."""
        if not len(texts):
            return np.zeros(0)
        grams, starts, ends = _grams(texts)
        ratios = np.append(self.ratios[grams], np.float32(0)).astype(np.float64)
        return np.add.reduceat(ratios, np.column_stack([starts, ends]).ravel())[::2] / (ends - starts)


def _scored(examples: DataFrame, model: UrlModel) -> DataFrame:
    """``examples`` with ``score``."""
    shipped = examples.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(shipped.value.scores(batch.column("text"))))

    fields = ", ".join(f"{name} {kind}" for name, kind in examples.dtypes)
    return examples.mapInArrow(score, f"{fields}, score double")


def train(examples: DataFrame) -> UrlModel | None:
    """Models of ``text`` where ``accepted`` and where not, with the limit that tells them apart.

    None if there are no examples of one kind. All examples count: four fifths in the
    models, the rest in the limit.
    """
    spark = examples.sparkSession
    ship_library(spark)
    examples = examples.select("text", "accepted", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held_out"))
    counted = (
        examples.where("NOT held_out").select("text", "accepted")
        .mapInArrow(_count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    )
    # At most two rows for each run of four characters.
    table = counted.toArrow()
    counts = np.zeros(2 * KINDS ** (ORDER + 1), np.int64)
    counts[table["code"].to_numpy()] = table["n"].to_numpy()
    rejected, accepted = counts[::2], counts[1::2]
    if not rejected.any() or not accepted.any():
        return None
    model = UrlModel((_likelihoods(accepted) - _likelihoods(rejected)).ravel().astype(np.float32))
    step = F.floor(F.greatest(F.lit(-SCORE_ENDS), F.least(F.lit(SCORE_ENDS), F.col("score"))) / SCORE_STEP)
    scored = _scored(examples.where("held_out").select("text", "accepted"), model)
    model.limit = _limit(scored.groupBy(step.alias("step"), "accepted").count().collect())
    return model


def _limit(steps: list[tuple[int, bool, int]]) -> float:
    """The score with the least share of accepted examples below it and of rejected ones above.

    The middle one, if several do equally well; 0 if examples of one kind are lacking.
    """
    first = int(-SCORE_ENDS / SCORE_STEP)
    found = np.zeros((2, 2 - 2 * first))
    for at, accepted, n in steps:
        found[int(accepted), at - first] += n
    if not found.any(axis=1).all():
        return 0.0
    shares = found / found.sum(axis=1, keepdims=True)
    below = np.cumsum(shares, axis=1) - shares
    wrong = below[1] + 1 - below[0]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    return float((best[0] + best[-1]) / 2 + first) * SCORE_STEP


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id, url``).

    ``rule`` is the one that decides, or NULL where the score does.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    found = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules)
    )
    text = lambda host: F.concat(F.lit("\0" * ORDER), host, "path", F.lit("\0")).alias("text")
    beyond = F.substring("host", F.lit(1), F.length("host") - F.length("found.host"))
    model = train(found.where("found IS NOT NULL").select(text(beyond), (F.col("found.verdict") == ALLOW).alias("accepted")))
    rows = found.select("page_id", "host", "path", "found.rule", "found.verdict", text(F.col("host")))
    if model is None:
        scored, judged = rows.withColumn("score", F.lit(None).cast("double")), F.lit(ALLOW)
    else:
        scored = _scored(rows, model)
        low = (F.col("host") != "") & (F.col("score") < F.lit(float(model.limit)))
        judged = F.when(low, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")
