"""Quality rules over documents: repetition and distance from natural language.

All measures are Spark SQL expressions over whole texts. Base measures count
words, symbols, repeated lines and repeated passages. The verdict compares each
document's histograms of character classes and of common words with references
for several languages by the Jensen-Shannon divergence, and keeps documents that
are close to at least one language.

NULL and empty texts have no words and fail. Repeated rows are judged alike, extra
columns are ignored and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Shares of a language text's visible characters: lower-case letters, capitals,
# digits, sentence punctuation, anything else. Capitals are more common in German.
CHARACTER_CLASSES = (r"[^\p{Ll}]+", r"[^\p{Lu}]+", r"[^\p{N}]+", r"[^.,;:!?'’\"()\-]+")
CLASS_SHARES = {
    "en": (0.93, 0.03, 0.01, 0.03, 0.002),
    "fr": (0.92, 0.03, 0.01, 0.04, 0.002),
    "de": (0.90, 0.06, 0.01, 0.03, 0.002),
    "es": (0.92, 0.03, 0.01, 0.03, 0.002),
}
# Common words of each language and their usual share of its words, in percent.
COMMON_WORDS = {
    "en": {"the": 6.0, "of": 3.2, "and": 2.8, "to": 2.6, "in": 2.1, "a": 2.1, "is": 1.1, "that": 1.1, "for": 0.9, "was": 0.9},
    "fr": {"de": 5.0, "la": 3.0, "le": 2.5, "et": 2.3, "les": 2.0, "des": 1.8, "en": 1.4, "un": 1.2, "une": 1.1, "que": 1.0},
    "de": {"der": 3.4, "die": 3.3, "und": 2.8, "in": 1.8, "den": 1.2, "von": 1.0, "zu": 1.0, "das": 1.0, "mit": 0.9, "ist": 0.8},
    "es": {"de": 6.0, "la": 3.8, "que": 2.9, "el": 2.8, "en": 2.6, "y": 2.5, "los": 1.7, "se": 1.3, "las": 1.1, "un": 1.0},
}
# Shorter texts say too little about their language for a histogram to be held against them.
# A text without any common word of a language diverges by 0.092.
# Few characters give a rough histogram, so the limit widens as texts get shorter than 300 characters.
MAX_CLASS_DIVERGENCE = 0.04
SHORT_TEXT_SPARE = 40
# With fewer words a natural text may hold none of the common ones.
MIN_HISTOGRAM_WORDS = 50
MAX_WORD_DIVERGENCE = 0.09


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row."""
    return F.transform(F.array(value), body)[0]


def words_in(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def _doubled(size: int) -> Callable[[Column], Column]:
    """Hashes of ``2 * size`` words from the hashes of ``size`` words."""
    return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + size)))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside runs of ``window`` words, a power of two, that occur twice or more in the text.

    Runs are compared by hash. Only texts in which a hash repeats are sorted, to
    find where the repeated runs begin; the words they cover are then counted once.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    size = 1
    while size < window:
        hashes = let(hashes, _doubled(size))
        size *= 2
    hashes = F.slice(hashes, 1, F.size(words) - (window - 1))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        repeated = let(ordered, lambda s: F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        grow = lambda acc, i: F.struct(
            (i + window).alias("end"), (acc["n"] + i + window - F.greatest(acc["end"], i)).alias("n")
        )
        return F.aggregate(F.sort_array(F.transform(repeated, lambda x: x["i"])), start, grow)["n"]

    count = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= window, count).otherwise(0).cast("long")


def divergence(shares: Column, reference: tuple[float, ...]) -> Column:
    """Jensen-Shannon divergence in bits between a histogram and a fixed reference."""
    total = sum(reference)
    expected = F.array(*(F.lit(r / total) for r in reference))
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    each = F.zip_with(shares, expected, lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.aggregate(each, F.lit(0.0), lambda total, x: total + x)


def closest(histogram: Callable[[str], Column], references: dict[str, tuple[float, ...]]) -> Column:
    """The least divergence of ``histogram(language)`` from any language's reference."""
    return F.least(*(divergence(histogram(lang), shares) for lang, shares in references.items()))


def class_divergence(text: Column, characters: Column) -> Column:
    """Divergence of the character classes from the closest language."""
    counts = [F.length(F.regexp_replace(text, others, "")) for others in CHARACTER_CLASSES]
    shares = let(
        F.array(*counts),
        lambda c: F.concat(c, F.array(characters - F.aggregate(c, F.lit(0), lambda a, x: a + x))),
    )
    return let(F.transform(shares, lambda n: n / characters), lambda s: closest(lambda _: s, CLASS_SHARES))


def word_divergence(words: Column, n_words: Column) -> Column:
    """Divergence of the common words from the closest language."""
    known = sorted({w for shares in COMMON_WORDS.values() for w in shares})
    common = F.filter(F.transform(words, lambda w: F.rtrim(F.lower(w), F.lit(".,;:!?"))), lambda w: w.isin(known))
    # Each word stands between two spaces of its own, so taking it out counts it.
    listed = F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" "))
    count = lambda text, w: (F.length(text) - F.length(F.replace(text, F.lit(f" {w} ")))) / (len(w) + 2)
    counts = let(listed, lambda text: F.array(*(count(text, w) for w in known)))

    def histogram(found: Column, lang: str) -> Column:
        own = [found[known.index(w)] / n_words for w in COMMON_WORDS[lang]]
        return let(
            F.array(*own), lambda p: F.concat(p, F.array(1 - F.aggregate(p, F.lit(0.0), lambda total, x: total + x)))
        )

    references = {lang: (*shares.values(), 100 - sum(shares.values())) for lang, shares in COMMON_WORDS.items()}
    return let(counts, lambda found: closest(lambda lang: histogram(found, lang), references))


def quality_of(text: Column) -> Column:
    """A struct of all measures of a text and the verdict ``kept``.

    One expression whose parts are each computed once a row, also where the
    optimizer moves it into a filter.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.when(F.size(words) > 0, word_divergence(words, F.size(words))).alias("word_divergence"),
        )

    def judged(q: Column) -> Column:
        failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])
        by_class = F.when(q["word_chars"] > 0, class_divergence(text, q["word_chars"]))
        return q.withField("base_failed", failed).withField("class_divergence", by_class)

    def verdict(q: Column) -> Column:
        spare = F.greatest(F.lit(0.0), SHORT_TEXT_SPARE / q["word_chars"] - SHORT_TEXT_SPARE / 300)
        natural = (F.coalesce(q["class_divergence"] <= MAX_CLASS_DIVERGENCE + spare, F.lit(False))) & (
            (q["n_words"] < MIN_HISTOGRAM_WORDS) | (q["word_divergence"] <= MAX_WORD_DIVERGENCE)
        )
        return q.withField("kept", ~q["base_failed"] & natural)

    return let(let(let(words_in(text), measures), judged), verdict)


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``quality``: all measures and the verdict ``kept``."""
    return docs.withColumn("quality", quality_of(F.col("text")))


def keep_natural(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns as they were."""
    return docs.where(quality_of(F.col("text"))["kept"])
