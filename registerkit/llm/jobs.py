"""Corpus jobs over the tables of a data folder.

Each takes a Spark session and the folder that holds ``documents`` (and, where
named, ``labels`` and ``benchmark``), applies one operator to the whole table and
returns its result. Tokenizer files come from the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.llm.decontamination import find_leaks
from registerkit.llm.packing import cut_pieces, pack_pieces
from registerkit.llm.quality import with_quality
from registerkit.llm.secret_scan import BASE_RULES, find_secrets
from registerkit.llm.shingle_join import near_duplicates
from registerkit.llm.suffix_dedup import shared_passages
from registerkit.llm.token_counts import count_tokens
from registerkit.llm.token_files import read_token_files, write_token_files
from registerkit.llm.tokenizing import tokenizer_file
from registerkit.llm.toxicity import held_out, score_toxicity, train
from registerkit.llm.url_filter import Rule, judge_urls
from registerkit.llm.window_dedup import remove_repeated_windows
from registerkit.sources.tables import read_table
from registerkit.workspace import new_run_dir

TOKENIZER = "word_bpe_49k.json"

# Hosts and parts of them whose pages are known to be wanted or not.
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token context."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token files, then list them as read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(TOKENIZER), end_id=2)
    return read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens."""
    pieces = cut_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER), end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return with_quality(read_table(spark, data_dir, "documents")).select("doc_id", "quality.*")


def window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those removed as repeats of earlier documents, and a digest of the rest."""
    kept = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def shared_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return shared_passages(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and similarity."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's address, with the rule that decided, if any."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
