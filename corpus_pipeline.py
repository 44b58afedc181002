"""Preparing a corpus for language-model training, one stage after another.

Quality rules drop documents that aren't natural language, of near duplicates one
document stays, documents that hold benchmark items go, secrets are taken out of the
texts, and what is left is packed into sequences of tokens. Every stage works on all
that the one before it kept; its result is written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.llm.decontamination import without_leaks
from registerkit.llm.jobs import TOKENIZER
from registerkit.llm.packing import cut_pieces, pack_pieces
from registerkit.llm.quality import keep_natural
from registerkit.llm.secret_scan import redact_secrets
from registerkit.llm.shingle_join import one_of_each
from registerkit.llm.tokenizing import tokenizer_file
from registerkit.sources.tables import read_table
from registerkit.workspace import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_natural(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by the kind of secret."""
    redacted = redact_secrets(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        redacted = redacted.withColumn("n_chars", F.length("text").cast(kind))
    return redacted


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their ids (2 bytes each), placed in sequences of 2048 tokens."""
    return pack_pieces(cut_pieces(docs, tokenizer_file(TOKENIZER), end_id=0, id_bytes=2))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
