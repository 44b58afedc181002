"""Files of token ids, grammar-compressed, in ascending order of documents.

A dataset of token files is a folder of Parquet files. Each row is a shard: some
whole documents in a row, their token counts, and a grammar (see ``grammar.py``)
whose expansion is their ids. ``part`` and ``start_in_part`` order the shards, so
a document's place among all ids follows from one sum per part.

NULL and empty texts hold the end id alone. Rows with equal doc_id are kept, next
to each other; an empty table gives an empty dataset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registerkit.llm.grammar import Grammar, compress
from registerkit.llm.shipping import ship_library
from registerkit.llm.text_arrays import blocks
from registerkit.llm.tokenizing import ENCODED_BYTES, column_encoder, load_tokenizer, read_tokenizer, with_end_ids

SHARD = pa.schema(
    [
        ("part", pa.int32()),
        ("start_in_part", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("base", pa.int64()),
        ("width", pa.int32()),
        ("rules", pa.binary()),
        ("rule_lengths", pa.binary()),
        ("symbols", pa.binary()),
    ]
)
SHARD_DDL = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "base long, width int, rules binary, rule_lengths binary, symbols binary"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, parts: int | None = None
) -> None:
    """Tokenize every whole text, append ``end_id`` and write the ids to the new folder ``path``.

    Documents are range-partitioned by doc_id into ``parts`` parts, by default as
    many as the session's shuffle partitions, and each part is written in order.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = read_tokenizer(tokenizer_path)
    base = max(load_tokenizer(definition).get_vocab_size(with_added_tokens=True), end_id + 1)
    shipped = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = column_encoder(shipped.value), TaskContext.get().partitionId(), 0
        for batch in blocks(batches, "text", ENCODED_BYTES):
            ids, bounds = with_end_ids(*encoder.encode(batch.column("text")), end_id)
            grammar = compress(ids, base)
            width = 2 if base + len(grammar.rules) <= 1 << 16 else 4
            row = {
                "part": part,
                "start_in_part": start,
                "n_tokens": len(ids),
                "doc_ids": batch.column("doc_id").to_numpy(zero_copy_only=False),
                "doc_tokens": np.diff(bounds),
                "base": base,
                "width": width,
                "rules": grammar.rules.astype(f"<u{width}").tobytes(),
                "rule_lengths": grammar.lengths().astype("<u4").tobytes(),
                "symbols": grammar.symbols.astype(f"<u{width}").tobytes(),
            }
            start += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=SHARD)

    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, SHARD_DDL)
        .write.parquet(path)
    )


def shard_grammar(row: dict) -> tuple[Grammar, np.ndarray]:
    """The grammar of a shard's row and the expansion lengths of its rules."""
    kind = f"<u{row['width']}"
    rules = np.frombuffer(row["rules"], kind).astype(np.uint32).reshape(-1, 2)
    symbols = np.frombuffer(row["symbols"], kind).astype(np.uint32)
    return Grammar(row["base"], rules, symbols), np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a dataset of token files.

    Returns ``doc_id, start, n_tokens, ids_crc32`` and, ``with_ids``, ``ids``
    (little-endian unsigned 32-bit integers). ``start`` counts the ids of all
    documents before this one; ``ids_crc32`` is computed from the decoded ids.
    """
    ship_library(spark)
    shards = spark.read.schema(SHARD_DDL).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                grammar, lengths = shard_grammar(row)
                data = memoryview(grammar.expand(lengths).astype("<u4").tobytes())
                tokens = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                texts = [data[4 * a : 4 * b] for a, b in zip((ends - tokens).tolist(), ends.tolist())]
                columns = [
                    pa.array([row["part"]] * len(tokens), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start_in_part"] + ends - tokens),
                    pa.array(tokens),
                    pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                ]
                names = ["part", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([t.tobytes() for t in texts], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    found = shards.mapInArrow(
        read, "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    )
    return found.join(parts, "part").withColumn("start", F.col("start") + F.col("part_start")).drop("part", "part_start")
