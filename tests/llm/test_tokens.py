"""Token counts, token files and packing against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from registerkit.llm.grammar import compress
from registerkit.llm.packing import cut_pieces, pack_pieces
from registerkit.llm.token_counts import count_tokens, whole_tokens
from registerkit.llm.token_files import read_token_files, write_token_files
from registerkit.llm.tokenizing import load_tokenizer, read_tokenizer, tokenizer_file
from tests.llm.corpus import frame, odd_texts
from registerkit.workspace import new_run_dir

SPECIAL = ["before<|endoftext|>after", "<|startoftext|> x <|endoftext|>", "<|endof text|>"]


def encoded(path: str, texts: list) -> list[list[int]]:
    tokenizer = load_tokenizer(read_tokenizer(path))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_tokenizer(spark, name):
    texts = odd_texts() + SPECIAL
    path = tokenizer_file(name)
    rows = {r.doc_id: r for r in count_tokens(frame(spark, texts), path, context=100).collect()}
    for i, ids in enumerate(encoded(path, texts)):
        assert (rows[i].n_tokens, rows[i].n_bytes) == (len(ids), len((texts[i] or "").encode()))
        assert rows[i].over_limit == (len(ids) > 100)
    assert count_tokens(frame(spark, []), path).count() == 0


def test_whole_tokens_are_one_token_each():
    definition = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    whole = whole_tokens(definition)
    tokenizer = load_tokenizer(definition)
    assert "the" in whole and "thqx" not in whole
    assert all(len(tokenizer.encode(w, add_special_tokens=False).ids) == 1 for w in sorted(whole)[:3000] if w.isascii() and w.isalpha())


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(5)
    for ids in (rng.integers(0, 9, 5000), np.zeros(999, int), np.arange(50), np.empty(0, int)):
        ids = ids.astype(np.uint32)
        grammar = compress(ids, 60)
        lengths = grammar.lengths()
        assert np.array_equal(grammar.expand(lengths), ids)
        for _ in range(20):
            a, b = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
            assert np.array_equal(grammar.expand(lengths, a, b), ids[a:b])
    assert len(compress(np.tile(np.arange(10, dtype=np.uint32), 500), 60).symbols) < 1000


def test_token_files_round_trip(spark):
    texts, path = odd_texts() + SPECIAL, tokenizer_file("word_bpe_49k.json")
    for docs, expected in ((frame(spark, texts).repartition(3), encoded(path, texts)), (frame(spark, []), [])):
        folder = new_run_dir(spark, "test-token-files")
        write_token_files(docs, folder, path, end_id=2)
        rows = read_token_files(spark, folder).orderBy("doc_id").collect()
        start = 0
        for row, ids in zip(rows, expected, strict=True):
            data = np.array(ids + [2], "<u4").tobytes()
            assert (row.start, row.n_tokens, bytes(row.ids), row.ids_crc32) == (start, len(ids) + 1, data, zlib.crc32(data))
            start += row.n_tokens


def test_packing_places_every_piece_once(spark):
    texts, path = odd_texts() + SPECIAL + ["w " * n for n in range(1, 200)], tokenizer_file("word_bpe_49k.json")
    packed = pack_pieces(cut_pieces(frame(spark, texts), path, end_id=0, capacity=256), capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for p in packed:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, ids in enumerate(encoded(path, texts)):
        pieces = sorted(by_doc[i], key=lambda p: p.piece)
        assert b"".join(bytes(p.ids) for p in pieces) == np.array(ids + [0], "<u4").tobytes()
        assert [p.start for p in pieces] == [256 * k for k in range(len(pieces))]
    for pieces in by_sequence.values():
        end = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 256
    least = -(-sum(p.length for p in packed) // 256)
    assert len(by_sequence) <= least + 2
    assert pack_pieces(cut_pieces(frame(spark, []), path, end_id=0)).count() == 0


def test_packing_takes_equal_rows(spark):
    pieces = spark.range(5000).select(F.lit(7).alias("doc_id"), F.lit(700).cast("long").alias("length"))
    packed = pack_pieces(pieces)
    assert packed.count() == 5000
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    # Two fit in a sequence; each of the two blocks may hold an odd number.
    assert 2500 <= packed.select("sequence_id").distinct().count() <= 2501
