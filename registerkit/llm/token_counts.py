"""Token counts per document without merging the words that are one token anyway.

A vocabulary string that the tokenizer encodes alone as a single token counts as
one wherever it stands as a whole pre-token. Which strings these are is proved
once, by encoding the whole vocabulary, before the job starts; the set is bounded
by the vocabulary and shipped to the tasks. Only other pre-tokens are merged.

NULL and empty texts have no tokens. Repeated rows are counted separately; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm.shipping import ship_library
from registerkit.llm.text_arrays import blocks, sums, text_bytes
from registerkit.llm.tokenizing import ENCODED_BYTES, column_encoder, load_tokenizer, plain_texts, read_tokenizer

CONTEXT = 2048
# Distinct runs and pre-tokens whose counts a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that, merged alone as a pre-token, give exactly one token.

    Word-end marks are taken off first. Strings that are only ever parts of words
    fail the proof and stay out.
    """
    tokenizer = load_tokenizer(definition)
    mark = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = {token.removesuffix(mark) for token in tokenizer.get_vocab(with_added_tokens=False)} - {""}
    return frozenset(s for s in strings if len(tokenizer.model.tokenize(s)) == 1)


class TokenCounter:
    """Counts the tokens of text columns, one lookup for each distinct run of characters."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        self.encoder = column_encoder(definition)
        self.tokenizer = self.encoder.tokenizer
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = whole
        self.runs: dict[str, int] = {}
        self.merged: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        texts = plain_texts(texts)
        if not self.encoder.by_run:
            return np.diff(self.encoder.encode(texts)[1])
        runs = pc.ascii_split_whitespace(texts)
        coded = runs.flatten().dictionary_encode()
        each = self._count_runs(coded.dictionary.to_pylist())
        bounds = runs.offsets.to_numpy().astype(np.int64)
        return sums(each[coded.indices.to_numpy()], bounds - bounds[0])

    def _count_runs(self, runs: list[str]) -> np.ndarray:
        if len(self.runs) + len(self.merged) > REMEMBERED:
            self.runs.clear()
            self.merged.clear()
        for run in runs:
            if run not in self.runs:
                self.runs[run] = self._count_run(run)
        return np.fromiter(map(self.runs.__getitem__, runs), np.int64, len(runs))

    def _count_run(self, run: str) -> int:
        if any(token in run for token in self.added):
            return len(self.tokenizer.encode(run, add_special_tokens=False).ids)
        if self.tokenizer.normalizer is not None:
            run = self.tokenizer.normalizer.normalize_str(run)
        n = 0
        for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(run):
            if piece in self.whole:
                n += 1
            elif piece in self.merged:
                n += self.merged[piece]
            else:
                self.merged[piece] = k = len(self.tokenizer.model.tokenize(piece))
                n += k
        return n


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, context: int = CONTEXT) -> DataFrame:
    """Bytes and tokens of every document's whole text.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``; ``over_limit`` marks
    documents longer than a context of ``context`` tokens. No special tokens are
    added; their strings inside a text count as the tokenizer reads them.
    """
    ship_library(docs.sparkSession)
    definition = read_tokenizer(tokenizer_path)
    shipped = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, whole = shipped.value
        if definition not in _counters:
            _counters.clear()
            _counters[definition] = TokenCounter(definition, whole)
        for batch in blocks(batches, "text", ENCODED_BYTES):
            texts = batch.column("text")
            tokens = _counters[definition].count(texts)
            size = np.diff(text_bytes(texts)[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(tokens), pa.array(tokens > context)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
