"""Token ids of whole text columns by a tokenizer of the ``tokenizers`` library.

Tokenizers that drop white space encode each run of other characters on its own,
whatever stands around it. For those, every distinct run of a task is encoded
once and its ids are gathered for all its occurrences. Others encode whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registerkit.llm.text_arrays import ragged

# Bytes of distinct runs, over a million usual ones, that a Python worker remembers before it starts afresh.
REMEMBERED_BYTES = 16 << 20
# Bytes of text encoded together: each distinct run in them is looked up once.
ENCODED_BYTES = 8 << 20
# New runs given to the tokenizer at a time; what it returns for each takes far more room than the ids.
ENCODED_RUNS = 20_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once where the job starts and shipped to its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _load(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def load_tokenizer(definition: str):
    """The tokenizer with neither truncation nor padding."""
    tokenizer = _load(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer) -> bool:
    """Whether runs between white space are encoded independently of it."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    apart = ids("one") + ids("two's") + ids("3,four")
    return all(ids(sep.join(["", "one", "two's", "3,four", ""])) == apart for sep in (" ", "\n", "\t  ", "\r\n\r\n"))


def plain_texts(texts: pa.Array) -> pa.Array:
    """The texts with NULL read as empty."""
    return texts.fill_null("") if texts.null_count else texts


class ColumnEncoder:
    """Encodes Arrow text columns; keeps the ids of the distinct runs it has met."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = load_tokenizer(definition)
        self.by_run = drops_white_space(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.seen = pa.array([], pa.string())
        self.ids = np.empty(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the bounds of each text's ids among them."""
        texts = plain_texts(texts)
        if not self.by_run:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            return flat, np.concatenate([[0], np.cumsum(lengths)])
        runs = pc.ascii_split_whitespace(texts)
        coded = runs.flatten().dictionary_encode()
        number = self._numbers(coded.dictionary)
        word = number[coded.indices.to_numpy()]
        lengths = self.ends[word + 1] - self.ends[word]
        flat = self.ids[ragged(self.ends[word], lengths)]
        bounds = runs.offsets.to_numpy().astype(np.int64)
        return flat, np.concatenate([[0], np.cumsum(lengths)])[bounds - bounds[0]]

    def _numbers(self, runs: pa.Array) -> np.ndarray:
        """The place of each of the distinct ``runs`` among those seen; new ones are encoded and added."""
        if self.seen.nbytes > REMEMBERED_BYTES:
            self._forget()
        # An Arrow array takes a tenth of the memory of a dict of strings, and is searched as fast.
        place = pc.index_in(runs, value_set=self.seen)
        unknown, known = runs.filter(place.is_null()), len(self.seen)
        for at in range(0, len(unknown), ENCODED_RUNS):
            self._learn(unknown.slice(at, ENCODED_RUNS).to_pylist(), known + at)
        self.seen = pa.concat_arrays([self.seen, unknown])
        number = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        number[number < 0] = np.arange(known, len(self.seen))
        return number

    def _learn(self, runs: list[str], known: int) -> None:
        """Append the ids of new runs to those of the ``known`` ones."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        start = int(self.ends[known])
        ends = start + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.ends = _room(self.ends, known + len(runs) + 1)
        self.ends[known + 1 : known + len(runs) + 1] = ends
        self.ids = _room(self.ids, int(ends[-1]))
        self.ids[start : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]) - start)


def with_end_ids(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's ids followed by ``end_id``, and the new bounds."""
    lengths = np.diff(bounds)
    after = bounds + np.arange(len(bounds))
    out = np.full(len(ids) + len(lengths), end_id, np.uint32)
    out[ragged(after[:-1], lengths)] = ids
    return out, after


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, or a copy of twice the size if it has no room for ``size`` items."""
    if size <= len(array):
        return array
    grown = np.zeros(max(size, 2 * len(array)), array.dtype)
    grown[: len(array)] = array
    return grown


_encoders: dict[str, ColumnEncoder] = {}


def column_encoder(definition: str) -> ColumnEncoder:
    """This process's encoder for the tokenizer, with what it remembers from earlier tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = ColumnEncoder(definition)
    return _encoders[definition]
