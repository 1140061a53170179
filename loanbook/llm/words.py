"""Encode texts word by word, each distinct word once.

Tokenizers that never merge across white space give the same ids for a text
as for its words one after the other.  Words repeat, so a worker encodes a
word when it first meets it and afterwards only looks it up.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words a worker remembers before it starts afresh: about 100 MB.
MAX_WORDS = 500_000
# Text bytes handled at once; a single longer text is one slice.
SLICE_BYTES = 4 << 20


class _Rows(dict):
    """Numbers words in the order they are first looked up."""

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        return row


class WordTable:
    """Ids of the words met so far; ``encode`` turns a list of new words into lists of ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_words: int = MAX_WORDS):
        self.encode, self.max_words = encode, max_words
        self._clear()

    def _clear(self) -> None:
        self.rows = _Rows()
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[i + 1]: where row i ends in ids

    def _learn(self, first: int) -> None:
        """Encode the words from row ``first`` on."""
        new = list(islice(reversed(self.rows), len(self.rows) - first))[::-1]
        encoded = self.encode(new)
        last, start = first + len(new), self.ends[first]
        ends = start + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(new)))
        while len(self.ends) <= last:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[start : ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.int32, ends[-1] - start)
        self.ends[first + 1 : last + 1] = ends

    def look_up(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (lists of words) in a row, and how many each text has."""
        if len(self.rows) > self.max_words:
            self._clear()
        known = len(self.rows)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        if len(self.rows) > known:
            self._learn(known)
        starts, lengths = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, np.diff(upto[np.concatenate([[0], np.cumsum(sizes)])])


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark uses a Python worker for one stage after the other; without this,
    each stage would add to what the ones before have left behind.
    """
    gc.collect()  # objects that refer to each other, such as a word table and its tokenizer
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only in the GNU C library
        trim(0)


def returning_memory(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, a function for ``mapInArrow``, that returns its memory when it has ended and its variables are gone."""

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()

    return whole


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each, one row at least."""
    give_back_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        bins = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(bins)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    give_back_memory()
