"""Tokenise documents and pack them into as few fixed-length training sequences as possible.

A document longer than a sequence is cut into full pieces and a rest; nothing
else is cut.  The pieces are packed by large-item matching: pieces above a
third of the capacity go at most two to a sequence, each largest one with the
largest partner that still fits; the smaller pieces then go, largest first,
to the gap they fill best.

A packing depends only on how many pieces of each length there are, and there
are at most ``capacity`` lengths.  So the plan is made from that small table,
whatever the number of documents, and says which piece of each length (by
running number) goes where.  Running numbers are counted within the tasks
that wrote the pieces, so no length, however common, gathers in one task.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from loanbook.llm.words import WordTable, returning_memory, slices

LETTER, OTHER = "a-zß-öø-ÿ", r"!-&(-@[-`{-~"
# White space as the tokenizer has it; Python's has four control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters or signs where the tokenizer is sure to cut between the two, else all up to the next white space.
WORD = re.compile(f"[{LETTER}]++(?=[{OTHER}{SPACE}]|\\Z)|[{OTHER}]++(?=[{LETTER}{SPACE}]|\\Z)|[^ \\n\\r\\t]++")
LETTERS = re.compile(f"[{LETTER}]+")
SLICE_BYTES = 1 << 20  # text tokenised at once
# Texts in which lower-casing before the tokenizer's own steps could change the result.
ODD = re.compile("[^\x00-įı-ɏ]")


def _byte_letters() -> dict[int, str]:
    """How a byte-level vocabulary writes the accented letters: one printable sign for each UTF-8 byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    sign = {b: chr(b) for b in printable}
    sign |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in sign)}
    return {c: "".join(sign[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}


class WordTokenizer:
    """Ids of whole texts from a lower-casing, word-splitting byte-level BPE file, word by word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.table = WordTable(self._encode)

    def _encode(self, words: list[str]) -> list[list[int]]:
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        return [[t.id for t in tokenize(w if w.isascii() else w.translate(letters))] if LETTERS.fullmatch(w)
                else self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]

    def _words(self, text: str | None) -> list[str]:
        if not text:
            return []
        if any(s in text for s in self.special):
            return [text]  # the tokenizer must see special tokens in their surroundings
        return WORD.findall(text if ODD.search(text) or "<|" in text else text.lower())

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        return self.table.look_up([self._words(t) for t in texts])


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
             text: str = "text") -> DataFrame:
    """One row per piece: the columns of ``docs`` but ``text``, and

    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit).  Every document ends with
    ``end_id``; a null or empty text is that id alone.  ``task`` and ``nth``
    number the pieces of equal length for :func:`pack`.
    """
    made = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()),
            StructField("ids", BinaryType()), StructField("task", LongType()), StructField("nth", LongType())]
    kept = [c for c in docs.columns if c != text and c not in {f.name for f in made}]
    schema = StructType([*(docs.schema[c] for c in kept), *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = WordTokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, text, SLICE_BYTES):
            flat, sizes = tokenizer.encode(batch.column(text).to_pylist())
            flat = np.insert(flat, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            # Running number among the pieces of the same length in this task.
            order = np.argsort(length, kind="stable")
            by = length[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.searchsorted(by, by) + seen[by]
            seen += np.bincount(length, minlength=capacity + 1)
            ids = pa.Array.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)), pa.py_buffer(flat)])
            columns = [batch.column(c).take(pa.array(row)) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), ids,
                 pa.array(np.full(len(row), task)), pa.array(nth)], names=schema.names)

    return docs.select(*kept, text).mapInArrow(returning_memory(run), schema)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where each piece goes: rows (length, first number, first sequence, offset, how many).

    Pieces of ``length`` numbered ``first number`` onwards go to consecutive
    sequences from ``first sequence`` on, all at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    groups: list[tuple[list[int], int]] = []  # lengths of the pieces in a sequence, number of such sequences
    gaps: dict[int, list[tuple[list[int], int]]] = {}
    lengths: list[int] = []  # sorted keys of gaps

    def put(items: list[int], many: int) -> None:
        gap = capacity - sum(items)
        if not gap:
            groups.append((items, many))
            return
        if gap not in gaps:
            gaps[gap] = []
            insort(lengths, gap)
        gaps[gap].append((items, many))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        partner = next((m for m in reversed(large) if m <= capacity - n and (m != n or left[n] > 1)), None)
        if partner is None:
            many = left[n]
            put([n], many)
        else:
            many = left[n] // 2 if partner == n else min(left[n], left[partner])
            put([n, partner], many)
            left[partner] -= many
        left[n] -= many
        large = [m for m in large if left[m]]

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(lengths, n)
            if at == len(lengths):  # no gap is wide enough: new sequences
                put([], -(-left[n] // (capacity // n)))
                at = bisect_left(lengths, n)
            gap = lengths[at]
            items, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], lengths[at]
            each = min(gap // n, left[n])  # the tightest gap stays the tightest while it is filled
            filled = min(many, left[n] // each)
            if filled < many:
                put(items, many - filled)
            put([*items, *[n] * each], filled)
            left[n] -= filled * each

    groups += [g for gap in lengths for g in gaps[gap] if g[0]]
    rows, number, sequence = [], dict.fromkeys(counts, 0), 0
    for items, many in groups:
        offset = 0
        for n in items:
            rows.append((n, number[n], sequence, offset, many))
            number[n] += many
            offset += n
        sequence += many
    return rows


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the stored pieces of :func:`tokenize`.

    ``pieces`` must be read from storage (:func:`~loanbook.llm.storage.stored`):
    numbers given by its tasks have to stay the same however often they are read.  Only the number of pieces of
    each length, at most ``capacity`` rows, reaches the driver.
    """
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = sorted(plan(totals, capacity))
    table = np.array(placed, np.int64).reshape(-1, 5)
    # One sorted key for (length, number): numbers stay far below 2 ** 48.
    keys = (table[:, 0] << 48) + table[:, 1]
    place = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])

    @F.arrow_udf(place)
    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (length.to_numpy(zero_copy_only=False) << 48) + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(table[at, 2] + number - table[at, 1]), pa.array(table[at, 3])],
                                          names=place.names)

    kept = [c for c in pieces.columns if c not in ("task", "nth", "sequence_id", "offset")]
    return (pieces.join(offsets, ["task", "length"])
            .withColumn("place", find("length", F.col("nth") + F.col("before")))
            .select(*kept, "place.sequence_id", "place.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and its pieces' ``ids`` one after the other."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.array_join(
        F.transform(parts, lambda p: F.hex(p["ids"])), "").alias("hex")).select("sequence_id", F.unhex("hex").alias("ids"))
