"""Exact SentencePiece BPE encoding and decoding inside Spark tasks.

Merge-type encoding is found by backtracking instead of by merging: an
Aho-Corasick automaton lists the vocabulary pieces in a word, the longest
piece at each position is tried first, and a piece is accepted only if
merging it together with its left neighbour gives the same two pieces again.
When no piece fits at a position, the position is marked in a bitfield, so it
is never tried again, and the piece before it is shortened.

Applies to BPE models with identity normalisation whose pieces carry the
word-start mark only in front or as a run of marks; other models are refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from loanbook.llm.words import WordTable, returning_memory, slices

MARK = "▁"  # stands for a space in the vocabulary
LETTER, OTHER = "A-Za-zÀ-ÖØ-öø-ÿ", r"\n\r\t!-&(-@[-`{-~"
# A run of word marks with what follows: letters or signs where a boundary
# between the two is sure to stay (see Model), else all up to the next mark.
WORD = re.compile(f"{MARK}*+(?:[{LETTER}]++(?=[{OTHER}{MARK}]|\\Z)|[{OTHER}]++(?=[{LETTER}{MARK}]|\\Z)|[^{MARK}]++)|{MARK}++")
MIXED = re.compile(f"[{LETTER}][{OTHER}]|[{OTHER}][{LETTER}]")
MAX_PAIRS = 1_000_000  # neighbour checks a worker remembers before it starts afresh


class Model:
    """The vocabulary of a model file and its merge order."""

    def __init__(self, path: str):
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        n = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(n)]
        if sp.normalize("Ａ  b ") != f"{MARK}Ａ{MARK}{MARK}b{MARK}":
            raise ValueError("only models with identity normalisation and a leading word mark are supported")
        self.normal = {p: i for i, p in enumerate(pieces)
                       if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        if any(MARK in p.lstrip(MARK) or MIXED.search(p) for p in self.normal):
            raise ValueError("a piece spans two words or mixes letters and signs")
        self.score = {p: sp.get_score(i) for p, i in self.normal.items()}
        self.byte = {int(pieces[i][3:5], 16): i for i in range(n) if sp.is_byte(i)}
        self.eos = sp.eos_id()
        # What each id adds to a decoded text, in UTF-8.
        surface = [b""] * n
        for p, i in self.normal.items():
            surface[i] = p.replace(MARK, " ").encode()
        for b, i in self.byte.items():
            surface[i] = bytes([b])
        self.surface = pa.array(surface, pa.large_binary())


class Encoder:
    """Encodes single words exactly."""

    def __init__(self, model: Model):
        self.model = model
        n = len(model.surface)
        self.unknown = n  # stands for any character outside the vocabulary
        self.text = {i: p for p, i in model.normal.items()}
        self.length = [len(self.text.get(i, " ")) for i in range(n + 1)]
        self.longest = ahocorasick.Automaton()
        for p, i in model.normal.items():
            self.longest.add_word(p, (len(p), i))
        self.longest.make_automaton()
        # The longest other piece that each piece starts with, -1 if there is none.
        self.shorter = [-1] * (n + 1)
        for p, i in model.normal.items():
            self.shorter[i] = next((model.normal[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in model.normal), -1)
        self.pairs: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: always the best-scored pair, the leftmost of equals."""
        parts, score = list(text), self.model.score
        while True:
            options = [(-score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score]
            if not options:
                return parts
            i = min(options)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two pieces stay apart when their joint text is merged anew."""
        if self.unknown in (left, right):
            return True
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        a, b = self.text[left], self.text[right]
        fits = self.pairs[left * self.unknown + right] = self.merge(a + b) == [a, b]
        return fits

    def split(self, word: str) -> list[int]:
        """Piece ids of a word; ``unknown`` for each character outside the vocabulary."""
        n, unknown, length, shorter, known = len(word), self.unknown, self.length, self.shorter, self.pairs.get
        longest = [unknown] * n
        for end, (size, i) in self.longest.iter(word):
            longest[end - size + 1] = i  # later ends come later, so the longest stays
        done: list[int] = []
        last, pos, failed, i = -1, 0, 0, longest[0]
        while True:
            while i >= 0:
                end = pos + length[i]
                if not failed >> end & 1:
                    fits = last < 0 or known(last * unknown + i)
                    if fits or fits is None and self.fits(last, i):
                        break
                i = shorter[i]
            else:  # nothing fits here: shorten the piece before
                failed |= 1 << pos
                i = done.pop()
                pos -= length[i]
                last = done[-1] if done else -1
                i = shorter[i]
                continue
            done.append(i)
            if end == n:
                return done
            last, pos, i = i, end, longest[end]

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.with_bytes(w, ids) if self.unknown in (ids := self.split(w)) else ids for w in words]

    def with_bytes(self, word: str, ids: list[int]) -> list[int]:
        """Replace unknown characters by the ids of their UTF-8 bytes."""
        out, pos = [], 0
        for i in ids:
            out += [self.model.byte[b] for b in word[pos].encode()] if i == self.unknown else [i]
            pos += self.length[i]
        return out


def words_of(text: str | None) -> list[str]:
    """The text as the model sees it, cut where no piece can span."""
    return WORD.findall(MARK + text.replace(" ", MARK)) if text else []


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids", add_eos: bool = True) -> DataFrame:
    """``docs`` with an array column ``ids``: the text's token ids.

    A null or empty text has no ids but the end id.  All other columns are
    kept; an existing column ``ids`` is replaced.
    """
    docs = docs.drop(*([ids] if ids != text else []))
    schema = StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(model_path)
        table = WordTable(Encoder(model).encode)
        for batch in slices(batches, text):
            flat, sizes = table.look_up([words_of(t) for t in batch.column(text).to_pylist()])
            ends = np.cumsum(sizes)
            if add_eos:
                flat = np.insert(flat, ends, model.eos)
                ends += np.arange(1, len(ends) + 1)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, ids])

    return docs.mapInArrow(returning_memory(run), schema)


def decoder(model_path: str):
    """A function of an id-array column that gives the decoded text (control ids add nothing)."""
    state: dict[str, pa.Array] = {}

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        if "surface" not in state:
            state["surface"] = Model(model_path).surface
        out = []
        for part in range(0, len(ids), 500):
            chunk = ids.slice(part, 500)
            flat = state["surface"].take(chunk.flatten())
            lists = pa.LargeListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(chunk), 0))]), pa.int64()), flat)
            joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
            # The encoder put one word mark in front of the text.
            out.append(pa.array([b.decode("utf-8", "replace").removeprefix(" ") for b in joined.to_pylist()], pa.string()))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return decode


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
