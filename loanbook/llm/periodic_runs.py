"""Find stretches of text that repeat themselves word for word, and collapse them.

A run is a stretch of words with period ``q``: words ``q`` apart are equal.
Runs are found from a dictionary of basic factors: for each length 1, 2, 4, ...
every word position gets a name, equal exactly where that many words are
equal.  Where a name comes again after at most its own length (the two
occurrences lie within twice that length), the distance is a period, and
successive positions at one distance are an arithmetic progression that spans
the run.  A period belongs to the shortest length that is not below it, so
every run is found once, with its smallest period and its full extent.

Only positions whose name occurs again in the text go on to the next length.
In ordinary prose hardly any are left after a few words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from loanbook.llm.words import slices

SLICE_BYTES = 1 << 20
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def find_runs(names: np.ndarray, ends: np.ndarray, least: int = 6, repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs in several texts, by start, then period.

    ``names``: a number for each word, texts one after the other and no number
    in two texts.  ``ends``: for each word, where its text ends.
    """
    at, size, found = np.arange(len(names)), 1, [np.zeros((0, 3), np.int64)]
    longest = np.diff(np.unique(ends), prepend=0).max(initial=0)
    while len(at) and repeats * (size // 2 + 1) <= longest:
        _, name = np.unique(names, return_inverse=True)
        order = np.argsort(name, kind="stable")
        again = name[order][1:] == name[order][:-1]
        step = np.zeros(len(at), np.int64)  # to the next place with the same name
        step[order[:-1][again]] = (at[order[1:]] - at[order[:-1]])[again]

        periodic = np.flatnonzero((step > size // 2) & (step <= size))
        if len(periodic):
            place, period = at[periodic], step[periodic]
            new = np.append(True, (np.diff(place) != 1) | (np.diff(period) != 0))
            first = np.flatnonzero(new)
            places = np.diff(np.append(first, len(place)))
            length = places - 1 + size + period[first]
            enough = length >= np.maximum(least, repeats * period[first])
            found.append(np.stack([place[first], length, period[first]], axis=1)[enough])

        # Twice the length: both halves must occur more than once.
        several = np.bincount(name)[name] > 1
        at, name = at[several], name[several]
        half = np.minimum(np.searchsorted(at, at + size), len(at) - 1) if len(at) else at
        both = (at[half] == at + size) & (at + 2 * size <= ends[at])
        names = name[both] * (name.max(initial=0) + 1) + name[half][both]
        at, size = at[both], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """``docs`` with ``runs``, and ``text`` with only the first period of each run left.

    ``runs``: for each maximal stretch of at least ``least`` words and
    ``repeats`` periods, its first word (from 0), length and smallest period in
    words.  Words are separated by ASCII white space and joined again by single
    spaces.  A null, empty or blank text has no words and becomes empty.  A
    column ``runs`` of the input is replaced.
    """
    kept = [c for c in docs.columns if c != "runs"]
    schema = StructType([*(docs.schema[c] for c in kept), StructField("runs", ArrayType(RUN))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            words = [(t or b"").split() for t in batch.column(text).cast(pa.binary()).to_pylist()]
            sizes = np.array([len(w) for w in words])
            ends = np.cumsum(sizes)
            number = defaultdict(count().__next__)
            flat = np.fromiter((number[w] for ws in words for w in ws), np.int64, ends[-1])
            of_text = np.repeat(np.arange(len(words)), sizes)
            runs = find_runs(flat + of_text * len(number), np.repeat(ends, sizes), least, repeats)
            start, length, period = runs.T
            gone = np.cumsum(np.bincount(start + period, minlength=len(flat) + 1) - np.bincount(start + length, minlength=len(flat) + 1)) > 0
            cuts = np.searchsorted(start, np.append(0, ends))  # runs begin within their text
            rest, lists = [], []
            for i, (ws, begin) in enumerate(zip(words, ends - sizes)):
                own = runs[cuts[i] : cuts[i + 1]] - [begin, 0, 0]
                lists.append([dict(zip(RUN.names, r)) for r in own.tolist()])
                rest.append(b" ".join([w for w, g in zip(ws, gone[begin:]) if not g] if len(own) else ws).decode())
            columns = [pa.array(rest, pa.string()) if c == text else batch.column(c) for c in kept]
            runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, runs_type)], names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema)
