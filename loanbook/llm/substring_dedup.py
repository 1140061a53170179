"""Remove passages that also occur in an earlier document, however they are aligned.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller key.  Comparing all such strings would exchange many
times the input, so suffixes are taken only at anchors: each string's anchor
is the 16-byte group in it with the smallest hash, which depends on nothing
but the string.  Neighbouring strings share an anchor, and equal strings have
equal anchors.

1. Tasks send sorted runs of anchors with a hash of everything the anchor
   stands for.  Equal surroundings in an earlier document settle all strings
   of an anchor at once.  Within a run only the first document that shows an
   anchor is compared with other runs, so a passage shared by many documents
   is not gathered in one place.
2. Where anchors agree but their surroundings differ (at the edges of shared
   passages and around edits), the single strings are compared the same way.
3. What was found is put together for each document and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loanbook.llm.storage import drop_used_shuffles, stored
from loanbook.llm.words import give_back_memory, returning_memory, slices

GROUP = 16  # bytes that make an anchor
SLICE_BYTES = 1 << 20
RUN_ITEMS = 1 << 20  # items sorted together before they are sent
PART_BYTES = 8 << 20  # text whose anchors are compared in one place: the more text, the more places
KNOWN, OPEN = 1, 2  # an earlier document has it all; there are other surroundings
SIDE = 33  # a string of 49 bytes or more around an anchor reaches at least this far from one of the anchor's ends
# What is sent of an anchor, column by column: its hash, the hash of all it stands for, hashes of SIDE bytes that
# begin and end with it (0 where its strings don't reach so far), document, first start, number of starts.
# Where a shared passage ends, only the hash of it all tells documents apart, so it keeps its 64 bits.
ITEM = {"a": np.uint32, "b": np.uint64, "right": np.uint16, "left": np.uint16, "doc": np.int64, "start": np.int32, "size": np.uint8, "known": np.bool_}
RUNS = "part int, " + ", ".join(f"{name} binary" for name in ITEM)
FOUND = "doc_id long, start binary, size binary, state int"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for shift, step in ((8, 1), (16, 2), (32, 4)):
        x = (x[:-step] << np.uint64(shift)) | x[step:]
    return x[: len(data)]


def _hash(words: np.ndarray, start: np.ndarray, size: np.ndarray | int, seed: int) -> np.ndarray:
    """Hash of ``size`` (48 to 88) bytes from each start: eight-byte steps from both ends cover them all."""
    h = _mix(np.zeros(len(start), np.uint64) + np.uint64(seed) + np.asarray(size).astype(np.uint64))
    for i in range(6):
        h = _mix(h + words[start + 8 * i])
    for i in range(1, 6):
        h = _mix(h + words[start + size - 8 * i])
    return h


def _side(words: np.ndarray, start: np.ndarray, there: np.ndarray, seed: int) -> np.ndarray:
    """Hash, never 0, of SIDE bytes from each start; 0 where they are not ``there``."""
    start = np.where(there, start, 0)
    h = np.full(len(start), seed, np.uint64)
    for offset in (0, 8, 16, 24, SIDE - 8):
        h = _mix(h + words[start + offset * there])
    return np.where(there, h % np.uint64(0xFFFF) + np.uint64(1), np.uint64(0))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


class _Slice:
    """Several texts in one array of bytes."""

    def __init__(self, keys: list[int], texts: list[str | None], length: int):
        data = [(t or "").encode() for t in texts]
        self.keys, self.length = np.array(keys, np.int64), length
        self.ends = np.cumsum([len(d) for d in data])
        self.begins = self.ends - [len(d) for d in data]
        self.data = np.frombuffer(b"".join(data), np.uint8)
        self.words = _words(self.data)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each run of strings with one anchor: anchor, document (its place), first start, number of starts."""
        width = self.length - GROUP + 1
        n = len(self.data) - self.length + 1
        if n <= 0:
            return (np.zeros(0, np.int64),) * 4
        hashes = _mix(_mix(self.words[:-8]) + self.words[8:])
        # The position in the low bits: of equal hashes the leftmost wins.
        low = (hashes & np.uint64(0xFFFFFFFF80000000)) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if width > reach:
            low = np.minimum(low[: reach - width], low[width - reach :])
        anchor = (low[:n] & np.uint64(0x7FFFFFFF)).astype(np.int64)
        document = np.repeat(np.arange(len(self.ends)), self.ends - self.begins)[:n]
        inside = np.arange(n) + self.length <= self.ends[document]
        starts = np.flatnonzero(inside)
        anchor, document = anchor[starts], document[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])
        first = np.flatnonzero(new)
        return anchor[first], document[first], starts[first], np.diff(np.append(first, len(starts)))


def _packed(column: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones, and so on: equal and zero bytes come together and compress well."""
    return column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()


def _unpacked(blobs: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(b, np.uint8).reshape(size, -1).T for b in blobs]
    return np.concatenate(parts).reshape(-1).view(kind)


class _Runs:
    """Collects items and sends them as sorted runs, one for each part of the hash range."""

    def __init__(self, parts: int):
        self.parts, self.items, self.n = parts, [], 0

    def add(self, *item: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.items.append(item)
        self.n += len(item[0])
        if self.n >= RUN_ITEMS:
            yield from self.send()

    def send(self) -> Iterator[pa.RecordBatch]:
        if not self.n:
            return
        a, b, right, left, doc, start, size = (np.concatenate(c) for c in zip(*self.items))
        self.items, self.n = [], 0
        part = (a >> np.uint64(32)) % np.uint64(self.parts)
        item = {"a": a, "b": b, "right": right, "left": left, "doc": doc, "start": start, "size": size}
        item = {name: c.astype(ITEM[name]) for name, c in item.items()}
        same = [item[name] for name in ("left", "right", "b", "a")]
        order = np.lexsort((item["doc"], *same, part))
        part, item = part[order], {name: c[order] for name, c in item.items()}
        first = _changes(part, *(item[name] for name in ("a", "b", "right", "left")))
        item["known"] = item["doc"] > item["doc"][np.flatnonzero(first)[np.cumsum(first) - 1]]
        # Settled items only have to reach some task: they are dealt out evenly.
        part = np.where(item["known"], np.arange(len(part)) % self.parts, part.astype(np.int64))
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(self.parts + 1))
        rows = [p for p in range(self.parts) if cuts[p + 1] > cuts[p]]
        blobs = [pa.array([_packed(c[cuts[p] : cuts[p + 1]]) for p in rows], pa.binary()) for c in (item[name][order] for name in ITEM)]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *blobs], names=["part", *ITEM])


def _compare(table: pa.Table) -> pa.Table:
    """Merge the runs of one part; one row for each document and state, with the places found."""
    item = {name: _unpacked(table.column(name).to_pylist(), kind) for name, kind in ITEM.items()}
    state = np.where(item["known"], KNOWN, 0)
    at = np.flatnonzero(~item["known"])
    at = at[np.lexsort([item[name][at] for name in ("doc", "left", "right", "b", "a")])]
    a, b, right, left, doc = (item[name][at] for name in ("a", "b", "right", "left", "doc"))
    if len(at):
        new = _changes(a, b, right, left)
        state[at[doc > doc[np.flatnonzero(new)[np.cumsum(new) - 1]]]] = KNOWN
        for side in (right, left):
            order = np.flatnonzero(side)
            order = order[np.lexsort((side[order], a[order]))]
            if len(order):
                group = np.cumsum(_changes(a[order], side[order])) - 1
                several = np.bincount(group, new[order])[group] > 1
                open_here = at[order[several]]
                state[open_here[state[open_here] == 0]] = OPEN
    give_back_memory()
    doc, start, size = item["doc"], item["start"], item["size"]
    found = np.flatnonzero(state)
    found = found[np.lexsort((state[found], doc[found]))]
    doc, start, size, state = doc[found], start[found], size[found], state[found]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (state[1:] != state[:-1]))) if len(found) else []
    ends = [*new[1:], len(found)] if len(found) else []
    return pa.table({"doc_id": pa.array(doc[new], pa.int64()) if len(found) else pa.array([], pa.int64()),
                     "start": pa.array([start[x:y].tobytes() for x, y in zip(new, ends)], pa.binary()),
                     "size": pa.array([size[x:y].tobytes() for x, y in zip(new, ends)], pa.binary()),
                     "state": pa.array(state[new] if len(found) else [], pa.int32())})


def _exchange(rows: DataFrame, items: Callable[[pa.RecordBatch], tuple], parts: int, text: str) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _Runs(parts)
        for batch in slices(batches, text, SLICE_BYTES):
            yield from runs.add(*items(batch))
        yield from runs.send()

    return rows.mapInArrow(returning_memory(send), RUNS).groupBy("part").applyInArrow(_compare, FOUND)


def _places(starts: list[bytes], sizes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(starts), np.int32).astype(np.int64), np.frombuffer(b"".join(sizes), np.uint8).astype(np.int64)


def _each(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start``."""
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def _with_places(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """``docs`` (``_key``, ``_text``, ...) with ``starts`` and ``sizes``: where strings start that an earlier document has too."""

    def anchors(batch: pa.RecordBatch) -> tuple:
        s = _Slice(batch.column("_key").to_pylist(), batch.column("_text").to_pylist(), length)
        anchor, document, start, size = s.anchors()
        a = _mix(_mix(s.words[anchor]) + s.words[anchor + 8 * (size > 0)])
        right = _side(s.words, anchor, anchor + SIDE <= start + size + length - 1, 1)
        left = _side(s.words, anchor + GROUP - SIDE, anchor + GROUP - SIDE >= start, 2)
        return a, _hash(s.words, start, size + length - 1, 3), right, left, s.keys[document], start - s.begins[document], size

    def strings(batch: pa.RecordBatch) -> tuple:
        # Rows with a null key have no places, so their number is never used.
        s = _Slice(pc.fill_null(batch.column("_key"), 0).to_pylist(), batch.column("_text").to_pylist(), length)
        start, document = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (starts, sizes) in enumerate(zip(batch.column("starts").to_pylist(), batch.column("sizes").to_pylist())):
            if starts:
                start.append(s.begins[i] + _each(*_places(starts, sizes)))
                document.append(np.full(len(start[-1]), i))
        start, document = np.concatenate(start), np.concatenate(document)
        none = np.zeros(len(start), np.uint64)
        return (_hash(s.words, start, length, 4), _hash(s.words, start, length, 5), none, none, s.keys[document], start - s.begins[document],
                np.ones(len(start), np.int64))

    lists = [F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes")]
    with_key = docs.where("_key is not null").select("_key", "_text")
    found = stored(_exchange(with_key, anchors, parts, "_text"), "anchors")
    drop_used_shuffles(docs.sparkSession)
    unsettled = found.where(F.col("state") == OPEN).groupBy("doc_id").agg(*lists)
    # Both joins are outer joins by the same key, so that Spark can use one exchange of the texts for both.
    single = _exchange(docs.join(unsettled, F.col("_key") == F.col("doc_id"), "left"), strings, parts, "_text")
    places = found.unionByName(single).where(F.col("state") == KNOWN).groupBy("doc_id").agg(*lists)
    return docs.join(places, F.col("_key") == F.col("doc_id"), "left").drop("doc_id")


def _cut(data: bytes, starts: list[bytes] | None, sizes: list[bytes] | None, length: int) -> tuple[bytes, int]:
    """What is left of a text, and the number of removed runs."""
    if not starts:
        return data, 0
    start, size = _places(starts, sizes)
    change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + size + length - 1, minlength=len(data) + 1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", keep_text: bool = True,
                   parts: int | None = None) -> DataFrame:
    """``docs`` with ``text`` cut, and ``n_bytes`` (before), ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the rest's bytes).

    Null texts count as empty.  A cut through a character leaves bytes that
    are no text; they are left out of ``text`` but count in the digest.  Keys
    must be unique whole numbers; rows with a null key stay as they are and are not compared.
    ``keep_text=False`` leaves the texts out of the result.  ``parts``: into how
    many groups the exchanged hashes are divided (by default as many as the
    size of the texts needs).
    """
    if not 49 <= length <= 52:
        raise ValueError("length must be 49 to 52 bytes")
    made = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
            StructField("kept_sha256", StringType())]
    kept = [c for c in docs.columns if (keep_text or c != text) and c not in {f.name for f in made}]
    schema = StructType([*(docs.schema[c] for c in kept), *made])
    parts = parts or (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES + 1
    others = [c for c in kept if c not in (key, text)]
    joined = _with_places(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), *others), length, parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            rest, sizes, spans = [], [], []
            for t, starts, ranges in zip(*(batch.column(c).to_pylist() for c in ("_text", "starts", "sizes"))):
                data = (t or "").encode()
                cut, n = _cut(data, starts, ranges, length)
                rest.append(cut)
                sizes.append(len(data))
                spans.append(n)
            columns = {c: batch.column({key: "_key"}.get(c, c)) for c in kept if c != text}
            if keep_text:
                columns[text] = pa.array([r.decode("utf-8", "ignore") for r in rest], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(columns[c] for c in kept), pa.array(sizes, pa.int64()), pa.array([n - len(r) for n, r in zip(sizes, rest)], pa.int64()),
                 pa.array(spans, pa.int64()), pa.array([hashlib.sha256(r).hexdigest() for r in rest])], names=schema.names)

    return joined.mapInArrow(run, schema)
