"""Find passwords, keys and tokens in texts.

Most texts hold no secret, and most rules need some fixed letters.  So each
rule's expression is first turned into a condition on trigrams (three bytes in
a row) that every match must meet, such as "akia" or the letters of one of a
few keywords.  An inverted index says which texts of a slice hold which of
these trigrams; the postings are intersected, and only the texts left over are
searched with the expression itself.  Rules without a necessary trigram search
all texts.

The index lives next to the texts it covers, in the task that reads them, so
nothing is exchanged between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _parser as expressions  # the standard library's own reading of an expression

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from loanbook.llm.words import slices

MOST_STRINGS = 64  # alternatives followed at once; beyond, the parts are looked at one by one
SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret if its last group has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0


# The first three are broad; the others are formats of well-known services.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 12),
    Rule("access", r"(AKIA[A-Z0-9]+)", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _strings(part) -> set[str] | None:
    """All strings that a part of an expression can match, if they are few."""
    kind, value = part
    name = str(kind)
    if name == "LITERAL":
        return {chr(value)}
    if name == "AT":
        return {""}
    if name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v) for _, v in value}
    if name == "SUBPATTERN":
        return _joined(value[-1])
    if name == "BRANCH":
        options = [_joined(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if name in ("MAX_REPEAT", "MIN_REPEAT") and value[1] == 1:
        once = _joined(value[2])
        return once and (once if value[0] else once | {""})
    return None


def _joined(parts) -> set[str] | None:
    whole = {""}
    for part in parts:
        strings = _strings(part)
        if strings is None or len(whole) * len(strings) > MOST_STRINGS:
            return None
        whole = {a + b for a, b in product(whole, strings)}
    return whole


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """What the trigrams of a match must fulfil: of every inner list, all trigrams of one set are there.

    Trigrams are in lower case.  An empty list says nothing, so every text must be searched.
    """
    query: list[list[frozenset[bytes]]] = []

    def require(strings: set[str]) -> None:
        texts = [s.encode().lower() for s in strings]
        if min(map(len, texts)) >= 3:
            sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            query.append([s for s in sets if not any(other < s for other in sets)])

    def follow(parts) -> None:
        run = {""}
        for part in parts:
            strings = _strings(part)
            if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
                run = {a + b for a, b in product(run, strings)}
                continue
            require(run)
            run = strings if strings is not None else {""}
            kind, value = part
            if strings is None and str(kind) == "SUBPATTERN":
                follow(value[-1])
            elif strings is None and str(kind) in ("MAX_REPEAT", "MIN_REPEAT") and value[0]:
                follow(value[2])
        require(run)

    follow(expressions.parse(pattern))
    return query


class _Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(order, rule.kind, re.compile(rule.pattern), rule.least, trigram_query(rule.pattern)) for order, rule in enumerate(rules)]
        needed = sorted({t for *_, query in self.rules for sets in query for s in sets for t in s})
        self.row = {t: i for i, t in enumerate(needed)}
        self.number = np.zeros(1 << 24, np.uint16)  # of each needed trigram, from 1
        self.number[[int.from_bytes(t) for t in needed]] = np.arange(1, len(needed) + 1)

    def postings(self, texts: list[str]) -> np.ndarray:
        """For each needed trigram, which texts hold it."""
        data = [t.encode().lower() for t in texts]
        codes = np.frombuffer(b"".join(data) + b"\0\0", np.uint8).astype(np.uint32)
        number = self.number[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
        at = np.flatnonzero(number)
        held = np.zeros((len(self.row), len(texts)), bool)
        held[number[at] - 1, np.searchsorted(np.cumsum([len(d) for d in data]), at, side="right")] = True
        return held

    def scan(self, texts: list[str]) -> list[list[dict]]:
        held = self.postings(texts)
        found: list[list[tuple]] = [[] for _ in texts]
        for order, kind, pattern, least, query in self.rules:
            likely = np.ones(len(texts), bool)
            for sets in query:
                likely &= np.logical_or.reduce([held[[self.row[t] for t in s]].all(axis=0) for s in sets])
            for i in np.flatnonzero(likely):
                found[i] += [(m.start(), order, kind, m.end()) for m in pattern.finditer(texts[i]) if len(m[pattern.groups]) >= least]
        return [[{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(spans)] for spans in found]


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive, in characters) of each, by start, then in the order of the rules.

    Matches of one rule do not overlap; those of different rules may.  A null
    or empty text has none.  A column ``secrets`` of the input is replaced.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    schema = StructType([*(docs.schema[c] for c in kept), StructField("secrets", ArrayType(SPAN))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, text):
            spans = scanner.scan([t or "" for t in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(spans, kind)], names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema)
