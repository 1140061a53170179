"""Who is responsible on every day, from overlapping assignments, in one ordered pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

OPEN = 1 << 31  # a day after all others: the end of an assignment that is still open
COLUMNS = ["loan_key", "start_date", "end_date", "user_key", "officer_type_id"]
PERIODS = "loan_key long, segment_from date, segment_to date, user_key long, officer_type_id int"


def _periods(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(loan, first day, last day, user, type) of each period, from the assignments of loan after loan by start.

    The active assignments wait in a heap, the responsible one first: latest
    start, then smallest user, then smallest type, none last.  Those that have
    ended are removed when they come first, so each is touched twice.
    """
    for loan, own in groupby(rows, itemgetter(0)):
        active, day, period = [], 0, None
        for _, start, end, user, kind in chain(own, [(loan, OPEN + 1, OPEN, None, None)]):
            while active and day < start:
                *_, last, who = active[0]
                if last < day:
                    heappop(active)
                    continue
                until = min(last, start - 1)
                if period and period[2] == day - 1 and period[3:] == who:
                    period = (loan, period[1], until, *who)
                else:
                    if period:
                        yield period
                    period = (loan, day, until, *who)
                day = until + 1
            day = start
            if user is not None:
                heappush(active, (-start, user, kind is None, kind or 0, -(OPEN if end is None else end), OPEN if end is None else end, (user, kind)))
        if period:
            yield period


def responsible_periods(assignments: DataFrame) -> DataFrame:
    """``loan_key``, ``segment_from``, ``segment_to`` (null while open), ``user_key`` and ``officer_type_id``.

    Rows pass in the order of their start, so a loan with very many assignments
    takes time in proportion to them, and memory for those active at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.cast(pa.int32()).to_pylist() if pa.types.is_date(c.type) else c.to_pylist() for c in batch.columns))

        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        names = ["loan_key", "segment_from", "segment_to", "user_key", "officer_type_id"]

        def batch(periods: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array([None if v == OPEN else v for v in c] if i == 2 else c, t) for i, (c, t) in enumerate(zip(zip(*periods), types))]
            return pa.RecordBatch.from_arrays([c.cast(pa.date32()) if i in (1, 2) else c for i, c in enumerate(columns)], names=names)

        found = []
        for period in _periods(rows()):
            found.append(period)
            if len(found) == 10_000:
                yield batch(found)
                found = []
        if found:
            yield batch(found)

    ordered = assignments.select(*COLUMNS).distinct().repartition("loan_key").sortWithinPartitions("loan_key", "start_date")
    return ordered.mapInArrow(run, PERIODS)
