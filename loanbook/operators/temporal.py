"""Point-in-time and interval operators over validity ranges.

State history is held as half-open ``[valid_from, valid_to)`` ranges with
NULL meaning unbounded; officer assignments as closed ``[start_date,
end_date]`` periods with a NULL (open) end.  Sampling a history at a set of
dates never uses a keyless range join: each range is expanded, map side,
into the calendar dates it covers (at most the calendar's length), and the
competing candidates per loan and date are then reduced by a partial
aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import ordering
from loanbook.functions.rules import active_on, covers
from loanbook.operators.topn import first_per_group

STATE_VALUES = ["valid_from", "valid_to", "principal", "interest", "dpd", "principal_dpd"]
STATE_COLUMNS = ["loan_key", "loan_id", *STATE_VALUES, "loaded_at"]

def _one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def covered_month_ends(lo_incl: Column, hi_incl: Column, first: dt.date, last: dt.date) -> Column:
    """Array of the month ends in ``[first, last]`` that fall in ``[lo_incl, hi_incl]``.

    NULL bounds are unbounded.  The sequence is guarded so an inverted or
    empty range yields an empty array rather than a reversed sequence.
    """
    lo = F.greatest(F.coalesce(lo_incl, F.lit(first)), F.lit(first))
    hi = F.least(F.coalesce(hi_incl, F.lit(last)), F.lit(last))
    start, stop = F.trunc(lo, "month"), F.trunc(hi, "month")
    months = F.when(start <= stop, F.sequence(start, stop, _one_month()))
    ends = F.transform(months, lambda m: F.last_day(m))
    return F.filter(ends, lambda e: (e >= lo) & (e <= hi))


def covered_days(lo_incl: Column, hi_incl: Column, first: dt.date, last: dt.date) -> Column:
    """Array of the days in ``[first, last]`` that fall in ``[lo_incl, hi_incl]``."""
    lo = F.greatest(F.coalesce(lo_incl, F.lit(first)), F.lit(first))
    hi = F.least(F.coalesce(hi_incl, F.lit(last)), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi))


def state_last_day(valid_to: Column) -> Column:
    """Last day a half-open state holds (NULL when open-ended)."""
    return F.date_sub(valid_to, 1)


def sample_states(states: DataFrame, dates: str, first: dt.date, last: dt.date,
                  require_start: bool = False, payload: Sequence[str] | None = None,
                  known: Column | None = None) -> DataFrame:
    """The first state in state order covering each sampled date, per loan.

    ``dates`` is ``"month_end"`` (every month end in ``[first, last]``) or
    ``"day"`` (every day).  Returns ``loan_key, snapshot_date`` plus the
    payload columns (by default ``loan_id`` and the six state values).  With
    ``require_start`` states without a start date are ignored.  ``known`` is a
    condition on a state and its ``snapshot_date`` that must hold for the
    state to be considered at all.
    """
    payload = list(payload or ["loan_id", *STATE_VALUES])
    src = states.where(F.col("valid_from").isNotNull()) if require_start else states
    lo, hi = F.col("valid_from"), state_last_day(F.col("valid_to"))
    expand = covered_month_ends if dates == "month_end" else covered_days
    points = src.withColumn("snapshot_date", F.explode(expand(lo, hi, first, last)))
    if known is not None:
        points = points.where(known)
    return first_per_group(points, ["loan_key", "snapshot_date"], ordering.state_order(), payload)


def states_by_month(compact: DataFrame, first: dt.date, last: dt.date, payload: Sequence[str]) -> DataFrame:
    """``loan_key``, ``month`` (its first day) and ``states``: those that hold on a day of the month in ``[first, last]``.

    For a compacted history, whose loans have one state per start day: a
    month then holds at most that many.  Rows are kept together by loan.
    """
    lo = F.greatest(F.coalesce(F.col("valid_from"), F.lit(first)), F.lit(first))
    hi = F.least(F.coalesce(state_last_day(F.col("valid_to")), F.lit(last)), F.lit(last))
    months = F.when(lo <= hi, F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), _one_month()))
    pieces = compact.select("loan_key", F.explode(months).alias("month"), F.struct("valid_from", "valid_to", *payload).alias("state"))
    return pieces.repartition("loan_key").groupBy("loan_key", "month").agg(F.collect_list("state").alias("states"))


def each_day(months: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of :func:`states_by_month` for each day that a state covers: ``snapshot_date`` and ``state``, the one that started last."""
    days = F.sequence(F.greatest("month", F.lit(first)), F.least(F.last_day("month"), F.lit(last)))
    # Start days differ, so the greatest struct is the first in state order.
    on_day = F.transform(days, lambda d: F.struct(d.alias("snapshot_date"), F.array_max(
        F.filter("states", lambda s: covers(s["valid_from"], s["valid_to"], d))).alias("state")))
    rest = [c for c in months.columns if c not in ("month", "states")]
    return months.select(*rest, F.inline(on_day)).where(F.col("state").isNotNull())


def compact_states(states: DataFrame, count_as: str | None = "versions") -> DataFrame:
    """One state per loan and start day: the first in state order, with the
    number of rows it stands for.  Sampling a compacted history at any date
    gives the same answer as sampling the raw one."""
    return first_per_group(states, ["loan_key", "valid_from"], ordering.state_order(),
                           ["loan_id", "valid_to", "principal", "interest", "dpd",
                            "principal_dpd", "loaded_at"], count_as=count_as)


ASSIGNMENT_PAYLOAD = ["user_key", "officer_type_id", "start_date", "end_date"]


def assignment_on_day(assignments: DataFrame, day: dt.date) -> DataFrame:
    """The responsible assignment per loan on one day (latest start wins)."""
    active = assignments.where(active_on("start_date", "end_date", F.lit(day)))
    return first_per_group(active, ["loan_key"], ordering.assignment_order(), ASSIGNMENT_PAYLOAD)


def assignment_at_month_ends(assignments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The responsible assignment per loan at every month end in ``[first, last]``.

    Each closed period expands to the month ends it contains, so the lookup
    needs no range join.
    """
    points = assignments.withColumn(
        "snapshot_date",
        F.explode(covered_month_ends(F.col("start_date"), F.col("end_date"), first, last)))
    return first_per_group(points, ["loan_key", "snapshot_date"], ordering.assignment_order(),
                           ASSIGNMENT_PAYLOAD)


def assignment_as_of(facts: DataFrame, assignments: DataFrame, day_col: str,
                     first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Left point-in-time lookup of the responsible assignment for each fact row.

    ``facts`` must be unique on ``(loan_key, day_col)``.  The join is an
    equi-join on ``loan_key`` with the closed-interval test as a residual
    condition; assignments that end before ``first`` or start after
    ``last`` are dropped before the shuffle.  Candidates are reduced to one
    per fact by a partial aggregate, then attached with a left join on the
    fact key, so facts without an assignment keep NULLs.
    """
    a = assignments.select("loan_key", *ASSIGNMENT_PAYLOAD).dropDuplicates()
    if first is not None:
        a = a.where(F.col("end_date").isNull() | (F.col("end_date") >= F.lit(first)))
    if last is not None:
        a = a.where(F.col("start_date") <= F.lit(last))
    keys = facts.select("loan_key", day_col).alias("f")
    cand = keys.join(a.alias("a"), (F.col("f.loan_key") == F.col("a.loan_key"))
                     & active_on(F.col("a.start_date"), F.col("a.end_date"), F.col(f"f.{day_col}")))
    cand = cand.select(F.col("f.loan_key").alias("loan_key"), F.col(f"f.{day_col}").alias(day_col),
                       *[F.col(f"a.{c}").alias(c) for c in ASSIGNMENT_PAYLOAD])
    best = first_per_group(cand, ["loan_key", day_col], ordering.assignment_order(),
                           ASSIGNMENT_PAYLOAD)
    return facts.join(best, ["loan_key", day_col], "left")


__all__ = [
    "STATE_COLUMNS", "STATE_VALUES", "assignment_as_of", "assignment_at_month_ends",
    "assignment_on_day", "compact_states", "covered_days", "covered_month_ends", "covers",
    "each_day", "month_calendar", "sample_states", "states_by_month",
]


def month_calendar(spark, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month from ``first``'s month to ``last``'s, both included,
    with ``month_start`` and ``month_end``."""
    start = F.trunc(F.lit(first), "month")
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    months = spark.range(max(n, 0)).select(F.add_months(start, F.col("id").cast("int")).alias("month_start"))
    return months.select("month_start", F.last_day("month_start").alias("month_end"))
