"""Data-quality checks and history clean-up of the source tables.

These jobs run before the marts: they quarantine rows that break key rules,
remove exact repeats, collapse restated history, keep the latest version of
recalculated records and report defects (overlaps, gaps, orphans, late
loads) that make point-in-time answers ambiguous.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.functions import ordering, rules
from loanbook.operators import temporal
from loanbook.operators.sweep import responsible_periods
from loanbook.operators.topn import first_per_group, first_per_group_sorted

def _low() -> Column:
    """Stand-in for an unbounded start; below any real day."""
    return F.lit("0001-01-01").cast("date")


def _high() -> Column:
    """Stand-in for an unbounded end; above any real day."""
    return F.lit("9999-12-31").cast("date")


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the reasons whose condition holds (NULL counts as not broken)."""
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for c, r in checks])
    return F.filter(arr, lambda x: x.isNotNull())


# --------------------------------------------------------------------------- key validation
def loan_key_violations(loans: DataFrame) -> DataFrame:
    """Each loans row with each key rule it breaks: ``null_key``, ``repeated_key``
    (the key is on several rows) and ``loan_id_conflict`` (NULL loan_id, or one
    loan_id on rows with different keys).  Keys are counted with partial
    aggregates and attached by equi-joins."""
    repeated = (loans.where(F.col("loan_key").isNotNull()).groupBy("loan_key")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select("loan_key", F.lit(True).alias("_repeated")))
    by_id = (loans.where(F.col("loan_id").isNotNull()).groupBy("loan_id")
             .agg(F.min("loan_key").alias("_lo"), F.max("loan_key").alias("_hi"),
                  F.count(F.lit(1)).alias("_rows"), F.count("loan_key").alias("_keyed")))
    conflicts = by_id.where((F.col("_lo") != F.col("_hi"))
                            | ((F.col("_keyed") > 0) & (F.col("_keyed") < F.col("_rows"))))
    conflicts = conflicts.select("loan_id", F.lit(True).alias("_conflict"))
    rows = loans.join(repeated, "loan_key", "left").join(conflicts, "loan_id", "left")
    reasons = _reasons((F.col("loan_key").isNull(), "null_key"),
                       (F.col("_repeated"), "repeated_key"),
                       (F.col("loan_id").isNull() | F.col("_conflict"), "loan_id_conflict"))
    return rows.withColumn("_reasons", reasons)


def validate_loans(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantine rows with ``loan_key, loan_id, reason``)."""
    checked = loan_key_violations(loans)
    clean = checked.where(F.size("_reasons") == 0).select(*loans.columns)
    quarantine = checked.select("loan_key", "loan_id", F.explode("_reasons").alias("reason"))
    return clean, quarantine


def assert_loan_keys(loans: DataFrame) -> None:
    """Stop unless every loan has a key of its own and one loan_id per key.

    One aggregation job; raises ``ValueError`` naming the broken rules.
    """
    _, quarantine = validate_loans(loans.select("loan_key", "loan_id"))
    broken = quarantine.groupBy("reason").count().collect()
    if broken:
        raise ValueError("loan key rules broken: " + ", ".join(f"{r['reason']}={r['count']}" for r in broken))


def validate_loan_states(states: DataFrame, loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean state rows, quarantined rows with ``reason``).

    Rules: ``unknown_loan``, ``loan_id_mismatch``, ``null_start``,
    ``empty_range``.  Negative or NULL DPD is kept: the marts define how it
    counts.  Repeated input rows stay repeated on both sides.
    """
    master = loans.select("loan_key", F.col("loan_id").alias("_master_id"), F.lit(True).alias("_known"))
    rows = states.join(master, "loan_key", "left")
    reasons = _reasons(
        (F.col("_known").isNull(), "unknown_loan"),
        (F.col("_known") & ~F.col("loan_id").eqNullSafe(F.col("_master_id")), "loan_id_mismatch"),
        (F.col("valid_from").isNull(), "null_start"),
        (F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")), "empty_range"))
    checked = rows.withColumn("_reasons", reasons)
    clean = checked.where(F.size("_reasons") == 0).select(*states.columns)
    quarantine = checked.select(*states.columns, F.explode("_reasons").alias("reason"))
    return clean, quarantine


# --------------------------------------------------------------------------- state history
def dedupe_states(states: DataFrame) -> DataFrame:
    """One copy of each distinct state row (all nine columns, NULLs equal)."""
    return states.distinct()


def overlapping_states(states: DataFrame) -> DataFrame:
    """Distinct non-empty ranges of a loan that share a day with another of its ranges.

    For a range [a, b) the overlapping others number
    ``#(starts < b) - #(ends <= a) - 1``.  Starts and ends are counted per
    loan and day (partial aggregates), turned into running counts by a
    window over a loan's distinct days -- bounded by the calendar, however
    often the loan was restated -- and attached to each range by equi-joins
    on (loan, day).  No pairs of ranges are ever formed.
    """
    empty = F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    r = states.where(~empty).select("loan_key", "valid_from", "valid_to").distinct()
    r = r.select("*", F.coalesce(F.col("valid_from"), _low()).alias("_a"),
                 F.coalesce(F.col("valid_to"), _high()).alias("_b"))
    marks = (r.select("loan_key", F.col("_a").alias("_day"), F.lit(1).alias("_s"), F.lit(0).alias("_e"))
             .unionByName(r.select("loan_key", F.col("_b").alias("_day"), F.lit(0).alias("_s"), F.lit(1).alias("_e"))))
    per_day = marks.groupBy("loan_key", "_day").agg(F.sum("_s").alias("_starts"), F.sum("_e").alias("_ends"))
    w = Window.partitionBy("loan_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(
        "loan_key", "_day",
        F.sum("_ends").over(w).alias("_ends_upto"),
        (F.sum("_starts").over(w) - F.col("_starts")).alias("_starts_before"))
    at_a = running.select("loan_key", F.col("_day").alias("_a"), "_ends_upto")
    at_b = running.select("loan_key", F.col("_day").alias("_b"), "_starts_before")
    counted = r.join(at_a, ["loan_key", "_a"]).join(at_b, ["loan_key", "_b"])
    other = (F.col("_starts_before") - F.col("_ends_upto") - 1).cast("bigint")
    return counted.select("loan_key", "valid_from", "valid_to", other.alias("other_ranges")).where(
        F.col("other_ranges") > 0)


def state_gaps(states: DataFrame) -> DataFrame:
    """Stretches of days inside a loan's history that no state covers.

    Ranges are first reduced to the latest end per start day (partial
    aggregate), then scanned in start order with the running maximum end;
    a start beyond everything seen so far opens a gap.
    """
    a = F.coalesce(F.col("valid_from"), _low())
    b = F.coalesce(F.col("valid_to"), _high())
    nonempty = states.where(~(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()
                              & (F.col("valid_to") <= F.col("valid_from"))))
    spans = nonempty.groupBy("loan_key", a.alias("_a")).agg(F.max(b).alias("_b"))
    w = Window.partitionBy("loan_key").orderBy("_a").rowsBetween(Window.unboundedPreceding, -1)
    scanned = spans.withColumn("_reach", F.max("_b").over(w))
    gaps = scanned.where(F.col("_reach").isNotNull() & (F.col("_a") > F.col("_reach")))
    return gaps.select("loan_key", F.col("_reach").alias("gap_from"), F.col("_a").alias("gap_to"),
                       F.datediff("_a", "_reach").alias("gap_days"))


def bitemporal_state_as_of(states: DataFrame, as_of: dt.date, known_at: dt.datetime) -> DataFrame:
    """Each loan's state on ``as_of`` as the warehouse knew it at ``known_at`` (UTC)."""
    known = states.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(rules.utc_micros(known_at))))
    picked = temporal.sample_states(known, "day", as_of, as_of)
    return picked.select("loan_key", "loan_id", *temporal.STATE_VALUES)


# --------------------------------------------------------------------------- versions
def reserve_version_sort() -> list[Column]:
    """Latest load first; then larger reserves, higher class, and names, reason
    and loan id ascending (NULL last) settle the remaining ties."""
    return [F.desc("loaded_at"), F.desc("principal_reserve"), F.desc("interest_reserve"),
            F.desc_nulls_last("reserve_type_id"), F.asc_nulls_last("reserve_type_name"),
            F.asc_nulls_last("reserve_reason"), F.asc_nulls_last("loan_id")]

RESERVE_COLUMNS = ["loan_key", "loan_id", "reserve_date", "reserve_type_id", "reserve_type_name",
                   "principal_reserve", "interest_reserve", "reserve_reason", "loaded_at"]


def latest_reserves(reserves: DataFrame) -> DataFrame:
    """The latest loaded version of each loan's reserve per month end."""
    return first_per_group_sorted(reserves.select(*RESERVE_COLUMNS), ["loan_key", "reserve_date"],
                                  reserve_version_sort())


def merge_latest_reserves(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` reserve rows into a current-version table."""
    rows = incoming.select(*RESERVE_COLUMNS)
    if current is not None:
        rows = current.select(*RESERVE_COLUMNS).unionByName(rows)
    return latest_reserves(rows)


SCHEDULE_COLUMNS = ["loan_key", "instalment_no", "pay_date", "amount_due", "loaded_at"]


def current_schedule(schedule: DataFrame) -> DataFrame:
    """The current version of each instalment (latest load wins)."""
    return first_per_group(schedule, ["loan_key", "instalment_no"], ordering.schedule_version_order(),
                           ["pay_date", "amount_due", "loaded_at"]).select(*SCHEDULE_COLUMNS)


def merge_current_schedule(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    rows = incoming.select(*SCHEDULE_COLUMNS)
    if current is not None:
        rows = current.select(*SCHEDULE_COLUMNS).unionByName(rows)
    return current_schedule(rows)


def restructured_loans(schedule: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans whose schedule was reissued with different due days for an instalment."""
    dated = schedule.where(F.col("pay_date").isNotNull())
    per_inst = dated.groupBy("loan_key", "instalment_no").agg(F.count_distinct("pay_date").alias("_days"))
    changed = per_inst.where(F.col("_days") >= 2).groupBy("loan_key").agg(
        F.count(F.lit(1)).alias("changed_instalments"))
    last = dated.groupBy("loan_key").agg(F.max("pay_date").alias("last_pay_date"))
    return (changed.join(last, "loan_key").join(loans.select("loan_key", "loan_id", "branch_id"), "loan_key")
            .select("loan_key", "loan_id", "branch_id", "changed_instalments", "last_pay_date"))


# --------------------------------------------------------------------------- referential checks
def _orphans(table: str, column: str, rows: DataFrame, master: DataFrame) -> DataFrame:
    per_value = rows.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    known = master.select(F.col(column).alias("_v")).distinct().withColumn("_known", F.lit(True))
    joined = per_value.join(known, "_v", "left")
    orphan = F.col("_v").isNull() | F.col("_known").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(F.col("_v").isNotNull() & F.col("_known").isNull(), F.lit(1))).alias("orphan_values"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def orphan_references(t) -> DataFrame:
    """Rows whose loan or employee reference has no master row, per table and column."""
    parts = [
        _orphans("loan_states", "loan_key", t.loan_states, t.loans),
        _orphans("payment_schedule", "loan_key", t.payment_schedule, t.loans),
        _orphans("officer_assignments", "loan_key", t.officer_assignments, t.loans),
        _orphans("reserves", "loan_key", t.reserves, t.loans),
        _orphans("officer_assignments", "user_key", t.officer_assignments, t.users),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(states: DataFrame, reserves: DataFrame, cutoff_days: int = 5) -> DataFrame:
    """Rows loaded after their business month was reported, per table and month."""
    s = states.where(F.col("valid_from").isNotNull()).select(
        F.lit("loan_states").alias("table_name"), F.col("valid_from").alias("_day"), "loaded_at")
    r = reserves.select(F.lit("reserves").alias("table_name"), F.col("reserve_date").alias("_day"), "loaded_at")
    rows = s.unionByName(r)
    delay = F.datediff(rules.utc_date("loaded_at"), F.last_day("_day"))
    return rows.groupBy("table_name", F.trunc("_day", "month").alias("business_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > cutoff_days, F.lit(1))).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"))


def reserve_type_name_check(reserves: DataFrame) -> DataFrame:
    """Class names per class code once case, spacing and Unicode form are ignored.

    Rows are counted per raw spelling first, so the name normaliser runs once
    per distinct spelling.
    """
    spellings = reserves.groupBy("reserve_type_id", "reserve_type_name").agg(F.count(F.lit(1)).alias("_n"))
    keyed = spellings.withColumn("name_key", rules.name_key(F.col("reserve_type_name")))
    return keyed.groupBy("reserve_type_id", "name_key").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count("reserve_type_name").alias("spellings"))


# --------------------------------------------------------------------------- officer history
def officer_responsibility_segments(assignments: DataFrame) -> DataFrame:
    """Disjoint periods of responsibility per loan, each as long as one employee holds it in one role.

    One pass over each loan's assignments in order of their start, see
    :func:`loanbook.operators.sweep.responsible_periods`.
    """
    periods = responsible_periods(assignments)
    return periods.select("loan_key", "segment_from", "segment_to", "user_key", "officer_type_id", rules.officer_role().alias("officer_role"))
