"""The six reporting marts and the building blocks they share.

All marts are loan-level.  Every function takes the source tables and a
:class:`~loanbook.config.ReportConfig` and returns a lazy DataFrame;
``loanbook.plans.jobs`` writes them as tables.

Client status is ranked over all eligible loans of all dates before any
period filter, so a loan has one status in every mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.config import ReportConfig
from loanbook.functions import rules
from loanbook.operators import temporal
from loanbook.operators.sequence import eligible_loans, with_client_status
from loanbook.sources.tables import LoanTables

DISBURSEMENT_COLUMNS = ["customer_id", "loan_id", "product_id", "amount", "term_months",
                        "disbursed_on", "closed_same_day", "client_status",
                        "originating_officer", "branch_id", "office_id"]
PORTFOLIO_COLUMNS = ["customer_id", "loan_id", "product_id", "snapshot_date", "principal",
                     "interest", "dpd", "client_status", "repayment_status", "officer_name",
                     "officer_role", "branch_id", "office_id"]
RESERVE_COLUMNS = ["customer_id", "loan_id", "product_id", "disbursed_on", "reserve_type_name",
                   "reserve_category", "principal_reserve", "interest_reserve",
                   "reserve_reason", "reserve_date", "client_status", "branch_id", "office_id"]
FPD_COLUMNS = ["customer_id", "loan_id", "product_id", "disbursed_on", "branch_id",
               "office_id", "first_due_date", "is_fpd", "client_status"]
VINTAGE_COLUMNS = ["customer_id", "loan_id", "product_id", "disbursed_on", "cohort_month",
                   "amount", "snapshot_date", "mob", "principal", "dpd", "overdue_principal",
                   "client_status", "branch_id", "office_id"]
ROLL_RATE_COLUMNS = ["loan_id", "product_id", "previous_bucket", "current_bucket",
                     "principal", "snapshot_date", "branch_id", "office_id", "client_status"]
BOOK_COLUMNS = ["loan_key", "loan_id", "snapshot_date", "valid_from", "valid_to",
                "principal", "interest", "dpd", "principal_dpd"]


def in_period(c: str, cfg: ReportConfig):
    return (F.col(c) >= F.lit(cfg.start)) & (F.col(c) < F.lit(cfg.end))


def loans_with_status(t: LoanTables, cfg: ReportConfig) -> DataFrame:
    """Eligible loans of all dates with their client status.

    When a run has already materialised this table (``t.status``, see
    :func:`loanbook.plans.jobs.refresh_all_marts`) it is reused, so every mart
    of the run reads one and the same status per loan.
    """
    shared = getattr(t, "status", None)
    if shared is not None:
        return shared
    return with_client_status(eligible_loans(t.loans, cfg.excluded_products))


# --------------------------------------------------------------------------- disbursements
def disbursements(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every eligible loan paid out in the period, with client status and a
    same-day-closure flag (such loans stay in the mart)."""
    loans = loans_with_status(t, cfg).where(in_period("disbursed_on", cfg))
    return loans.select(
        *[F.col(c) for c in DISBURSEMENT_COLUMNS[:6]],
        rules.closed_same_day().alias("closed_same_day"),
        "client_status", "originating_officer", "branch_id", "office_id")


# --------------------------------------------------------------------------- month-end book
def month_end_book(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                   loan_columns: list[str] | None = None, month_ends: str = "period") -> DataFrame:
    """Every eligible loan's state at each month end of the period.

    Per loan and month end, the first covering state in state order.  The
    states are sampled before they meet the loans, so the join only sees at
    most one row per loan and month end.  ``loan_columns`` adds columns
    from the loan master (``client_status`` included on request);
    ``month_ends="with_previous"`` also samples the month end before the
    period, as transition reports need.
    """
    first = cfg.roll_rate_month_ends[0] if month_ends == "with_previous" else cfg.first_month_end
    sample = temporal.sample_states(t.loan_states, "month_end", first, cfg.last_month_end)
    extra = list(loan_columns or [])
    if "client_status" in extra:
        loans = loans_with_status(t, cfg)
    else:
        loans = eligible_loans(t.loans, cfg.excluded_products)
    loans = loans.select("loan_key", F.col("loan_id").alias("_loan_id"),
                         *[c for c in extra if c != "loan_id"])
    book = sample.drop("loan_id").join(loans, "loan_key")
    return book.select("loan_key", F.col("_loan_id").alias("loan_id"), *BOOK_COLUMNS[2:],
                       *[c for c in extra if c != "loan_id"])


def daily_book(t: LoanTables, cfg: ReportConfig = ReportConfig(), tasks: int | None = None) -> DataFrame:
    """Every eligible loan's state on every day of the period.

    The history is first compacted to one state per loan and start day (the
    answer on any day is unchanged).  States then meet by loan and month, and
    days are only told apart after the last exchange, so what is exchanged
    does not grow with the number of days.  With ``tasks`` the rows come in so
    many parts, in the order of their months.
    """
    compact = temporal.compact_states(t.loan_states, count_as=None)
    months = temporal.states_by_month(compact, cfg.start, cfg.last_month_end, ["principal", "interest", "dpd", "principal_dpd"])
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key", "loan_id", "branch_id")
    months = months.join(loans, "loan_key")
    if tasks:
        months = months.repartitionByRange(tasks, "month", "loan_key")
    return temporal.each_day(months, cfg.start, cfg.last_month_end).select(
        "loan_id", "snapshot_date", "branch_id", "state.principal", "state.interest", "state.dpd", "state.principal_dpd")


# --------------------------------------------------------------------------- portfolio
def portfolio_snapshots(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per eligible loan and state start day in the period.

    Of the states starting that day the first in state order gives the
    balances; the responsible employee is the assignment active that day
    (closed interval, open end) with the latest start.
    """
    states = t.loan_states.where(in_period("valid_from", cfg))
    starts = temporal.compact_states(states, count_as=None).withColumnRenamed("valid_from", "snapshot_date")
    loans = loans_with_status(t, cfg).select(
        "loan_key", "loan_id", "customer_id", "product_id", "amount", "client_status",
        "branch_id", "office_id")
    # The loans' columns come last: facts and assignments then meet as narrow rows.
    facts = starts.select("loan_key", "snapshot_date", "principal", "interest", "dpd")
    with_officer = temporal.assignment_as_of(facts, t.officer_assignments, "snapshot_date",
                                             cfg.start, cfg.last_month_end)
    users = t.users.select("user_key", F.col("full_name").alias("officer_name"))
    out = with_officer.join(loans, "loan_key").join(users, "user_key", "left")
    return out.select(
        "customer_id", "loan_id", "product_id", "snapshot_date", "principal", "interest", "dpd",
        "client_status", rules.repayment_status().alias("repayment_status"), "officer_name",
        F.when(F.col("user_key").isNotNull(), rules.officer_role()).alias("officer_role"),
        "branch_id", "office_id")


# --------------------------------------------------------------------------- reserves
def loan_reserves(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                  reserves: DataFrame | None = None) -> DataFrame:
    """Every reserve record dated in the period for an eligible loan, as stored
    (repeats and recalculations are all kept)."""
    src = (reserves if reserves is not None else t.reserves).where(in_period("reserve_date", cfg))
    loans = loans_with_status(t, cfg).select(
        "loan_key", "customer_id", "product_id", "disbursed_on", "client_status", "branch_id", "office_id")
    out = src.join(loans, "loan_key")
    return out.select(
        "customer_id", "loan_id", "product_id", "disbursed_on", "reserve_type_name",
        rules.reserve_category("reserve_type_id", cfg.classified_types).alias("reserve_category"),
        "principal_reserve", "interest_reserve", "reserve_reason", "reserve_date",
        "client_status", "branch_id", "office_id")


# --------------------------------------------------------------------------- first payment default
def first_due_dates(schedule: DataFrame) -> DataFrame:
    """Earliest non-NULL due day per loan over all schedule versions, and the
    number of distinct due days."""
    return (schedule.where(F.col("pay_date").isNotNull())
            .groupBy("loan_key")
            .agg(F.min("pay_date").alias("first_due_date"),
                 F.count_distinct("pay_date").alias("instalments")))


def first_overdue_start(t: LoanTables, due: DataFrame, max_days: int) -> DataFrame:
    """Per loan of ``due``: the first day within ``max_days`` after its first
    due date on which an overdue state (dpd > 0) starts.

    Overdue starts are reduced to distinct (loan, day) pairs before the
    join, so a loan restated many times a day contributes one row per day.
    """
    starts = (t.loan_states.where((F.col("dpd") > 0) & F.col("valid_from").isNotNull())
              .select("loan_key", "valid_from").distinct())
    d = due.select("loan_key", "first_due_date")
    hits = d.join(starts, "loan_key").where(
        (F.col("valid_from") > F.col("first_due_date"))
        & (F.col("valid_from") <= F.date_add(F.col("first_due_date"), max_days)))
    return hits.groupBy("loan_key").agg(F.min("valid_from").alias("first_overdue_start"))


def watched_loans(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Eligible loans disbursed in the period that have a first due date, whose first payment is judged."""
    loans = eligible_loans(t.loans, cfg.excluded_products).where(in_period("disbursed_on", cfg))
    return loans.join(first_due_dates(t.payment_schedule), "loan_key").select("loan_key", "loan_id", "branch_id", "first_due_date")


def _fpd_base(t: LoanTables, cfg: ReportConfig, max_days: int) -> DataFrame:
    loans = loans_with_status(t, cfg).where(in_period("disbursed_on", cfg))
    due = loans.join(first_due_dates(t.payment_schedule).drop("instalments"), "loan_key")
    return due.join(first_overdue_start(t, due, max_days), "loan_key", "left")


def _defaulted_within(days: int):
    return F.coalesce(F.col("first_overdue_start") <= F.date_add(F.col("first_due_date"), days),
                      F.lit(False))


def first_payment_default(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Scheduled eligible loans disbursed in the period, flagged when an overdue
    state starts 1 to ``fpd_days`` days after the first due date.  Loans whose
    window lies in the future are not flagged."""
    base = _fpd_base(t, cfg, cfg.fpd_days)
    return base.select("customer_id", "loan_id", "product_id", "disbursed_on", "branch_id",
                       "office_id", "first_due_date", _defaulted_within(cfg.fpd_days).alias("is_fpd"),
                       "client_status")


def first_payment_default_bands(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                                bands: tuple[int, ...] = (15, 30, 60)) -> DataFrame:
    """Early-default flags over several windows after the first due date."""
    base = _fpd_base(t, cfg, max(bands))
    return base.select("loan_id", "first_due_date",
                       *[_defaulted_within(n).alias(f"default_{n}") for n in bands])


# --------------------------------------------------------------------------- vintage
def expand_months(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Each eligible loan disbursed in the period at every month end from its
    disbursement month to the period's end, with months on book."""
    loans = eligible_loans(t.loans, cfg.excluded_products).where(in_period("disbursed_on", cfg))
    return _month_grid(loans, cfg).select("loan_id", "cohort_month", "snapshot_date", "mob")


def _month_grid(loans: DataFrame, cfg: ReportConfig) -> DataFrame:
    ends = temporal.covered_month_ends(F.col("disbursed_on"), F.lit(None).cast("date"),
                                       cfg.first_month_end, cfg.last_month_end)
    return (loans.withColumn("snapshot_date", F.explode(ends))
            .withColumn("cohort_month", F.trunc("disbursed_on", "month"))
            .withColumn("mob", rules.months_on_book("disbursed_on", "snapshot_date")))


def vintage(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Each eligible loan disbursed in the period observed at every month end
    from its disbursement month on, closed or not.

    The state at month end ``m`` is the first in state order among states
    with ``disbursed_on <= valid_from <= m`` that are still open after ``m``.
    Because state order ranks the latest start first, that is the first
    covering state with a start date, kept only if it starts on or after
    disbursement -- so the history is sampled once, before the join.
    """
    loans = loans_with_status(t, cfg).where(in_period("disbursed_on", cfg))
    grid = _month_grid(loans, cfg)
    sample = temporal.sample_states(t.loan_states, "month_end", cfg.first_month_end,
                                    cfg.last_month_end, require_start=True,
                                    payload=["valid_from", "principal", "dpd"])
    out = grid.join(sample, ["loan_key", "snapshot_date"], "left")
    ok = F.col("valid_from") >= F.col("disbursed_on")
    principal = F.when(ok, F.col("principal"))
    dpd = F.when(ok, F.col("dpd"))
    overdue = F.when(dpd > 0, principal).otherwise(F.lit(0)).cast("decimal(18,2)")
    return out.select(
        "customer_id", "loan_id", "product_id", "disbursed_on", "cohort_month", "amount",
        "snapshot_date", "mob", principal.alias("principal"), dpd.alias("dpd"),
        overdue.alias("overdue_principal"), "client_status", "branch_id", "office_id")


# --------------------------------------------------------------------------- roll rate
def roll_rate(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Arrears-bucket transitions of each eligible loan between consecutive month ends.

    States are sampled at the period's month ends plus the one before; a row
    needs a chosen state at both ends of the pair.  Buckets use principal DPD.
    """
    ends = cfg.roll_rate_month_ends
    sample = temporal.sample_states(t.loan_states, "month_end", ends[0], ends[-1],
                                    payload=["loan_id", "principal", "principal_dpd"])
    w = Window.partitionBy("loan_key").orderBy("snapshot_date")
    bucketed = sample.withColumn("bucket", rules.dpd_bucket("principal_dpd"))
    paired = (bucketed
              .withColumn("_prev_date", F.lag("snapshot_date").over(w))
              .withColumn("previous_bucket", F.lag("bucket").over(w))
              .where(rules.consecutive_months("_prev_date", "snapshot_date")))
    loans = loans_with_status(t, cfg).select(
        "loan_key", "product_id", "branch_id", "office_id", "client_status")
    return paired.join(loans, "loan_key").select(
        "loan_id", "product_id", "previous_bucket", F.col("bucket").alias("current_bucket"),
        "principal", "snapshot_date", "branch_id", "office_id", "client_status")
