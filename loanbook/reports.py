"""Every report as a function of ``(spark, base)``.

``base`` is the folder holding the source tables as
``<base>/<table>.parquet``.  Each function returns the report as a
DataFrame.  Reports whose job is to publish a table write it under the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return
the written table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import ReportConfig
from loanbook.operators import sequence, temporal
from loanbook.plans import (borrowers, calibration, current_tables, display, forecast, jobs, marts, metrics, models, par_changes, quality,
                            repayments, standing)
from loanbook.sources import sinks
from loanbook.sources.tables import LoanTables, read_table
from loanbook.session import run_folder

CFG = ReportConfig()


def _tables(spark: SparkSession, base: str) -> LoanTables:
    return LoanTables(spark, base)


def _publish(spark: SparkSession, name: str, df: DataFrame, columns: list[str],
             partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table version and return it as read back."""
    table = f"{run_folder(spark, name)}/{name}"
    sinks.replace_table(df, table, partition_by)
    return sinks.read_current(spark, table, df.schema).select(*columns)


# --------------------------------------------------------------------------- building blocks
def eligible_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans with a reportable product; the base set of every mart."""
    return sequence.eligible_loans(_tables(spark, base).loans)


def loan_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Position of each eligible loan among its customer's, from 1 without gaps."""
    return sequence.loan_sequence(sequence.eligible_loans(_tables(spark, base).loans))


def month_end_book(spark: SparkSession, base: str) -> DataFrame:
    """Every eligible loan's state at each month end of the period."""
    return marts.month_end_book(_tables(spark, base), CFG)


def daily_book(spark: SparkSession, base: str) -> DataFrame:
    """The daily book, published partitioned by day.

    Each task writes the days of about a month, for as many loans as it can sort in memory.
    """
    t = _tables(spark, base)
    loans_a_task = 4_000_000 // 31
    df = marts.daily_book(t, CFG, tasks=len(CFG.month_ends) * (t.loans.count() // loans_a_task + 1))
    return _publish(spark, "daily_book", df, df.columns, ["snapshot_date"])


def expand_months(spark: SparkSession, base: str) -> DataFrame:
    """Each eligible loan disbursed in the period at every month end from its disbursement month to
    the period's end, with months on book.
    """
    return marts.expand_months(_tables(spark, base), CFG)


def first_due_date(spark: SparkSession, base: str) -> DataFrame:
    """Earliest non-NULL due day per loan over all schedule versions, and the number of distinct due
    days.
    """
    return marts.first_due_dates(_tables(spark, base).payment_schedule)


def assignment_as_of(spark: SparkSession, base: str, day=None) -> DataFrame:
    """The responsible assignment per loan on one day (latest start wins)."""
    import datetime as dt

    t = _tables(spark, base)
    day = day or dt.date(2026, 6, 30)
    from loanbook.functions.rules import officer_role

    best = temporal.assignment_on_day(t.officer_assignments, day)
    users = t.users.select("user_key", F.col("full_name").alias("officer_name"))
    return best.join(users, "user_key", "left").select(
        "loan_key", "user_key", "officer_type_id", officer_role().alias("officer_role"),
        "officer_name", "start_date")


# --------------------------------------------------------------------------- marts
def disbursements(spark: SparkSession, base: str) -> DataFrame:
    """The disbursement mart; stops first if the loan master breaks its key rules."""
    t = _tables(spark, base)
    quality.assert_loan_keys(t.loans)
    df = marts.disbursements(t, CFG)
    return _publish(spark, "disbursements", df, marts.DISBURSEMENT_COLUMNS)


def portfolio_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """One row per eligible loan and state start day in the period."""
    df = marts.portfolio_snapshots(_tables(spark, base), CFG)
    df = df.withColumn("snapshot_month", F.trunc("snapshot_date", "month"))
    return _publish(spark, "portfolio_snapshots", df, marts.PORTFOLIO_COLUMNS, ["snapshot_month"])


def loan_reserves(spark: SparkSession, base: str) -> DataFrame:
    """Every reserve record dated in the period for an eligible loan, as stored (repeats and
    recalculations are all kept).
    """
    df = marts.loan_reserves(_tables(spark, base), CFG)
    df = df.withColumn("reserve_month", F.trunc("reserve_date", "month"))
    return _publish(spark, "loan_reserves", df, marts.RESERVE_COLUMNS, ["reserve_month"])


def first_payment_default(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled eligible loans disbursed in the period, flagged when an overdue state starts 1 to
    ``fpd_days`` days after the first due date. Loans whose window lies in the future are not
    flagged.
    """
    df = marts.first_payment_default(_tables(spark, base), CFG)
    return _publish(spark, "first_payment_default", df, marts.FPD_COLUMNS)


def first_payment_default_bands(spark: SparkSession, base: str) -> DataFrame:
    """Early-default flags over several windows after the first due date."""
    return marts.first_payment_default_bands(_tables(spark, base), CFG)


def vintage(spark: SparkSession, base: str) -> DataFrame:
    """Each eligible loan disbursed in the period observed at every month end from its disbursement
    month on, closed or not.
    """
    df = marts.vintage(_tables(spark, base), CFG)
    return _publish(spark, "vintage", df.withColumn("cohort", F.col("cohort_month")),
                    marts.VINTAGE_COLUMNS, ["cohort"])


def roll_rate(spark: SparkSession, base: str) -> DataFrame:
    """Arrears-bucket transitions of each eligible loan between consecutive month ends."""
    df = marts.roll_rate(_tables(spark, base), CFG)
    df = df.withColumn("snapshot_month", F.trunc("snapshot_date", "month"))
    return _publish(spark, "roll_rate", df, marts.ROLL_RATE_COLUMNS, ["snapshot_month"])


# --------------------------------------------------------------------------- metrics
def portfolio_volume(spark: SparkSession, base: str) -> DataFrame:
    """Outstanding principal and book rows per month end and branch."""
    return metrics.portfolio_volume(_tables(spark, base), CFG)


def loan_count(spark: SparkSession, base: str) -> DataFrame:
    """Live loans (principal > 0) per month end, branch and client status."""
    return metrics.loan_count(_tables(spark, base), CFG)


def portfolio_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """PAR 1, 30 and 90 on overall DPD per month end and branch."""
    return metrics.portfolio_at_risk(_tables(spark, base), CFG)


def par30_branch_pivot(spark: SparkSession, base: str) -> DataFrame:
    """PAR 30 share per branch, one column per month end of the period."""
    return metrics.par30_branch_pivot(_tables(spark, base), CFG)


def dpd_bucket_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Loans and principal per principal-arrears bucket at each month end."""
    return metrics.dpd_bucket_distribution(_tables(spark, base), CFG)


def approx_distinct_borrowers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct borrowers per month end and branch by HyperLogLog++ (1% target error)."""
    return metrics.approx_distinct_borrowers(_tables(spark, base), CFG)


def approx_principal_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of principal per product and month end, from a mergeable
    quantile sketch (rank error 1/10000 of the group).
    """
    return metrics.approx_principal_quantiles(_tables(spark, base), CFG)


def customer_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Each borrower's total debt and worst arrears per month end."""
    return metrics.customer_exposure(_tables(spark, base), CFG)


def top_customer_concentration(spark: SparkSession, base: str) -> DataFrame:
    """The largest borrowers per month end and their share of the whole book."""
    return metrics.top_customer_concentration(_tables(spark, base), CFG)


def office_par_top10(spark: SparkSession, base: str) -> DataFrame:
    """The offices with the worst PAR 30 share at each month end."""
    return metrics.office_par_top10(_tables(spark, base), CFG)


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    """Month-end volume, live loans and PAR 30 per product, with the month's new business."""
    return metrics.product_performance(_tables(spark, base), CFG)


def arrears_by_officer_name(spark: SparkSession, base: str) -> DataFrame:
    """Overdue book per originating officer at one month end, with names matched regardless of case,
    spacing and Unicode form.
    """
    return metrics.arrears_by_officer_name(_tables(spark, base), CFG)


def officer_portfolio_quality(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio and PAR 30 of each responsible employee and role per month end."""
    return metrics.officer_portfolio_quality(_tables(spark, base), CFG)


def collection_workload(spark: SparkSession, base: str) -> DataFrame:
    """Size and depth of the overdue book per responsible role and month end."""
    return metrics.collection_workload(_tables(spark, base), CFG)


def disbursement_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly disbursements by client status and product."""
    return metrics.disbursement_summary(_tables(spark, base), CFG)


def fpd_rate(spark: SparkSession, base: str) -> DataFrame:
    """First-payment-default rate per disbursement month and client status."""
    return metrics.fpd_rate(_tables(spark, base), CFG)


def reserve_summary(spark: SparkSession, base: str) -> DataFrame:
    """Reserve totals per date, category and class, with category and date subtotals."""
    return metrics.reserve_summary(_tables(spark, base), CFG)


def repayment_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Overdue snapshots with and without repayment, per month and client status."""
    return metrics.repayment_status_summary(_tables(spark, base), CFG)


def roll_rate_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Bucket transition matrix between consecutive month ends, by count and balance."""
    return metrics.roll_rate_matrix(_tables(spark, base), CFG)


def flow_rates(spark: SparkSession, base: str) -> DataFrame:
    """Monthly flow rates down the arrears buckets, and the cure rate."""
    return metrics.flow_rates(_tables(spark, base), CFG)


def vintage_curve(spark: SparkSession, base: str) -> DataFrame:
    """Overdue principal over the cohort's disbursed amount, per cohort and months on book."""
    return metrics.vintage_curve(_tables(spark, base), CFG)


def vintage_triangle_wide(spark: SparkSession, base: str) -> DataFrame:
    """The vintage triangle: one row per cohort, ``mob_k`` holds ratio_30 at age k."""
    return metrics.vintage_triangle_wide(_tables(spark, base), CFG)


def cumulative_default_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of each cohort that has reached 90+ DPD by each month on book."""
    return metrics.cumulative_default_curve(_tables(spark, base), CFG)


def client_status_quality(spark: SparkSession, base: str) -> DataFrame:
    """New versus repeat borrowers: early default and arrears at 3 and 6 months on book."""
    return metrics.client_status_quality(_tables(spark, base), CFG)


def early_warning_list(spark: SparkSession, base: str) -> DataFrame:
    """Loans whose DPD rose strictly at each of the last three month ends."""
    return metrics.early_warning_list(_tables(spark, base), CFG)


def loan_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per eligible loan: span of its state history, worst DPD and first 30+/90+ days."""
    return metrics.loan_lifetime_summary(_tables(spark, base), CFG)


def survival_to_30_dpd(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier survival to the first 30+ DPD state, for new and repeat borrowers."""
    return metrics.survival_to_30_dpd(_tables(spark, base), CFG)


def markov_bucket_projection(spark: SparkSession, base: str) -> DataFrame:
    """Bucket mix projected ``horizon`` months ahead with the recent average transition matrix."""
    return metrics.markov_bucket_projection(_tables(spark, base), CFG)


# --------------------------------------------------------------------------- data quality
def validate_loans(spark: SparkSession, base: str) -> DataFrame:
    """Clean and quarantine tables of the loan master; returns the quarantine."""
    loans = read_table(spark, base, "loans", validate=True)
    clean, quarantine = quality.validate_loans(loans)
    folder = run_folder(spark, "validate_loans")
    sinks.replace_table(clean, f"{folder}/loans_clean")
    sinks.replace_table(quarantine, f"{folder}/loans_quarantine")
    return sinks.read_current(spark, f"{folder}/loans_quarantine")


def validate_loan_states(spark: SparkSession, base: str) -> DataFrame:
    """Clean and quarantine tables of the state history; returns the quarantine."""
    t = _tables(spark, base)
    clean, quarantine = quality.validate_loan_states(t.loan_states, t.loans)
    folder = run_folder(spark, "validate_loan_states")
    sinks.replace_table(clean, f"{folder}/loan_states_clean")
    sinks.replace_table(quarantine, f"{folder}/loan_states_quarantine")
    return sinks.read_current(spark, f"{folder}/loan_states_quarantine")


def dedupe_loan_states(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each distinct state row (all nine columns, NULLs equal)."""
    df = quality.dedupe_states(_tables(spark, base).loan_states)
    return _publish(spark, "dedupe_loan_states", df, df.columns)


def hot_loan_state_compaction(spark: SparkSession, base: str) -> DataFrame:
    """One state per loan and start day: the first in state order, with the number of rows it stands
    for. Sampling a compacted history at any date gives the same answer as sampling the raw one.
    """
    df = temporal.compact_states(_tables(spark, base).loan_states).select(
        *temporal.STATE_COLUMNS, "versions")
    return _publish(spark, "hot_loan_state_compaction", df, df.columns)


def overlapping_states(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-empty ranges of a loan that share a day with another of its ranges."""
    return quality.overlapping_states(_tables(spark, base).loan_states)


def state_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of days inside a loan's history that no state covers."""
    return quality.state_gaps(_tables(spark, base).loan_states)


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose loan or employee reference has no master row, per table and column."""
    return quality.orphan_references(_tables(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Rows loaded after their business month was reported, per table and month."""
    t = _tables(spark, base)
    return quality.late_arrivals(t.loan_states, t.reserves)


def reserve_type_name_check(spark: SparkSession, base: str) -> DataFrame:
    """Class names per class code once case, spacing and Unicode form are ignored."""
    return quality.reserve_type_name_check(_tables(spark, base).reserves)


def restructured_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans whose schedule was reissued with different due days for an instalment."""
    t = _tables(spark, base)
    return quality.restructured_loans(t.payment_schedule, t.loans)


def bitemporal_state_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each loan's state on ``as_of`` as the warehouse knew it at ``known_at`` (UTC)."""
    import datetime as dt

    return quality.bitemporal_state_as_of(_tables(spark, base).loan_states, dt.date(2026, 3, 31),
                                          dt.datetime(2026, 4, 5))


# Load time at which a new current-version table splits its source into two loads.
MERGE_SPLIT = dt.datetime(2025, 7, 1)


def _current_version(source: DataFrame, table: str | None, name: str, kind: current_tables.CurrentTable) -> DataFrame:
    """Merge what is new in ``source`` into a standing ``table``, or all of it, as two loads, into a new one."""
    spark = source.sparkSession
    marks = (MERGE_SPLIT, None) if table is None else (None,)
    table = table or f"{run_folder(spark, name)}/{name}"
    for mark in marks:
        current_tables.take_in(source, table, kind, mark)
    current = current_tables.read(spark, table)
    return kind.merge(None, source.limit(0)) if current is None else current


def reserves_latest_version(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The latest version of each loan's reserve per month end, merged by (loan, month end).

    With a standing ``table`` a call takes in the rows loaded since the last
    one and rewrites only the months they touch.
    """
    return _current_version(_tables(spark, base).reserves, table, "reserves_latest_version", current_tables.RESERVES)


def payment_schedule_current(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The current version of each instalment, merged by (loan, instalment).

    With a standing ``table`` a call takes in the rows loaded since the last
    one and rewrites only the ranges of loans they touch.
    """
    return _current_version(_tables(spark, base).payment_schedule, table, "payment_schedule_current", current_tables.SCHEDULE)


def officer_responsibility_segments(spark: SparkSession, base: str) -> DataFrame:
    """Disjoint periods of responsibility per loan."""
    df = quality.officer_responsibility_segments(_tables(spark, base).officer_assignments)
    return _publish(spark, "officer_responsibility_segments", df, df.columns)


# --------------------------------------------------------------------------- batch jobs
# Load-time marks at which the incremental reports split the history into
# separate runs, so the result shows the merge across run boundaries.
INCREMENTAL_RUN_MARKS = (dt.datetime(2025, 1, 1), dt.datetime(2025, 10, 1), dt.datetime(2026, 4, 1), None)


def refresh_all_marts(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Build the six marts and publish each as a new version of its table in ``warehouse`` (a new folder by default)."""
    return jobs.refresh_all_marts(_tables(spark, base), warehouse or run_folder(spark, "refresh_all_marts"), CFG)


def risk_dashboard(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """New business, portfolio, arrears, first-payment default and reserves per month end and branch.

    Published to ``table`` (a new one by default), where the months of the
    period replace their earlier rows and other months stay.
    """
    table = table or f"{run_folder(spark, 'risk_dashboard')}/risk_dashboard"
    df = jobs.risk_dashboard(_tables(spark, base), CFG)
    jobs.replace_months(df, table, "month_end", CFG.month_ends)
    return sinks.read_current(spark, table, df.schema).select(*df.columns)


def portfolio_incremental_refresh(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The portfolio mart, kept up to date from the rows loaded since the last run.

    With a standing ``table`` a call does one run from where the last one
    ended.  Without one, a new table is filled in several runs.
    """
    t, marks = _tables(spark, base), INCREMENTAL_RUN_MARKS if table is None else (None,)
    table = table or f"{run_folder(spark, 'portfolio_incremental_refresh')}/portfolio"
    for mark in marks:
        jobs.refresh_portfolio(t, table, mark, CFG)
    return jobs.read_portfolio(spark, table)


def loan_reserves_incremental_append(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The reserve mart, appended to from the reserves loaded since the last run; ``table`` as for the portfolio."""
    t, marks = _tables(spark, base), INCREMENTAL_RUN_MARKS if table is None else (None,)
    table = table or f"{run_folder(spark, 'loan_reserves_incremental_append')}/loan_reserves"
    for mark in marks:
        jobs.append_new_reserves(t, table, mark, CFG)
    return jobs.read_appended(spark, table, marts.RESERVE_COLUMNS)


def standing_marts_refresh(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """The six marts as lasting tables in ``warehouse``, after one run that takes in the rows loaded since the last one.

    Without a warehouse, new tables are filled in several runs.  Returns rows
    and money per mart and month, read back from the tables.
    """
    t, marks = _tables(spark, base), INCREMENTAL_RUN_MARKS[1:] if warehouse is None else (None,)
    warehouse = warehouse or f"{run_folder(spark, 'standing_marts_refresh')}/marts"
    for mark in marks:
        standing.refresh(t, warehouse, mark, CFG)
    return standing.summary(spark, warehouse)


def default_probability_model(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each performing loan passes 90 days past due within a year."""
    return models.default_probability_model(_tables(spark, base), CFG)


def display_labels(spark: SparkSession, base: str) -> DataFrame:
    """The portfolio mart as the dashboard shows it: display names and labels."""
    return display.with_display_labels(marts.portfolio_snapshots(_tables(spark, base), CFG), "portfolio_snapshots")


def _displayed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Write a mart as a table with the dashboard's column names and labels; return it under its own column names."""
    build, columns, _ = jobs.MART_BUILDERS[name]
    shown = display.with_display_labels(build(_tables(spark, base), CFG).select(*columns), name)
    table = f"{run_folder(spark, f'{name}_display')}/{name}"
    sinks.replace_table(shown, table)
    return sinks.read_current(spark, table, shown.schema).toDF(*display.DISPLAY_NAMES[name])


def disbursements_display(spark: SparkSession, base: str) -> DataFrame:
    """The disbursement mart with the dashboard's labels, also written under its column names."""
    return _displayed(spark, base, "disbursements")


def loan_reserves_display(spark: SparkSession, base: str) -> DataFrame:
    """The reserve mart with the dashboard's labels, also written under its column names."""
    return _displayed(spark, base, "loan_reserves")


def first_payment_default_display(spark: SparkSession, base: str) -> DataFrame:
    """The first-payment-default mart with the dashboard's labels, also written under its column names."""
    return _displayed(spark, base, "first_payment_default")


def vintage_display(spark: SparkSession, base: str) -> DataFrame:
    """The vintage mart with the dashboard's labels, also written under its column names."""
    return _displayed(spark, base, "vintage")


def roll_rate_display(spark: SparkSession, base: str) -> DataFrame:
    """The roll-rate mart with the dashboard's labels, also written under its column names."""
    return _displayed(spark, base, "roll_rate")


def cure_and_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Share of loans back to current, or closed, within 6 and 12 months after 90 days past due."""
    return metrics.cure_and_recovery(_tables(spark, base), CFG)


def officer_handover_report(spark: SparkSession, base: str) -> DataFrame:
    """Changes of the responsible employee per month and pair of roles."""
    return metrics.officer_handovers(_tables(spark, base), CFG)


def reserve_vs_par_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Reserves against principal per reserve class and arrears bucket at each month end."""
    return metrics.reserve_vs_arrears(_tables(spark, base), CFG)


def daily_par(spark: SparkSession, base: str) -> DataFrame:
    """PAR 1/30/90 per branch on every day of the period."""
    return metrics.daily_portfolio_at_risk(_tables(spark, base), CFG)


def reserve_class_migration(spark: SparkSession, base: str) -> DataFrame:
    """Loans and reserves moving between reserve classes from one month end to the next."""
    return metrics.reserve_class_migration(_tables(spark, base), CFG)


def reserve_movement(spark: SparkSession, base: str) -> DataFrame:
    """Reserve roll-forward per branch and month end: opening, added on new loans, released on loans
    that left, changed on continuing loans, closing. By construction opening + added + changed -
    released = closing.
    """
    return metrics.reserve_movement(_tables(spark, base), CFG)


def reserve_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Reserves against the PAR 90 principal and the whole book, per month end and branch."""
    return metrics.reserve_coverage(_tables(spark, base), CFG)


def par_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Volume and PAR 30 per month end and branch, as first reported and after all later arrivals."""
    return par_changes.par_restatement(_tables(spark, base), CFG)


def par_movement(spark: SparkSession, base: str) -> DataFrame:
    """What moved PAR 30 from one month end to the next, per branch."""
    return par_changes.par_movement(_tables(spark, base), CFG)


def lifetime_default_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Default curve of every disbursement cohort, completed to 36 months on book."""
    return forecast.lifetime_default_forecast(_tables(spark, base), CFG)


def default_or_closure(spark: SparkSession, base: str) -> DataFrame:
    """Share of loans that default, and share that close first, by age and term."""
    return forecast.default_or_closure(_tables(spark, base), CFG)


def disbursement_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each month's new loans have moved from those of July 2025."""
    return metrics.disbursement_drift(_tables(spark, base), CFG)


def repayment_ledger(spark: SparkSession, base: str) -> DataFrame:
    """What each instalment received and when it was settled, written as a table beside the money that none took."""
    t, folder = _tables(spark, base), run_folder(spark, "repayment_ledger")
    sinks.replace_table(repayments.repayment_ledger(t), f"{folder}/ledger")
    ledger = sinks.read_current(spark, f"{folder}/ledger")
    sinks.replace_table(repayments.unapplied_money(t.payments, ledger), f"{folder}/unapplied")
    return ledger


def arrears_from_payments(spark: SparkSession, base: str) -> DataFrame:
    """Days past due at each month end worked out from schedule and payments, beside the recorded ones."""
    return repayments.arrears_from_payments(_tables(spark, base), CFG)


def prepayment_speed(spark: SparkSession, base: str) -> DataFrame:
    """How much of what is still to fall due borrowers pay ahead of schedule, per month and product."""
    return repayments.prepayment_speed(_tables(spark, base), CFG)


def recovery_after_default(spark: SparkSession, base: str) -> DataFrame:
    """Money received after loans first pass 90 days past due, as a share of the debt then."""
    return repayments.recovery_after_default(_tables(spark, base), CFG)


def reserve_policy_check(spark: SparkSession, base: str) -> DataFrame:
    """Booked reserves against the policy rate of their class at each month end."""
    return repayments.reserve_policy_check(_tables(spark, base), CFG)


def borrowers_over_spans(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Approximate distinct borrowers over every span of months, per branch and bank-wide.

    With a standing ``table`` of monthly summaries only the last month is
    added to it.  Without one, a new table is filled first.
    """
    t, ends = _tables(spark, base), CFG.month_ends
    if table is None:
        table = f"{run_folder(spark, 'borrowers_over_spans')}/summaries"
        borrowers.store_summaries(t, table, ends[:-1], CFG)
    borrowers.store_summaries(t, table, ends[-1:], CFG)
    return borrowers.borrowers_over_spans(spark.read.schema(borrowers.SUMMARY_SCHEMA).parquet(table), ends)


def calibrated_default_risk(spark: SparkSession, base: str) -> DataFrame:
    """Default probabilities in line with observed rates, written with a table that shows how well they match."""
    folder = run_folder(spark, "calibrated_default_risk")
    sinks.replace_table(calibration.calibrated_default_risk(_tables(spark, base), CFG), f"{folder}/risks")
    risks = sinks.read_current(spark, f"{folder}/risks")
    sinks.replace_table(calibration.reliability(risks), f"{folder}/reliability")
    return risks
