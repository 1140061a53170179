"""Properties every run must satisfy: unique keys, nested PAR amounts,
transition shares that sum to one, order-independent results."""

import os

import pytest
from pyspark.sql import functions as F

from loanbook import reports

# Columns that identify a row of each keyed report.
KEYS = {
    "eligible_loans": ["loan_key"],
    "loan_sequence": ["loan_key"],
    "disbursements": ["loan_id"],
    "month_end_book": ["loan_key", "snapshot_date"],
    "expand_months": ["loan_id", "snapshot_date"],
    "first_due_date": ["loan_key"],
    "assignment_as_of": ["loan_key"],
    "portfolio_snapshots": ["loan_id", "snapshot_date"],
    "first_payment_default": ["loan_id"],
    "first_payment_default_bands": ["loan_id"],
    "vintage": ["loan_id", "snapshot_date"],
    "roll_rate": ["loan_id", "snapshot_date"],
    "portfolio_volume": ["snapshot_date", "branch_id"],
    "loan_count": ["snapshot_date", "branch_id", "client_status"],
    "portfolio_at_risk": ["snapshot_date", "branch_id"],
    "par30_branch_pivot": ["branch_id"],
    "dpd_bucket_distribution": ["snapshot_date", "bucket"],
    "approx_distinct_borrowers": ["snapshot_date", "branch_id"],
    "approx_principal_quantiles": ["snapshot_date", "product_id"],
    "customer_exposure": ["snapshot_date", "customer_key"],
    "top_customer_concentration": ["snapshot_date", "rank"],
    "office_par_top10": ["snapshot_date", "rank"],
    "product_performance": ["month_end", "product_id"],
    "arrears_by_officer_name": ["officer_key"],
    "officer_portfolio_quality": ["snapshot_date", "user_key", "officer_role"],
    "collection_workload": ["snapshot_date", "role"],
    "disbursement_summary": ["disbursement_month", "client_status", "product_id"],
    "fpd_rate": ["cohort_month", "client_status"],
    "reserve_summary": ["reserve_date", "level", "reserve_category", "reserve_type_id"],
    "reserve_class_migration": ["snapshot_date", "previous_type", "current_type"],
    "reserve_movement": ["snapshot_date", "branch_id"],
    "reserve_coverage": ["snapshot_date", "branch_id"],
    "repayment_status_summary": ["snapshot_month", "client_status", "repayment_status"],
    "roll_rate_matrix": ["snapshot_date", "previous_bucket", "current_bucket"],
    "flow_rates": ["snapshot_date"],
    "vintage_curve": ["cohort_month", "mob"],
    "vintage_triangle_wide": ["cohort_month"],
    "cumulative_default_curve": ["cohort_month", "mob"],
    "client_status_quality": ["cohort_month", "client_status"],
    "early_warning_list": ["loan_id"],
    "loan_lifetime_summary": ["loan_id"],
    "survival_to_30_dpd": ["client_status", "t"],
    "markov_bucket_projection": ["horizon", "bucket"],
    "hot_loan_state_compaction": ["loan_key", "valid_from"],
    "overlapping_states": ["loan_key", "valid_from", "valid_to"],
    "state_gaps": ["loan_key", "gap_from"],
    "orphan_references": ["table_name", "column_name"],
    "late_arrivals": ["table_name", "business_month"],
    "reserve_type_name_check": ["reserve_type_id", "name_key"],
    "restructured_loans": ["loan_key"],
    "bitemporal_state_as_of": ["loan_key"],
    "reserves_latest_version": ["loan_key", "reserve_date"],
    "payment_schedule_current": ["loan_key", "instalment_no"],
    "officer_responsibility_segments": ["loan_key", "segment_from"],
    "risk_dashboard": ["month_end", "branch_id"],
    "refresh_all_marts": ["mart"],
    "daily_par": ["snapshot_date", "branch_id"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_are_unique(spark, data_root, scale, name):
    base = f"{data_root}/{scale}"
    if not os.path.isdir(base):
        pytest.skip("scale folder missing")
    if name == "roll_rate" and scale == "odd":
        pytest.skip("loan_id comes from the state row; see test_roll_rate_key_on_validated_states")
    df = getattr(reports, name)(spark, base)
    dup = df.groupBy(*[F.col(c) for c in KEYS[name]]).count().where("count > 1")
    assert dup.count() == 0


def test_par_amounts_are_nested(spark, sf):
    for r in reports.portfolio_at_risk(spark, sf).collect():
        if r.volume is None:
            continue
        p1, p30, p90 = (x or 0 for x in (r.par1_principal, r.par30_principal, r.par90_principal))
        assert p90 <= p30 <= p1 <= r.volume


def test_transition_shares_sum_to_one(spark, sf):
    sums = (reports.roll_rate_matrix(spark, sf).groupBy("snapshot_date", "previous_bucket")
            .agg(F.sum("loan_share").alias("s")).collect())
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_one_new_loan_per_customer(spark, sf):
    seq = reports.loan_sequence(spark, sf)
    per = seq.groupBy("customer_key").agg(F.count(F.when(F.col("client_status") == "new", 1)).alias("n"),
                                          F.max("sequence").alias("m"), F.count(F.lit(1)).alias("c"))
    assert per.where("n != 1 OR m != c").count() == 0


def test_roll_rate_key_on_validated_states(spark, data_root):
    # The odd tables hold state rows carrying another loan's loan_id; the
    # roll-rate row takes loan_id from the state row, so its key is unique
    # once such rows are quarantined by the state validation.
    from loanbook.config import ReportConfig
    from loanbook.plans import marts, quality
    from loanbook.sources.tables import LoanTables

    t = LoanTables(spark, f"{data_root}/odd")
    raw = marts.roll_rate(t, ReportConfig())
    assert raw.groupBy("loan_id", "snapshot_date").count().where("count > 1").count() > 0
    clean, _ = quality.validate_loan_states(t.loan_states, t.loans)
    t.loan_states = clean
    rr = marts.roll_rate(t, ReportConfig())
    assert rr.groupBy("loan_id", "snapshot_date").count().where("count > 1").count() == 0


def test_later_knowledge_only_changes_or_adds(spark, sf):
    import datetime as dt

    from loanbook.plans import quality
    from loanbook.sources.tables import LoanTables

    states = LoanTables(spark, sf).loan_states
    day = dt.date(2026, 3, 31)
    early = quality.bitemporal_state_as_of(states, day, dt.datetime(2026, 4, 1))
    late = quality.bitemporal_state_as_of(states, day, dt.datetime(2026, 6, 1))
    early_keys = {r.loan_key for r in early.select("loan_key").collect()}
    late_keys = {r.loan_key for r in late.select("loan_key").collect()}
    assert early_keys <= late_keys
    everything = quality.bitemporal_state_as_of(states, day, dt.datetime(2100, 1, 1))
    assert late.count() <= everything.count()
