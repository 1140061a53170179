"""Metrics on small made-up books whose answers were worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from helpers import TS, Book, D, loan, state
from loanbook.config import ReportConfig
from loanbook.plans import forecast, metrics, par_changes

CFG = ReportConfig()
AUG, SEP = D(2025, 8, 31), D(2025, 9, 30)


@pytest.fixture(scope="module")
def book(spark):
    """Branch 1 has one loan that falls into arrears, branch 2 none, branch 3 only a loan of unknown balance."""
    start = D(2025, 8, 10)
    return Book(
        spark,
        loans=[loan(1, customer=1), loan(2, customer=1), loan(3, customer=2, branch=2), loan(4, customer=3, branch=3)],
        loan_states=[state(1, start, D(2025, 9, 20)), state(1, D(2025, 9, 20), None, "900.00", 31), state(2, start, None, "500.00"),
                     (3, 1003, start, None, Decimal(300), None, None, None, TS), state(4, start, None, None, 100)],
        payment_schedule=[(k, D(2025, 9, 10), 1, Decimal(90), TS) for k in (1, 2)],
        reserves=[(1, 1001, SEP, 4, "D", Decimal(10), Decimal(1), None, TS), (3, 1003, SEP, 1, "A", Decimal(5), Decimal(0), None, TS)])


def rows(df, *keys):
    return {tuple(r[k] for k in keys): tuple(v for c, v in r.asDict().items() if c not in keys) for r in df.collect()}


def test_portfolio_at_risk(book):
    got = rows(metrics.portfolio_at_risk(book, CFG), "snapshot_date", "branch_id")
    assert got[AUG, 1] == (1500, 0, 0, 0, 0, 0, 0)
    assert got[SEP, 1] == (1400, 900, 900, 0, 900 / 1400, 900 / 1400, 0)
    assert got[SEP, 2] == (300, 0, 0, 0, 0, 0, 0)
    assert got[SEP, 3] == (None, 0, 0, 0, None, None, None)
    wide = rows(metrics.par30_branch_pivot(book, CFG), "branch_id")
    assert wide[1,][:3] == (None, 0, 900 / 1400) and wide[2,][2] == 0 and wide[3,][2] is None
    assert rows(metrics.daily_portfolio_at_risk(book, CFG), "snapshot_date", "branch_id")[SEP, 2] == got[SEP, 2]


def test_volume_and_live_loans(book):
    assert rows(metrics.portfolio_volume(book, CFG), "snapshot_date", "branch_id")[SEP, 1] == (1400, 2)
    live = rows(metrics.loan_count(book, CFG), "snapshot_date", "branch_id", "client_status")
    assert [live[SEP, b, s] for b, s in ((1, "new"), (1, "repeat"), (2, "new"), (3, "new"))] == [(1,), (1,), (1,), (0,)]


def test_first_payment_default_rate(book):
    month = D(2025, 8, 1)
    assert rows(metrics.fpd_rate(book, CFG), "cohort_month", "client_status") == {(month, "new"): (1, 1, 1), (month, "repeat"): (1, 0, 0)}
    # The 15 days end on 25 September; before that day is over, the loans do not count.
    assert metrics.fpd_rate(book, CFG, as_of=D(2025, 9, 25)).isEmpty()
    assert metrics.fpd_rate(book, CFG, as_of=D(2025, 9, 26)).count() == 2


def test_reserve_summary(book):
    got = rows(metrics.reserve_summary(book, CFG), "level", "reserve_category", "reserve_type_id")
    assert got["type", "classified", 4] == got["category", "classified", None] == (SEP, 1, 1, 10, 1, 11)
    assert got["date", None, None] == (SEP, 2, 2, 15, 1, 16) and len(got) == 5


def test_transitions_vintages_and_disbursements(book):
    moved = rows(metrics.roll_rate_matrix(book, CFG), "snapshot_date", "previous_bucket", "current_bucket")
    assert moved[SEP, "0", "31-60"] == (1, 900, 1 / 2, 900 / 1400) and moved[SEP, "90+", "90+"] == (2, 300, 1, 1)
    curve = rows(metrics.vintage_curve(book, CFG), "cohort_month", "mob")
    assert curve[D(2025, 8, 1), 0] == (4, 4000, 0, 0, 0, 0) and curve[D(2025, 8, 1), 1] == (4, 4000, 900, 900, 0.225, 0.225)
    issued = rows(metrics.disbursement_summary(book, CFG), "client_status")
    assert issued["new",] == (D(2025, 8, 1), 1201, 3, 3000, 0, 12) and issued["repeat",][2:4] == (1, 1000)


def test_late_rows_restate_the_first_report(spark):
    late = dt.datetime(2025, 9, 6)
    book = Book(spark, loans=[loan(1), (*loan(2)[:-1], late)],
                loan_states=[state(1, D(2025, 8, 10), None, "100.00"), state(1, D(2025, 8, 20), None, "90.00", 40, loaded=late),
                             state(2, D(2025, 8, 10), None, "50.00")])
    got = rows(par_changes.par_restatement(book, CFG), "snapshot_date", "branch_id")
    assert got[AUG, 1] == (100, 140, 0, 90, 0, 90 / 140, 2)
    assert got[SEP, 1] == (140, 140, 90, 90, 90 / 140, 90 / 140, 0)
    assert rows(par_changes.par_restatement(book, CFG, cutoff_days=6), "snapshot_date", "branch_id")[AUG, 1][-1] == 0


def test_restatement_reads_the_history_once(spark, sf):
    from loanbook import reports

    plan = reports.par_restatement(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [loan_key") == 2  # the states and the loans


def test_par_moves_add_up(spark):
    july, june = D(2025, 7, 31), D(2025, 6, 1)
    book = Book(spark, loans=[loan(1, disbursed=june), loan(2, disbursed=june)],
                loan_states=[state(1, june, D(2025, 7, 10), "100.00"), state(1, D(2025, 7, 10), D(2025, 8, 10), "100.00", 31),
                             state(1, D(2025, 8, 10), D(2025, 9, 10), "80.00", 60), state(1, D(2025, 9, 10), D(2025, 10, 10), "80.00"),
                             state(2, june, D(2025, 8, 1), "50.00", 90)])
    got = rows(par_changes.par_movement(book, CFG), "snapshot_date", "branch_id")
    # opening, entered, cured, gone, changed, closing
    assert got == {(july, 1): (50, 100, 0, 0, 0, 150), (AUG, 1): (150, 0, 0, 50, -20, 80), (SEP, 1): (80, 0, 80, 0, 0, 0),
                   (D(2025, 10, 31), 1): (0, 0, 0, 0, 0, 0)}


def test_young_cohorts_go_on_as_older_ones_did(spark):
    march, may = D(2026, 3, 15), D(2026, 5, 15)
    book = Book(spark, loans=[loan(1, disbursed=march), loan(2, disbursed=march), loan(3, disbursed=may), loan(4, disbursed=may)],
                loan_states=[state(1, D(2026, 5, 20), None, dpd=91), state(3, D(2026, 8, 1), None, dpd=91)])
    got = rows(forecast.lifetime_default_forecast(book, CFG), "cohort_month", "mob")
    assert len(got) == 2 * 37
    # Of the two loans that have been watched at age 2, one defaulted then.  Loan 3 defaults after the period.
    assert [got[D(2026, 3, 1), k][1:] for k in range(5)] == [(True, 0), (True, 0), (True, 0.5), (True, 0.5), (False, 0.5)]
    assert [got[D(2026, 5, 1), k][1:] for k in range(5)] == [(True, 0), (True, 0), (False, 0.5), (False, 0.5), (False, 0.5)]


def test_closing_rules_out_a_later_default(spark):
    start = D(2026, 1, 1)
    ends = [(1, None, D(2026, 1, 31)), (2, D(2026, 3, 2), None), (3, D(2026, 3, 2), D(2026, 4, 1)), (4, None, None)]
    book = Book(spark, loans=[loan(k, disbursed=start, closed=closed) for k, closed, _ in ends],
                loan_states=[state(k, bad, None, dpd=91) for k, _, bad in ends if bad])
    got = rows(forecast.default_or_closure(book, CFG), "term_months", "t")
    # Day 30: one of four defaults.  Day 60: two of the other three close, so loan 3 no longer counts as a default.
    assert got[12, 90] == (1, pytest.approx(1 / 4), pytest.approx(3 / 4 * 2 / 3)) and got[12, 270][0] == 0 and len(got) == 12


def test_drift_of_new_loans(spark):
    july, august = D(2025, 7, 5), D(2025, 8, 5)
    book = Book(spark, loans=[loan(k, disbursed=july, branch=1 + k % 2) for k in range(4)] + [loan(k, disbursed=august, branch=1 + (k == 4)) for k in range(4, 8)])
    got = {k: v[1] for k, v in rows(metrics.disbursement_drift(book, CFG), "month", "feature").items()}
    assert got[D(2025, 7, 1), "branch_id"] == 0 and got[D(2025, 8, 1), "amount"] == 0 and len(got) == 10
    assert got[D(2025, 8, 1), "branch_id"] == pytest.approx(0.25 * math.log(1.5) - 0.25 * math.log(0.5))
    assert {v for v in rows(metrics.disbursement_drift(book, CFG, D(2025, 9, 1)), "month", "feature").values()} == {(4, None)}
