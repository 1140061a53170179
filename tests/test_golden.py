"""A seven-loan book (made up) with results worked out by hand for all six marts.

It covers an excluded and a NULL product, a date tie between a customer's
loans, loans on the first and last day of the period and just after it, a
state starting before the period, a gap in the history, a NULL principal
DPD, an officer handover day, a missing employee and reserves outside the
period or on an ineligible loan.
"""

import datetime as dt
import decimal

import pytest

from loanbook.config import ReportConfig
from loanbook.plans import marts

from helpers import Book

D = dt.date
M = decimal.Decimal
TS = dt.datetime(2026, 7, 1)
CFG = ReportConfig()


def _loan(key, customer, product, amount, disbursed, closed):
    return (key, key + 100, customer, customer + 500, product, M(amount), 12, disbursed, closed,
            "Officer", 1, 101, TS)


def _state(key, vf, vt, principal, interest, dpd, pdpd):
    return (key, key + 100, vf, vt, M(principal), M(interest), dpd, pdpd, TS)


@pytest.fixture(scope="module")
def book(spark):
    loans = [_loan(1, 10, 1258, "500", D(2025, 1, 10), None),
             _loan(2, 10, 1, "1000", D(2025, 7, 15), None),
             _loan(3, 10, 1, "200", D(2025, 7, 15), D(2025, 7, 15)),
             _loan(4, 20, 1, "3000", D(2025, 3, 5), None),
             _loan(5, 20, 2, "400", D(2026, 6, 30), None),
             _loan(6, 30, None, "100", D(2025, 8, 1), None),
             _loan(7, 40, 1, "100", D(2026, 7, 1), None)]
    states = [_state(2, D(2025, 7, 15), D(2025, 8, 16), "1000", "10", 0, 0),
              _state(2, D(2025, 8, 16), D(2025, 9, 10), "1000", "20", 1, 1),
              _state(2, D(2025, 9, 10), D(2025, 10, 31), "900", "5", 31, 0),
              _state(4, D(2025, 6, 1), D(2025, 7, 31), "2500", "0", 0, 0),
              _state(4, D(2025, 7, 31), D(2025, 8, 1), "2500", "30", 30, 30),
              _state(4, D(2025, 9, 1), D(2025, 10, 1), "2500", "60", 90, 90),
              _state(4, D(2025, 10, 1), D(2025, 11, 1), "2500", "80", 91, None),
              _state(5, D(2026, 6, 30), None, "400", "0", 0, 0)]
    assignments = [(2, 1, D(2025, 7, 15), D(2025, 8, 16), 1, TS), (2, 2, D(2025, 8, 16), D(2025, 8, 31), 6, TS),
                   (4, 1, D(2025, 3, 5), D(2025, 7, 31), None, TS), (4, 9, D(2025, 9, 1), None, 5, TS)]
    users = [(1, "Officer A", "a", 1), (2, "Officer B", "b", 1)]
    schedule = [(k, d, i, M("1.00"), TS) for i, (k, d) in enumerate(
        [(2, D(2025, 8, 15)), (2, D(2025, 9, 15)), (4, D(2025, 4, 5)), (5, D(2026, 7, 30))], start=1)]
    reserves = [(k, k + 100, d, t, "class", M(p), M(i), "reason", TS) for k, d, t, p, i in [
        (1, D(2025, 9, 30), 6, "500", "0"), (2, D(2025, 8, 31), 3, "100", "2"), (4, D(2025, 6, 30), 1, "0", "0"),
        (4, D(2025, 9, 30), 4, "625", "15"), (4, D(2025, 10, 31), None, "1250", "40")]]
    return Book(spark, loans=loans, loan_states=states, officer_assignments=assignments, users=users,
                payment_schedule=schedule, reserves=reserves)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_disbursements(book):
    assert rows(marts.disbursements(book, CFG), "loan_id", "client_status", "closed_same_day") == [
        (102, "new", False), (103, "repeat", True), (105, "repeat", False)]


def test_portfolio(book):
    got = rows(marts.portfolio_snapshots(book, CFG), "loan_id", "snapshot_date", "repayment_status",
               "officer_name", "officer_role")
    assert got == sorted([
        (102, D(2025, 7, 15), "not_overdue", "Officer A", "credit_officer"),
        (102, D(2025, 8, 16), "none_repaid", "Officer B", "collector"),
        (102, D(2025, 9, 10), "some_repaid", None, None),
        (104, D(2025, 7, 31), "some_repaid", "Officer A", "credit_officer"),
        (104, D(2025, 9, 1), "some_repaid", None, "lawyer"),
        (104, D(2025, 10, 1), "some_repaid", None, "lawyer"),
        (105, D(2026, 6, 30), "not_overdue", None, None)], key=repr)


def test_reserves(book):
    assert rows(marts.loan_reserves(book, CFG), "loan_id", "reserve_date", "reserve_category", "client_status") == [
        (102, D(2025, 8, 31), "unclassified", "new"), (104, D(2025, 10, 31), "unclassified", "new"),
        (104, D(2025, 9, 30), "classified", "new")]


def test_first_payment_default(book):
    assert rows(marts.first_payment_default(book, CFG), "loan_id", "first_due_date", "is_fpd") == [
        (102, D(2025, 8, 15), True), (105, D(2026, 7, 30), False)]


def test_vintage(book):
    got = {(r.loan_id, r.mob): (r.principal, r.dpd, r.overdue_principal) for r in marts.vintage(book, CFG).collect()}
    assert len(got) == 25
    zero = M("0.00")
    assert got[(102, 0)] == (M("1000.00"), 0, zero)
    assert got[(102, 1)] == (M("1000.00"), 1, M("1000.00"))
    assert got[(102, 2)] == (M("900.00"), 31, M("900.00"))
    for mob in range(3, 12):
        assert got[(102, mob)] == (None, None, zero)
    for mob in range(12):
        assert got[(103, mob)] == (None, None, zero)
    assert got[(105, 0)] == (M("400.00"), 0, zero)


def test_roll_rate(book):
    got = rows(marts.roll_rate(book, CFG), "loan_id", "snapshot_date", "previous_bucket", "current_bucket",
               "principal")
    assert got == sorted([
        (102, D(2025, 8, 31), "0", "1-30", M("1000.00")), (102, D(2025, 9, 30), "1-30", "0", M("900.00")),
        (104, D(2025, 7, 31), "0", "1-30", M("2500.00")), (104, D(2025, 10, 31), "61-90", "90+", M("2500.00"))],
        key=repr)
