"""Payments against instalments, reserves against policy, and recoveries, on a made-up book worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import TS, Book, D, loan, state
from loanbook.config import ReportConfig
from loanbook.plans import repayments

CFG = ReportConfig()
LATER = TS + dt.timedelta(days=1)


def pay(number, key, day, amount, loaded=TS):
    return (number, key, day, Decimal(amount), loaded)


def due(key, number, day, amount="100", loaded=TS):
    return (key, day, number, Decimal(amount), loaded)


@pytest.fixture(scope="module")
def book(spark):
    """Loan 1 pays late and in parts, loan 2 ahead of schedule and too much, loan 3 nothing; loan 4 has no schedule."""
    return Book(
        spark,
        loans=[loan(k, disbursed=D(2025, 6, 10)) for k in (1, 2, 3, 4)],
        loan_states=[state(1, D(2025, 6, 10), None, "300", 20), state(2, D(2025, 6, 10), None, "100.10"), state(3, D(2025, 6, 10), None, None),
                     state(4, D(2025, 6, 10), D(2025, 8, 31)), state(4, D(2025, 8, 31), None, "500", 95)],
        payment_schedule=[due(k, n, D(2025, 6 + n, 10)) for k in (1, 2, 3) for n in (1, 2, 3)] + [due(1, 1, D(2025, 7, 10))],
        payments=[pay(10, 1, D(2025, 7, 20), "60"), pay(11, 1, D(2025, 8, 15), "70"), pay(11, 1, D(2025, 8, 15), "70"),
                  pay(12, 1, D(2025, 8, 15), "50"), pay(12, 1, D(2025, 8, 15), "0", LATER),  # reversed
                  pay(20, 2, D(2025, 7, 5), "250"), pay(21, 2, D(2025, 9, 1), "80"),
                  pay(40, 4, D(2025, 8, 31), "5"), pay(41, 4, D(2025, 9, 30), "50"), pay(42, 4, D(2025, 10, 1), "25")],
        reserves=[(k, 1000 + k, D(2025, 7, 31), c, "x", Decimal(r), Decimal(0), None, TS) for k, c, r in ((1, 2, "6.00"), (2, 2, "1.99"), (3, 2, "1"), (4, 9, "1"))],
        provisioning_rates=[(1, 2, D(2022, 1, 1), Decimal(1)), (2, 2, D(2025, 7, 31), Decimal(2)), (3, 2, D(2025, 7, 31), Decimal(2)),
                            (4, 2, D(2025, 8, 1), Decimal(50))])


def test_ledger(spark, book):
    ledger = repayments.repayment_ledger(book)
    got = {(r.loan_key, r.instalment_no): (r.amount_paid, r.settled_on, r.days_late) for r in ledger.collect()}
    assert got == {
        (1, 1): (100, D(2025, 8, 15), 36), (1, 2): (30, None, None), (1, 3): (0, None, None),
        (2, 1): (100, D(2025, 7, 5), -5), (2, 2): (100, D(2025, 7, 5), -36), (2, 3): (100, D(2025, 9, 1), -9),
        (3, 1): (0, None, None), (3, 2): (0, None, None), (3, 3): (0, None, None)}
    assert {tuple(r) for r in repayments.unapplied_money(book.payments, ledger).collect()} == {(2, 30), (4, 80)}


def test_arrears(book):
    got = {(r.loan_key, r.snapshot_date): (r.computed_dpd, r.overdue_amount, r.same_par30) for r in repayments.arrears_from_payments(book, CFG).collect()}
    assert {k for k, _ in got} == {1, 2, 3} and len(got) == 36
    assert got[1, D(2025, 7, 31)] == (21, 40, True)
    assert got[1, D(2025, 8, 31)] == (21, 70, True)
    assert got[1, D(2025, 9, 30)] == (51, 170, False)
    assert got[2, D(2025, 9, 30)] == (0, 0, True)


def test_prepayment(book):
    got = {r.month: (r.open_due, r.prepaid) for r in repayments.prepayment_speed(book, CFG).collect()}
    # In July, 200 of each loan are still to come, and loan 2 pays 150 of that; in August 100 each, less the 50 paid.
    assert got == {D(2025, 7, 1): (600, 150), D(2025, 8, 1): (250, 0)}


def test_recovery(book):
    got = {r.m: (r.default_quarter, r.loans, r.exposure, r.recovered) for r in repayments.recovery_after_default(book, CFG).collect()}
    # Money on the day of default is no recovery; one month after 31 August is 30 September.
    assert got[1] == (D(2025, 7, 1), 1, 500, 50) and got[2] == got[11] == (D(2025, 7, 1), 1, 500, 75) and max(got) == 11


def test_reserve_policy(book):
    got = {r.loan_key: (r.rate, r.required, r.finding) for r in repayments.reserve_policy_check(book, CFG).where("snapshot_date = '2025-07-31'").collect()}
    assert got == {1: (2, 6, "ok"), 2: (2, 2, "short"), 3: (2, None, "no_balance"), 4: (None, None, "no_rate")}
    others = repayments.reserve_policy_check(book, CFG).where("snapshot_date > '2025-07-31'")
    assert others.count() == 44 and others.where("finding <> 'no_reserve'").isEmpty()


def test_empty_tables(spark):
    for build in (repayments.arrears_from_payments, repayments.prepayment_speed, repayments.recovery_after_default, repayments.reserve_policy_check):
        assert build(Book(spark), CFG).isEmpty()
    assert repayments.repayment_ledger(Book(spark)).isEmpty()
