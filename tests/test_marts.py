"""Marts and operators on small hand-built loan books (all rows made up)."""

import datetime as dt
import decimal

from loanbook.config import ReportConfig
from loanbook.operators import sequence, temporal
from loanbook.plans import marts

from helpers import Book, D, loan, state

CFG = ReportConfig()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_client_status_ranks_before_period_and_after_exclusion(spark):
    book = Book(spark, loans=[
        loan(1, customer=7, product=1205, disbursed=D(2024, 1, 1)),   # excluded product: ignored
        loan(2, customer=7, disbursed=D(2025, 8, 1)),
        loan(3, customer=8, disbursed=D(2024, 5, 1)),                 # before the period: still counts
        loan(4, customer=8, disbursed=D(2025, 9, 1)),
        loan(5, customer=None, disbursed=D(2025, 9, 2)),              # NULL customers form one group
        loan(6, customer=None, disbursed=D(2025, 9, 1)),
        loan(7, customer=9, disbursed=None),                          # NULL day sorts last
        loan(8, customer=9, disbursed=D(2025, 10, 1)),
        loan(9, customer=10, disbursed=D(2025, 10, 1), product=None),  # NULL product: not eligible
    ])
    got = rows(marts.disbursements(book, CFG), "loan_id", "client_status")
    assert got == [(1002, "new"), (1004, "repeat"), (1005, "repeat"), (1006, "new"), (1008, "new")]


def test_loan_sequence_splits_same_day_by_key(spark):
    book = Book(spark, loans=[loan(k, customer=1, disbursed=d) for k, d in
                              [(4, D(2025, 1, 1)), (2, D(2025, 1, 1)), (3, None), (1, D(2025, 2, 1)),
                               (5, D(2024, 12, 31))]])
    got = rows(sequence.loan_sequence(sequence.eligible_loans(book.loans)), "loan_key", "sequence")
    assert got == [(1, 4), (2, 2), (3, 5), (4, 3), (5, 1)]


def test_month_end_book_state_order(spark):
    e = D(2025, 7, 31)
    book = Book(spark, loans=[loan(1), loan(2), loan(3)], loan_states=[
        # loan 1: the later start wins although it ends sooner
        state(1, D(2025, 7, 1), None, principal="10.00"),
        state(1, D(2025, 7, 20), D(2025, 8, 5), principal="20.00"),
        # loan 2: same start, the open range wins; an empty range never covers
        state(2, D(2025, 7, 10), D(2025, 8, 10), principal="30.00"),
        state(2, D(2025, 7, 10), None, principal="40.00"),
        state(2, D(2025, 7, 31), D(2025, 7, 31), principal="99.00"),
        # loan 3: unbounded start covers; a range ending on the month end does not
        state(3, None, None, principal="50.00"),
        state(3, D(2025, 7, 1), e, principal="60.00"),
    ])
    got = rows(marts.month_end_book(book, CFG).where(f"snapshot_date = '{e}'"), "loan_key", "principal")
    assert got == [(1, decimal.Decimal("20.00")), (2, decimal.Decimal("40.00")), (3, decimal.Decimal("50.00"))]


def test_vintage_ignores_states_before_disbursement(spark):
    book = Book(spark, loans=[loan(1, disbursed=D(2026, 5, 10))], loan_states=[
        state(1, D(2026, 5, 1), None, principal="500.00", dpd=3),     # starts before disbursement
        state(1, D(2026, 6, 5), None, principal="400.00", dpd=0),
    ])
    got = rows(marts.vintage(book, CFG), "snapshot_date", "mob", "principal", "overdue_principal")
    assert got == [(D(2026, 5, 31), 0, None, decimal.Decimal("0.00")),
                   (D(2026, 6, 30), 1, decimal.Decimal("400.00"), decimal.Decimal("0.00"))]


def test_roll_rate_needs_both_month_ends(spark):
    book = Book(spark, loans=[loan(1, disbursed=D(2024, 1, 1))], loan_states=[
        state(1, D(2025, 6, 1), D(2025, 8, 1), dpd=0),
        state(1, D(2025, 8, 1), D(2025, 9, 1), dpd=45),    # covers Aug 31
        state(1, D(2025, 10, 5), None, dpd=100),           # September end uncovered: a gap
    ])
    got = rows(marts.roll_rate(book, CFG), "snapshot_date", "previous_bucket", "current_bucket")
    assert got[:2] == [(D(2025, 7, 31), "0", "0"), (D(2025, 8, 31), "0", "31-60")]
    assert (D(2025, 9, 30)) not in [g[0] for g in got]
    assert (D(2025, 10, 31)) not in [g[0] for g in got]
    assert got[2] == (D(2025, 11, 30), "90+", "90+")


def test_first_payment_default_window(spark):
    due = D(2025, 9, 1)
    loans = [loan(k, disbursed=D(2025, 8, 1)) for k in range(1, 6)]
    schedule = [(k, due, 1, decimal.Decimal("1.00"), dt.datetime(2025, 8, 1)) for k in range(1, 6)]
    schedule.append((1, None, 2, decimal.Decimal("1.00"), dt.datetime(2025, 8, 1)))
    states = [state(1, due, None, dpd=5),                        # on the due day: too early
              state(2, due + dt.timedelta(days=1), None, dpd=1),
              state(3, due + dt.timedelta(days=15), None, dpd=9),
              state(4, due + dt.timedelta(days=16), None, dpd=9),  # too late
              state(5, due + dt.timedelta(days=3), None, dpd=0)]   # not overdue
    book = Book(spark, loans=loans, payment_schedule=schedule, loan_states=states)
    got = rows(marts.first_payment_default(book, CFG), "loan_id", "is_fpd")
    assert got == [(1001, False), (1002, True), (1003, True), (1004, False), (1005, False)]
    bands = rows(marts.first_payment_default_bands(book, CFG), "loan_id", "default_15", "default_30")
    assert bands[3] == (1004, False, True)


def test_portfolio_officer_handover_and_inclusive_end(spark):
    ts = dt.datetime(2025, 1, 1)
    book = Book(spark, loans=[loan(1, disbursed=D(2025, 1, 1))],
                loan_states=[state(1, D(2025, 8, 1), None), state(1, D(2025, 8, 10), None),
                             state(1, D(2025, 8, 20), None)],
                officer_assignments=[(1, 10, D(2025, 1, 1), D(2025, 8, 10), 1, ts),
                                     (1, 11, D(2025, 8, 10), None, 6, ts),
                                     (1, 12, D(2025, 8, 10), None, 5, ts)],
                users=[(10, "Officer Ten", "t", 1), (11, "Collector", "c", 1)])
    got = rows(marts.portfolio_snapshots(book, CFG), "snapshot_date", "officer_name", "officer_role")
    assert got == [(D(2025, 8, 1), "Officer Ten", "credit_officer"), (D(2025, 8, 10), "Collector", "collector"),
                   (D(2025, 8, 20), "Collector", "collector")]


def test_sampling_is_independent_of_partitioning(spark):
    book = Book(spark, loans=[loan(k) for k in range(1, 30)],
                loan_states=[state(k % 29 + 1, D(2025, 1 + k % 12, 1 + k % 27), None, principal=f"{k}.00", dpd=k % 5)
                             for k in range(400)])
    a = rows(marts.month_end_book(book, CFG), "loan_key", "snapshot_date", "principal")
    book.loan_states = book.loan_states.repartition(7)
    b = rows(marts.month_end_book(book, CFG), "loan_key", "snapshot_date", "principal")
    assert a == b


def test_compaction_keeps_sampling_answers(spark):
    book = Book(spark, loans=[loan(1)], loan_states=[
        state(1, D(2025, 7, 1), D(2025, 7, 5), principal="1.00"),
        state(1, D(2025, 7, 1), None, principal="2.00"),
        state(1, D(2025, 7, 1), None, principal="2.00"),
        state(1, D(2025, 9, 1), D(2025, 10, 1), principal="3.00")])
    compacted = temporal.compact_states(book.loan_states)
    assert rows(compacted, "valid_from", "versions") == [(D(2025, 7, 1), 3), (D(2025, 9, 1), 1)]
    raw = rows(temporal.sample_states(book.loan_states, "month_end", D(2025, 7, 31), D(2026, 6, 30)),
               "snapshot_date", "principal")
    again = rows(temporal.sample_states(compacted, "month_end", D(2025, 7, 31), D(2026, 6, 30)),
                 "snapshot_date", "principal")
    assert raw == again
