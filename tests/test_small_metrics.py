"""Metrics without reference SQL on small made-up books with odd rows."""

import pytest

from loanbook.config import ReportConfig
from loanbook.plans import metrics

from helpers import Book, D, loan, state

CFG = ReportConfig()


def test_approx_borrowers_small_book(spark):
    # Made-up loans: two customers, one customer with two loans, one NULL customer,
    # and an exact repeated state row.
    book = Book(spark, loans=[loan(1, customer=1), loan(2, customer=1), loan(3, customer=2), loan(4, customer=None)],
                loan_states=[state(k, D(2025, 1, 1), None) for k in (1, 2, 3, 4)] + [state(1, D(2025, 1, 1), None)])
    rows = metrics.approx_distinct_borrowers(book, CFG).collect()
    assert len(rows) == 12
    assert {(r.borrowers, r.book_rows) for r in rows} == {(2, 4)}


def test_markov_projection_small_book(spark):
    # Made-up history: loan 1 rolls 0 -> 1-30 -> 31-60 and stays; loan 2 stays current;
    # no loan is ever seen leaving 61-90 or 90+, so those buckets absorb.
    states = []
    for m in range(1, 13):
        start = D(2025, m, 1) if m >= 7 else D(2026, m, 1)
        states.append(state(2, start, None, dpd=0))
    states += [state(1, D(2025, 6, 1), D(2026, 4, 1), dpd=0),
               state(1, D(2026, 4, 1), D(2026, 5, 1), dpd=10),
               state(1, D(2026, 5, 1), None, dpd=40)]
    book = Book(spark, loans=[loan(1, disbursed=D(2025, 1, 1)), loan(2, disbursed=D(2025, 1, 1))],
                loan_states=states)
    got = {(r.horizon, r.bucket): r.share for r in metrics.markov_bucket_projection(book, CFG).collect()}
    # Jan-Jun 2026 transitions: from '0' 10 rows (loan 2 six times to '0', loan 1 three times
    # to '0' and once to '1-30'), '1-30' -> '31-60' once, '31-60' -> '31-60' once.
    p0 = {"0": 9 / 10, "1-30": 1 / 10}
    v = {"0": 0.5, "1-30": 0.0, "31-60": 0.5, "61-90": 0.0, "90+": 0.0}
    for h in range(1, 13):
        v = {"0": v["0"] * p0["0"], "1-30": v["0"] * p0["1-30"], "31-60": v["1-30"] + v["31-60"],
             "61-90": v["61-90"], "90+": v["90+"]}
        for b, x in v.items():
            assert got[(h, b)] == pytest.approx(x)
