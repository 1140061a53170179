"""The standing marts equal full builds however the rows arrive, and a failed run changes nothing."""

import datetime as dt

import pytest

from helpers import Book, D, loan, state
from loanbook.compare import diff
from loanbook.config import ReportConfig
from loanbook.plans import jobs, standing
from loanbook.session import run_folder
from loanbook.sources.tables import LoanTables

CFG = ReportConfig()


def assert_complete(spark, t, warehouse):
    for mart, (build, columns, _) in jobs.MART_BUILDERS.items():
        assert diff(standing.read(spark, warehouse, mart).toPandas(), build(t, CFG).select(*columns).toPandas()) == "", mart


@pytest.mark.parametrize("scale, marks", [("sf0.01", [dt.datetime(2025, 11, 20, 3), dt.datetime(2025, 11, 21), dt.datetime(2026, 5, 2)]),
                                          ("odd", [dt.datetime(2024, 1, 1), dt.datetime(2026, 2, 10)])])
def test_runs_of_any_size_end_at_the_full_marts(spark, data_root, scale, marks):
    base, warehouse = f"{data_root}/{scale}", run_folder(spark, "standing")
    for mark in marks:
        assert standing.refresh(LoanTables(spark, base), warehouse, mark, CFG)
    # Another session goes on from what the files say.
    other = spark.newSession()
    assert standing.refresh(LoanTables(other, base), warehouse, None, CFG) == len(marks) + 1
    assert standing.refresh(LoanTables(other, base), warehouse, None, CFG) == 0
    assert_complete(spark, LoanTables(spark, base), warehouse)


def books(spark, *loads, **fixed):
    """Made-up books that grow load by load; each load is a day's new rows."""
    rows = {}
    for day, load in enumerate(loads, 1):
        for name, new in load.items():
            rows.setdefault(name, []).extend((*r[:-1], dt.datetime(2026, 7, day)) for r in new)
        yield Book(spark, **fixed, **rows)


def test_late_rows_reach_every_month_they_change(spark, tmp_path):
    early = state(1, D(2025, 7, 3), None, "100.00")
    steps = books(spark, {"loans": [loan(1, customer=1, disbursed=D(2025, 8, 1))], "loan_states": [early, state(2, D(2026, 1, 5), None)]},
                  # An earlier loan of the same customer makes the first one a repeat loan, in all months.
                  {"loans": [loan(2, customer=1, disbursed=D(2025, 7, 1))]},
                  {"officer_assignments": [(1, 7, D(2025, 7, 1), None, 6, None)], "payment_schedule": [(1, D(2025, 9, 1), 1, None, None)]},
                  {"loan_states": [state(1, D(2025, 9, 10), D(2025, 10, 10), "90.00", 9)]})
    for book in steps:
        assert standing.refresh(book, str(tmp_path), None, CFG)
        assert_complete(spark, book, str(tmp_path))
    layout = jobs.last_commit(spark, str(tmp_path))[1]["marts"]["roll_rate"]["months"]
    assert layout["2025-09-01"].startswith("run=4-") and layout["2026-03-01"].startswith("run=2-")
    # A new name of an employee comes with the next run.
    book.users = spark.createDataFrame([(7, "New Name", "x", 1)], book.users.schema)
    book.reserves = spark.createDataFrame([(1, 1001, D(2025, 7, 31), 1, "A", None, None, None, dt.datetime(2026, 7, 9))], book.reserves.schema)
    assert standing.refresh(book, str(tmp_path), None, CFG) == 5
    assert_complete(spark, book, str(tmp_path))


def test_months_can_lose_all_their_rows(spark, tmp_path):
    first = Book(spark, loans=[loan(1), loan(2, disbursed=D(2025, 9, 1))], loan_states=[state(1, D(2025, 8, 10), None)])
    standing.refresh(first, str(tmp_path), None, CFG)
    # The loan turns out to be of a product that is not reported.
    second = Book(spark, loans=[(*loan(1, product=1205)[:-1], dt.datetime(2026, 1, 1)), loan(2, disbursed=D(2025, 9, 1))],
                  loan_states=[state(1, D(2025, 8, 10), None)])
    standing.refresh(second, str(tmp_path), None, CFG)
    assert_complete(spark, second, str(tmp_path))
    assert standing.read(spark, str(tmp_path), "roll_rate").isEmpty()


def test_a_failed_run_leaves_the_last_tables(spark, tmp_path, monkeypatch):
    one, two = books(spark, {"loans": [loan(1)]}, {"loans": [loan(2)]})
    standing.refresh(one, str(tmp_path), None, CFG)

    def stop(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(standing.fs, "write_text", stop)
        with pytest.raises(OSError):
            standing.refresh(two, str(tmp_path), None, CFG)
    assert_complete(spark, one, str(tmp_path))
    assert standing.refresh(two, str(tmp_path), None, CFG) == 2
    assert_complete(spark, two, str(tmp_path))
