"""Business rules on hand-picked edge values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.functions import rules

D = dt.date


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_dpd_bucket_edges(spark):
    days = [(0,), (1,), (30,), (31,), (60,), (61,), (90,), (91,), (None,), (-3,)]
    got = one(spark, rules.dpd_bucket("d"), "d int", days)
    assert got == ["0", "1-30", "1-30", "31-60", "31-60", "61-90", "61-90", "90+", "90+", "90+"]


def test_eligibility_drops_null_and_excluded(spark):
    got = one(spark, rules.is_eligible("p"), "p int", [(1201,), (1205,), (None,), (1291,), (1290,)])
    assert got == [True, False, False, False, True]


def test_repayment_status_null_falls_through(spark):
    import decimal

    m = decimal.Decimal
    rows = [(5, m("10.00"), m("10.00")), (5, m("9.00"), m("10.00")), (5, m("11.00"), m("10.00")),
            (5, None, m("10.00")), (0, m("10.00"), m("10.00")), (None, m("10.00"), m("10.00"))]
    got = one(spark, rules.repayment_status("d", "p", "a"), "d int, p decimal(18,2), a decimal(18,2)", rows)
    assert got == ["none_repaid", "some_repaid", "some_repaid", "not_overdue", "not_overdue", "not_overdue"]


def test_officer_role_and_reserve_category(spark):
    assert one(spark, rules.officer_role("t"), "t int", [(5,), (6,), (1,), (None,)]) == [
        "lawyer", "collector", "credit_officer", "credit_officer"]
    assert one(spark, rules.reserve_category("t"), "t int", [(4,), (6,), (3,), (None,)]) == [
        "classified", "classified", "unclassified", "unclassified"]


def test_closed_same_day(spark):
    rows = [(D(2025, 1, 1), D(2025, 1, 1)), (D(2025, 1, 1), None), (D(2025, 1, 1), D(2025, 1, 2)), (None, None)]
    assert one(spark, rules.closed_same_day("d", "c"), "d date, c date", rows) == [True, False, False, False]


def test_covers_is_half_open_with_unbounded_nulls(spark):
    rows = [(D(2025, 1, 1), D(2025, 1, 31), D(2025, 1, 31)), (D(2025, 1, 1), D(2025, 2, 1), D(2025, 1, 31)),
            (None, D(2025, 2, 1), D(2025, 1, 31)), (D(2025, 2, 1), None, D(2025, 1, 31)),
            (D(2025, 1, 31), D(2025, 1, 31), D(2025, 1, 31))]
    got = one(spark, rules.covers("a", "b", "d"), "a date, b date, d date", rows)
    assert got == [False, True, True, False, False]


def test_active_on_is_closed_with_open_end(spark):
    rows = [(D(2025, 1, 1), D(2025, 1, 31), D(2025, 1, 31)), (D(2025, 1, 1), None, D(2030, 1, 1)),
            (D(2025, 2, 1), None, D(2025, 1, 31))]
    assert one(spark, rules.active_on("a", "b", "d"), "a date, b date, d date", rows) == [True, True, False]


def test_months_on_book(spark):
    rows = [(D(2025, 7, 31), D(2025, 7, 31)), (D(2025, 7, 1), D(2026, 6, 30)), (D(2025, 12, 31), D(2026, 1, 31))]
    assert one(spark, rules.months_on_book("a", "b"), "a date, b date", rows) == [0, 11, 1]


def test_name_key_merges_case_space_and_unicode_form(spark):
    # Made-up names: composed and decomposed forms of the same letter.
    composed, decomposed = "Émile  Zola ", "ÉMILE Zola"
    got = one(spark, rules.name_key(F.col("n")), "n string", [(composed,), (decomposed,), (None,)])
    assert got[0] == got[1] == "émile zola"
    assert got[2] is None


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bishkek")
    try:
        rows = [(dt.datetime(2026, 1, 31, 20, 0, tzinfo=dt.timezone.utc),)]
        got = one(spark, rules.utc_date("t"), "t timestamp", rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [D(2026, 1, 31)]


@pytest.mark.parametrize("bad", [(D(2025, 7, 2), D(2026, 7, 1)), (D(2025, 7, 1), D(2025, 7, 1))])
def test_config_rejects_bad_periods(bad):
    from loanbook.config import ReportConfig

    with pytest.raises(ValueError):
        ReportConfig(start=bad[0], end=bad[1])


def test_consecutive_months(spark):
    rows = [(D(2025, 1, 31), D(2025, 2, 28)), (D(2025, 1, 31), D(2025, 3, 31)), (D(2024, 12, 31), D(2025, 1, 31)),
            (D(2025, 2, 28), D(2025, 2, 28))]
    assert one(spark, rules.consecutive_months("a", "b"), "a date, b date", rows) == [True, False, True, False]


def test_month_calendar(spark):
    from loanbook.operators.temporal import month_calendar

    got = [(r.month_start, r.month_end) for r in month_calendar(spark, D(2025, 6, 15), D(2026, 6, 1))
           .orderBy("month_start").collect()]
    assert len(got) == 13
    assert got[0] == (D(2025, 6, 1), D(2025, 6, 30))
    assert got[8] == (D(2026, 2, 1), D(2026, 2, 28))
    assert got[-1] == (D(2026, 6, 1), D(2026, 6, 30))
