"""Periods of responsibility against a day-by-day search, on made-up assignments."""

import datetime as dt
import random

from helpers import TS, D
from loanbook.operators.sweep import responsible_periods
from loanbook.sources.schemas import OFFICER_ASSIGNMENTS


def on_day(own, day):
    active = [a for a in own if a[2] <= day and (a[3] is None or day <= a[3])]
    best = min(active, key=lambda a: (-a[2].toordinal(), a[1], a[4] is None, a[4] or 0), default=None)
    return best and (best[1], best[4])


def test_periods_equal_the_days(spark):
    r, first = random.Random(5), D(2025, 1, 1)
    rows = []
    for k in range(60):
        for _ in range(r.randint(1, 8)):
            start = first + dt.timedelta(r.randrange(40))
            rows.append((k, r.randint(1, 3), start, r.choice([None, start + dt.timedelta(r.randint(-2, 15))]), r.choice([None, 5, 6]), TS))
    got = responsible_periods(spark.createDataFrame(rows + rows[:20], OFFICER_ASSIGNMENTS)).collect()
    days = {}
    for p in got:
        for n in range((p.segment_from - first).days, 70 if p.segment_to is None else (p.segment_to - first).days + 1):
            assert days.setdefault((p.loan_key, n), (p.user_key, p.officer_type_id)) == (p.user_key, p.officer_type_id)
    for k in range(60):
        want = [on_day([a for a in rows if a[0] == k], first + dt.timedelta(n)) for n in range(70)]
        assert [days.get((k, n)) for n in range(70)] == want
        # Neighbouring periods differ, or days without anyone lie between them.
        assert sum(p.loan_key == k for p in got) == sum(w is not None and w != before for before, w in zip([None, *want], want))


def test_a_loan_with_very_many_assignments(spark):
    rows = spark.range(100_000).selectExpr("1L loan_key", "id user_key", "date_add(date'2000-01-01', int(id div 20)) start_date",
                                           "date'2020-01-01' end_date", "6 officer_type_id")
    assert responsible_periods(rows).count() == 5000
