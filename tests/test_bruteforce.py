"""Operators without a simple SQL statement, checked against Python brute force
on random made-up histories, and approximate metrics checked against exact ones."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook import reports
from loanbook.plans import quality

from conftest import duck
from helpers import Book, D, state

BASE_DAY = D(2025, 1, 1)


def random_ranges(seed, loans=6, per_loan=7):
    rnd = random.Random(seed)
    out = []
    for key in range(1, loans + 1):
        for _ in range(rnd.randint(0, per_loan)):
            a = None if rnd.random() < 0.1 else BASE_DAY + dt.timedelta(days=rnd.randint(0, 40))
            b = None if rnd.random() < 0.15 else BASE_DAY + dt.timedelta(days=rnd.randint(0, 45))
            out.append((key, a, b))
            if rnd.random() < 0.2:
                out.append((key, a, b))          # exact repeat
    return out


def covered(a, b, day):
    return (a is None or a <= day) and (b is None or day < b)


@pytest.mark.parametrize("seed", range(4))
def test_overlaps_and_gaps_match_day_by_day(spark, seed):
    ranges = random_ranges(seed)
    book = Book(spark, loan_states=[state(k, a, b) for k, a, b in ranges])
    days = [BASE_DAY + dt.timedelta(days=i) for i in range(-3, 50)]
    distinct = {(k, a, b) for k, a, b in ranges if not (a and b and b <= a)}
    expect_overlap = {}
    for k, a, b in distinct:
        others = 0
        for k2, a2, b2 in distinct:
            if k2 == k and (a2, b2) != (a, b):
                lo_ok = a is None or b2 is None or a < b2
                hi_ok = a2 is None or b is None or a2 < b
                others += lo_ok and hi_ok
        if others:
            expect_overlap[(k, a, b)] = others
    got = {(r.loan_key, r.valid_from, r.valid_to): r.other_ranges
           for r in quality.overlapping_states(book.loan_states).collect()}
    assert got == expect_overlap
    expect_gaps = set()
    for k in {k for k, _, _ in distinct}:
        mine = [(a, b) for kk, a, b in distinct if kk == k]
        flags = [any(covered(a, b, d) for a, b in mine) for d in days]
        first = next((i for i, f in enumerate(flags) if f), None)
        last = max((i for i, f in enumerate(flags) if f), default=None)
        i = first
        while first is not None and i <= last:
            if not flags[i]:
                j = i
                while not flags[j]:
                    j += 1
                expect_gaps.add((k, days[i], days[j], (days[j] - days[i]).days))
                i = j
            i += 1
    got_gaps = {(r.loan_key, r.gap_from, r.gap_to, r.gap_days) for r in quality.state_gaps(book.loan_states).collect()}
    assert got_gaps == expect_gaps


@pytest.mark.parametrize("seed", range(4))
def test_responsibility_segments_match_day_by_day(spark, seed):
    rnd = random.Random(100 + seed)
    ts = dt.datetime(2025, 1, 1)
    rows = []
    for key in range(1, 5):
        for _ in range(rnd.randint(1, 5)):
            s = BASE_DAY + dt.timedelta(days=rnd.randint(0, 30))
            e = None if rnd.random() < 0.3 else s + dt.timedelta(days=rnd.randint(0, 20))
            rows.append((key, rnd.randint(1, 3), s, e, rnd.choice([1, 5, 6, None]), ts))
    book = Book(spark, officer_assignments=rows)
    got = {(r.loan_key, r.segment_from, r.segment_to, r.user_key, r.officer_type_id)
           for r in quality.officer_responsibility_segments(book.officer_assignments).collect()}
    # Day 80 lies after every end, so a run still going then never ends.
    expect = set()
    for key in range(1, 5):
        mine = sorted({r[:5] for r in rows if r[0] == key})
        prev, start = None, None
        for i in range(81):
            d = BASE_DAY + dt.timedelta(days=i)
            act = [r for r in mine if r[2] <= d and (r[3] is None or d <= r[3])]
            act.sort(key=lambda r: (-r[2].toordinal(), r[1], (r[4] is None, r[4] or 0)))
            who = (act[0][1], act[0][4]) if act else None
            if who != prev:
                if prev is not None:
                    expect.add((key, start, d - dt.timedelta(days=1), *prev))
                prev, start = who, d
        if prev is not None:
            expect.add((key, start, None, *prev))
    assert got == expect


def test_survival_matches_product_limit(spark, sf):
    got = {(r.client_status, r.t): (r.at_risk, r.survival) for r in reports.survival_to_30_dpd(spark, sf).collect()}
    spells = duck(sf, """
        WITH d AS (SELECT * FROM loans), ev AS (SELECT loan_key, min(valid_from) e FROM loan_states
                   WHERE dpd > 30 AND valid_from IS NOT NULL GROUP BY loan_key)
        SELECT loan_id, e, closed_on, disbursed_on FROM d LEFT JOIN ev USING (loan_key)""")
    status = {r.loan_id: r.client_status for r in reports.disbursements(spark, sf).collect()}
    times = {}
    for r in spells.itertuples():
        if r.loan_id not in status:
            continue
        end = r.e if r.e is not None and str(r.e) != "NaT" else (
            r.closed_on if r.closed_on is not None and str(r.closed_on) != "NaT" else dt.date(2026, 8, 5))
        t = max((np.datetime64(end, "D") - np.datetime64(r.disbursed_on, "D")).astype(int), 0)
        times.setdefault(status[r.loan_id], []).append((t, str(r.e) not in ("None", "NaT")))
    for s, spell in times.items():
        for h in range(30, 361, 30):
            surv = 1.0
            for u in sorted({t for t, ev in spell if ev and t <= h}):
                n = sum(1 for t, _ in spell if t >= u)
                d = sum(1 for t, ev in spell if ev and t == u)
                surv *= 1 - d / n
            at_risk = sum(1 for t, _ in spell if t >= h)
            assert got[(s, h)][0] == at_risk
            assert got[(s, h)][1] == pytest.approx(surv, abs=1e-9)


def test_markov_projection_matches_numpy(spark, sf):
    got = {(r.horizon, r.bucket): r.share for r in reports.markov_bucket_projection(spark, sf).collect()}
    buckets = ["0", "1-30", "31-60", "61-90", "90+"]
    roll = reports.roll_rate(spark, sf).where("snapshot_date >= '2026-01-31'").toPandas()
    p = np.zeros((5, 5))
    for (a, b), n in roll.groupby(["previous_bucket", "current_bucket"]).size().items():
        p[buckets.index(a), buckets.index(b)] = n
    for i in range(5):
        p[i] = p[i] / p[i].sum() if p[i].sum() else np.eye(5)[i]
    book = reports.month_end_book(spark, sf).where("snapshot_date = '2026-06-30'")
    from loanbook.functions.rules import dpd_bucket
    counts = dict(book.groupBy(dpd_bucket("principal_dpd").alias("b")).count().collect())
    v = np.array([counts.get(b, 0) for b in buckets], dtype=float)
    v /= v.sum()
    for h in range(1, 13):
        v = v @ p
        for i, b in enumerate(buckets):
            assert got[(h, b)] == pytest.approx(v[i], abs=1e-9)
        assert sum(got[(h, b)] for b in buckets) == pytest.approx(1.0)


def test_approx_distinct_borrowers_within_tolerance(spark, sf):
    got = reports.approx_distinct_borrowers(spark, sf).toPandas()
    book = reports.month_end_book(spark, sf)
    loans = spark.read.parquet(f"{sf}/loans.parquet").select("loan_key", "customer_key", "branch_id")
    exact = (book.join(loans, "loan_key").groupBy("snapshot_date", "branch_id")
             .agg(F.count_distinct("customer_key").alias("x"), F.count(F.lit(1)).alias("n")).toPandas())
    m = got.merge(exact, on=["snapshot_date", "branch_id"])
    assert len(m) == len(got) == len(exact)
    assert (m.book_rows == m.n).all()
    for r in m.itertuples():
        assert abs(r.borrowers - r.x) <= (2 if r.x < 40 else 0.05 * r.x)


def test_approx_quantiles_rank_error(spark, sf):
    got = reports.approx_principal_quantiles(spark, sf).collect()
    book = reports.month_end_book(spark, sf).where("principal IS NOT NULL")
    loans = spark.read.parquet(f"{sf}/loans.parquet").select("loan_key", "product_id")
    values = {}
    for r in book.join(loans, "loan_key").select("snapshot_date", "product_id", "principal").collect():
        values.setdefault((r.snapshot_date, r.product_id), []).append(r.principal)
    for r in got:
        vals = values[(r.snapshot_date, r.product_id)]
        n = len(vals)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in vals
            assert sum(v < x for v in vals) <= q * n + 0.01 * n
            assert sum(v <= x for v in vals) >= q * n - 0.01 * n


def test_default_model_quality(spark, data_root):
    df = reports.default_probability_model(spark, f"{data_root}/sf0.1").toPandas()
    assert df.loan_id.is_unique
    assert ((df.pd >= 0) & (df.pd <= 1)).all()
    pos, neg = int(df.label.sum()), int((1 - df.label).sum())
    if min(pos, neg) < 50:
        pytest.skip("too few observations of one label to judge quality")
    ranks = df.pd.rank(method="average")
    auc = (ranks[df.label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.65
    assert abs(df.pd.mean() - df.label.mean()) <= 0.4 * df.label.mean()
