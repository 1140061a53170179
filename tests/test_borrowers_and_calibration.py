"""Borrower sketches against exact counts; calibrated risks against observed default rates."""

import pandas as pd
import pytest

from conftest import duck
from helpers import Book, D, loan, state
from loanbook import reports
from loanbook.config import ReportConfig
from loanbook.plans import borrowers, calibration
from loanbook.plans.reference_sql import MONTH_END_BOOK

CFG = ReportConfig()
EXACT = f"""
WITH seen AS (SELECT b.snapshot_date AS e, l.branch_id, l.customer_key FROM ({MONTH_END_BOOK}) b JOIN loans l USING (loan_key)),
ends AS (SELECT DISTINCT e FROM seen)
SELECT a.e AS first_month_end, z.e AS last_month_end, branch_id, count(DISTINCT customer_key) AS borrowers
FROM ends a JOIN ends z ON a.e <= z.e JOIN seen s ON s.e BETWEEN a.e AND z.e
GROUP BY GROUPING SETS ((a.e, z.e, branch_id), (a.e, z.e))
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_borrowers_match_exact_counts(spark, data_root, scale):
    def keyed(df):
        return {(str(r.first_month_end)[:10], str(r.last_month_end)[:10], None if pd.isna(r.branch_id) else int(r.branch_id)): r.borrowers
                for r in df.itertuples()}
    got = keyed(reports.borrowers_over_spans(spark, f"{data_root}/{scale}").toPandas())
    want = keyed(duck(f"{data_root}/{scale}", EXACT))
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= (2 if n < 40 else 0.05 * n) for k, n in want.items())


def test_new_month_leaves_earlier_summaries(spark, tmp_path):
    # Made-up loans: one customer in two branches, and one loan without a customer.
    book = Book(spark, loans=[loan(1, customer=1), loan(2, customer=1, branch=2), loan(3, branch=3)],
                loan_states=[state(k, D(2025, 1, 1), None) for k in (1, 2, 3)])
    table, ends = f"{tmp_path}/summaries", CFG.month_ends[:2]
    borrowers.store_summaries(book, table, ends[:1], CFG)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.glob("summaries/snapshot_date=2025-07-31/*.parquet")}
    borrowers.store_summaries(book, table, ends[1:], CFG)
    assert before and before == {f: f.stat().st_mtime_ns for f in tmp_path.glob("summaries/snapshot_date=2025-07-31/*.parquet")}
    rows = borrowers.borrowers_over_spans(spark.read.schema(borrowers.SUMMARY_SCHEMA).parquet(table), ends).collect()
    assert len(rows) == 12 and {(r.branch_id, r.borrowers) for r in rows} == {(1, 1), (2, 1), (3, 0), (None, 1)}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_calibrated_risks_match_default_rates(spark, data_root, scale):
    df = reports.calibrated_default_risk(spark, f"{data_root}/{scale}").toPandas().sort_values(["pd", "loan_id"], ignore_index=True)
    assert df.pd.between(0, 1).all() and df.sort_values(["score", "pd"]).pd.is_monotonic_increasing
    assert (df.groupby("score").pd.nunique() == 1).all()
    if df.label.value_counts().min() < 50:
        pytest.skip("too few outcomes to judge")
    for i in range(3):
        group = df[len(df) * i // 3:len(df) * (i + 1) // 3]
        mean = group.pd.mean()
        assert abs(group.label.mean() - mean) <= mean / 4 + 3 * (mean / len(group)) ** 0.5
    ranks = df.pd.rank()
    bad = df.label == 1
    assert (ranks[bad].mean() - (bad.sum() + 1) / 2) / (~bad).sum() >= 0.6


def test_relation_rises_and_never_promises_safety(spark):
    # Made-up scores: no defaults below 0.5, half of the loans above it.
    rows = [(i / 1000, int(i > 500 and i % 2)) for i in range(1000)]
    relation = calibration.fit(spark.createDataFrame(rows, "score double, label int"))
    low, high = (relation.predict(x) for x in (0.1, 0.9))
    assert 0 < low < 0.01 and high == pytest.approx(0.5, abs=0.03)
