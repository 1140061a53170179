"""Physical plans: no Python in the marts, no Cartesian products or
single-partition exchanges (unpartitioned windows), partial
aggregation before the shuffle when sampling history, pruned scans."""

import pytest

from loanbook import reports

MARTS = ["disbursements", "month_end_book", "portfolio_snapshots", "loan_reserves", "first_payment_default",
         "vintage", "roll_rate", "portfolio_at_risk", "roll_rate_matrix", "vintage_curve", "officer_portfolio_quality",
         "overlapping_states", "state_gaps", "officer_responsibility_segments", "loan_sequence"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_no_python_or_cartesian(spark, sf, name):
    p = plan(getattr(reports, name)(spark, sf))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in p, bad


def test_sampling_reduces_before_shuffle(spark, sf):
    df = reports.month_end_book(spark, sf)
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max" in p
    assert "Generate explode" in p


def test_scan_prunes_columns_and_pushes_filters(spark, sf):
    p = plan(reports.loan_reserves(spark, sf))
    assert "PushedFilters" in p
    df = reports.first_due_date(spark, sf)
    scan = [line for line in plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "amount_due" not in scan and "instalment_no" not in scan


@pytest.mark.parametrize("name", ["disbursements", "portfolio_snapshots", "loan_reserves", "first_payment_default",
                                  "vintage", "roll_rate", "daily_book"])
def test_mart_builders_have_no_python_or_cartesian(spark, sf, name):
    from loanbook.config import ReportConfig
    from loanbook.plans import marts
    from loanbook.sources.tables import LoanTables

    p = plan(getattr(marts, name)(LoanTables(spark, sf), ReportConfig()))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in p, bad
    assert "Exchange" in p


def test_days_of_the_book_are_told_apart_after_the_last_exchange(spark, sf):
    from loanbook.config import ReportConfig
    from loanbook.plans import marts
    from loanbook.sources.tables import LoanTables

    p = marts.daily_book(LoanTables(spark, sf), ReportConfig(), tasks=12)._jdf.queryExecution().executedPlan().toString()
    above, found, _ = p.partition("Generate")
    assert found and "Exchange" not in above and "Exchange" in p


def test_picked_states_carry_each_column_once(spark, sf):
    from loanbook.functions import ordering
    from loanbook.operators.topn import candidate
    from loanbook.sources.tables import LoanTables

    state = LoanTables(spark, sf).loan_states.select(candidate(ordering.state_order(), ["loan_id", "valid_to", "dpd"]).alias("state"))
    names = state.schema["state"].dataType.names
    assert sorted(n for n in names if not n.startswith("_")) == sorted(
        ["valid_from", "valid_to", "principal", "dpd", "principal_dpd", "interest", "loaded_at", "loan_id"]) and len(names) == 9
