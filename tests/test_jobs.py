"""Published tables: replacement, exactly-once appends, restarts and merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.compare import diff
from loanbook.config import ReportConfig
from loanbook.plans import jobs, marts, quality
from loanbook.session import run_folder
from loanbook.sources import fs, sinks
from loanbook.sources.tables import LoanTables, SchemaMismatch, read_table

from helpers import Book, loan

CFG = ReportConfig()


def test_replace_table_keeps_previous_version_readable(spark):
    table = f"{run_folder(spark, 'replace')}/t"
    sinks.replace_table(spark.range(3), table)
    first = sinks.current_version(spark, table)
    sinks.replace_table(spark.range(5), table)
    assert sinks.read_current(spark, table).count() == 5
    assert spark.read.parquet(first).count() == 3
    # A version folder without a success marker (a crashed write) is ignored.
    spark.range(9).write.parquet(f"{table}/v=999999999999999")
    fs.delete_own(spark, f"{table}/v=999999999999999/_SUCCESS")
    assert sinks.read_current(spark, table).count() == 5


def test_reserve_append_is_exactly_once_across_a_crash(spark, sf):
    t = LoanTables(spark, sf)
    table = f"{run_folder(spark, 'append')}/loan_reserves"
    jobs.append_new_reserves(t, table, dt.datetime(2025, 6, 1), CFG)
    # Simulate a run that wrote its rows and stopped before committing.
    rows = marts.loan_reserves(t, CFG, reserves=t.reserves.where(F.col("loaded_at") > F.lit("2025-06-01")))
    sinks.write_once(rows, f"{table}/data/run=2")
    assert jobs.last_commit(spark, table)[0] == 1
    jobs.append_new_reserves(t, table, dt.datetime(2026, 1, 1), CFG)
    jobs.append_new_reserves(t, table, None, CFG)
    assert jobs.append_new_reserves(t, table, None, CFG) == 0
    got = jobs.read_appended(spark, table, marts.RESERVE_COLUMNS).toPandas()
    want = marts.loan_reserves(t, CFG).toPandas()
    assert diff(got, want) == ""


@pytest.mark.parametrize("marks", [[None], [dt.datetime(2025, 12, 1), dt.datetime(2026, 3, 15), None]])
def test_incremental_portfolio_equals_full_build(spark, sf, marks):
    t = LoanTables(spark, sf)
    table = f"{run_folder(spark, 'portfolio')}/portfolio"
    for m in marks:
        jobs.refresh_portfolio(t, table, m, CFG)
    got = jobs.read_portfolio(spark, table).toPandas()
    assert diff(got, marts.portfolio_snapshots(t, CFG).toPandas()) == ""


def test_refresh_all_marts_rerun_gives_same_counts(spark, sf):
    warehouse = run_folder(spark, "refresh")
    t1 = jobs.refresh_all_marts(LoanTables(spark, sf), warehouse, CFG).collect()
    t2 = jobs.refresh_all_marts(LoanTables(spark, sf), warehouse, CFG).collect()
    assert sorted(t1) == sorted(t2)
    assert len(t1) == 6
    statuses = {}
    for name in ("disbursements", "vintage", "portfolio_snapshots"):
        for r in sinks.read_current(spark, f"{warehouse}/{name}").select("loan_id", "client_status").collect():
            assert statuses.setdefault(r.loan_id, r.client_status) == r.client_status


def test_merges_are_idempotent(spark, sf):
    t = LoanTables(spark, sf)
    once = quality.merge_latest_reserves(None, t.reserves)
    twice = quality.merge_latest_reserves(once, once)
    assert diff(once.toPandas(), twice.toPandas()) == ""
    older = t.reserves.withColumn("loaded_at", F.col("loaded_at") - F.expr("INTERVAL 400 DAYS"))
    assert diff(quality.merge_latest_reserves(once, older).toPandas(), once.toPandas()) == ""
    sched = quality.merge_current_schedule(None, t.payment_schedule)
    assert diff(quality.merge_current_schedule(sched, t.payment_schedule).toPandas(), sched.toPandas()) == ""


def test_key_validation(spark):
    # Made-up broken keys: a NULL key, a repeated key and a loan_id on two keys.
    book = Book(spark, loans=[loan(1), loan(2), loan(3)])
    bad = book.loans.union(book.loans.where("loan_key = 2")).union(
        book.loans.where("loan_key = 3").withColumn("loan_key", F.lit(None).cast("bigint"))).union(
        book.loans.where("loan_key = 1").withColumn("loan_key", F.lit(7).cast("bigint")))
    clean, quarantine = quality.validate_loans(bad)
    got = sorted(((r.loan_key, r.loan_id, r.reason) for r in quarantine.collect()), key=repr)
    assert got == sorted([(2, 1002, "repeated_key"), (2, 1002, "repeated_key"), (None, 1003, "null_key"),
                          (None, 1003, "loan_id_conflict"), (3, 1003, "loan_id_conflict"),
                          (1, 1001, "loan_id_conflict"), (7, 1001, "loan_id_conflict")], key=repr)
    assert clean.count() == 0
    with pytest.raises(ValueError):
        quality.assert_loan_keys(bad)
    quality.assert_loan_keys(book.loans)


def test_reader_rejects_drifted_files(spark, tmp_path):
    base = str(tmp_path)
    spark.range(3).withColumnRenamed("id", "loan_key").write.parquet(f"{base}/users.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, base, "users")


def test_state_validation_accounts_for_every_row(spark, sf):
    from functools import reduce

    t = LoanTables(spark, sf)
    clean, bad = quality.validate_loan_states(t.loan_states, t.loans)
    cols = t.loan_states.columns
    broken = bad.select(*cols).distinct().alias("b")
    src = t.loan_states.alias("s")
    same = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols])
    broken_rows = src.join(broken, same, "left_semi").count()
    assert clean.count() + broken_rows == t.loan_states.count()
    assert bad.where("reason = 'null_start'").count() == t.loan_states.where("valid_from IS NULL").count()


def test_reserve_roll_forward_balances(spark, sf):
    from loanbook.plans import metrics

    for r in metrics.reserve_movement(LoanTables(spark, sf), CFG).collect():
        assert r.opening + r.added + r.changed - r.released == r.closing


def test_dashboard_replaces_only_recomputed_months(spark):
    table = f"{run_folder(spark, 'dash')}/dash"
    first = spark.createDataFrame([(dt.date(2025, 7, 31), 1, 10), (dt.date(2025, 8, 31), 1, 20)],
                                  "month_end date, branch_id int, v int")
    jobs.replace_months(first, table, "month_end", [dt.date(2025, 7, 31), dt.date(2025, 8, 31)])
    again = spark.createDataFrame([(dt.date(2025, 8, 31), 1, 21), (dt.date(2025, 9, 30), 1, 30)],
                                  "month_end date, branch_id int, v int")
    jobs.replace_months(again, table, "month_end", [dt.date(2025, 8, 31), dt.date(2025, 9, 30)])
    got = sorted((r.month_end, r.v) for r in sinks.read_current(spark, table).collect())
    assert got == [(dt.date(2025, 7, 31), 10), (dt.date(2025, 8, 31), 21), (dt.date(2025, 9, 30), 30)]


def test_command_line_lists_every_report():
    from loanbook import reports
    from loanbook.__main__ import available

    names = available()
    assert "portfolio_at_risk" in names and "refresh_all_marts" in names
    assert all(callable(getattr(reports, n)) for n in names)
