"""Updates lose nothing: streams, republished months, empty marts, late rows and standing tables."""

import datetime as dt

from helpers import Book, D, loan, state
from loanbook import reports
from loanbook.config import ReportConfig
from loanbook.plans import jobs, metrics, models
from loanbook.sources import sinks
from loanbook.sources.schemas import LOAN_STATES, RESERVES
from loanbook.streaming import jobs as streams

CFG = ReportConfig()
MICRO = dt.timedelta(microseconds=1)


def test_rows_a_microsecond_apart_both_arrive_and_bad_rows_say_why(spark, tmp_path):
    at = dt.datetime(2025, 8, 1, 12, 0, 0, 5)
    good = state(1, D(2025, 8, 1), None, loaded=at)
    rows = [good, good, (*good[:-1], at + MICRO), state(1, D(2025, 8, 5), D(2025, 8, 5)), state(9, D(2025, 8, 1), None)]
    book = Book(spark, loans=[loan(1)])
    landing, out = f"{tmp_path}/landing", str(tmp_path)
    for part in (rows[:2], rows[1:]):  # the second run starts from the first one's checkpoint
        spark.createDataFrame(part, LOAN_STATES).write.mode("append").parquet(landing)
        streams.run_state_ingest(spark, landing, book.loans, f"{out}/clean", f"{out}/bad", f"{out}/checkpoint", files_per_batch=1)
    clean = streams.read_ingested(spark, f"{out}/clean").collect()
    assert sorted(r.loaded_at for r in clean) == [at, at + MICRO]
    bad = spark.read.parquet(f"{out}/bad")
    assert {r.loan_key for r in bad.collect()} == {1, 9} and bad.where("reason is null").isEmpty()


def test_a_month_recomputed_to_nothing_loses_its_old_rows(spark, tmp_path):
    table = f"{tmp_path}/t"
    july, august = D(2025, 7, 31), D(2025, 8, 31)
    rows = spark.createDataFrame([(july, 1), (august, 2)], "month_end date, n int")
    jobs.replace_months(rows, table, "month_end", [july, august])
    jobs.replace_months(rows.where("false"), table, "month_end", [august])
    assert [(r.month_end, r.n) for r in sinks.read_current(spark, table, rows.schema).collect()] == [(july, 1)]


def test_refresh_of_empty_marts_leaves_the_tables_alone(spark, tmp_path):
    book = Book(spark, loans=[loan(1)])
    counts = {r.mart: r.row_count for r in jobs.refresh_all_marts(book, str(tmp_path), CFG).collect()}
    assert len(counts) == 6 and counts["disbursements"] == 1 and counts["portfolio_snapshots"] == 0
    assert not hasattr(book, "status")


def test_a_reserve_within_the_month_is_no_month_end_balance(spark):
    def reserve(day, amount):
        return (1, 1001, day, 1, "A", amount, amount - amount, None, dt.datetime(2025, 10, 1))

    from decimal import Decimal

    rows = [reserve(D(2025, 8, 15), Decimal("10.00")), reserve(D(2025, 9, 30), Decimal("4.00"))]
    book = Book(spark, loans=[loan(1)])
    book.reserves = spark.createDataFrame(rows, RESERVES)
    moved = {r.snapshot_date: r for r in metrics.reserve_movement(book, CFG).collect()}
    assert moved[D(2025, 9, 30)].opening == 0 and moved[D(2025, 9, 30)].added == 4
    assert metrics.reserve_class_migration(book, CFG).isEmpty()


def test_survival_goes_by_loan_key(spark):
    # Loan 1's overdue state carries loan 2's number.
    book = Book(spark, loans=[loan(1, customer=1), loan(2, customer=2)], loan_states=[state(1, D(2025, 9, 9), None, dpd=31, loan_id=1002)])
    at_60 = {r.t: r for r in metrics.survival_to_30_dpd(book, CFG).collect()}[60]
    assert (at_60.at_risk, round(at_60.survival, 6)) == (1, 0.5)


def test_rows_loaded_later_change_no_feature(spark):
    day = D(2025, 6, 30)
    known = state(1, D(2025, 6, 1), None, dpd=20, loaded=dt.datetime(2025, 6, 2))
    later = state(1, D(2025, 6, 20), None, dpd=0, loaded=dt.datetime(2025, 9, 20))
    seen = []
    for states in ([known], [known, later]):
        book = Book(spark, loans=[loan(1, disbursed=D(2025, 1, 10))], loan_states=states)
        seen.append(models.observations(book, [day], CFG).select(*models.FEATURES).first())
    assert seen[0] == seen[1] and seen[0].dpd_now == 20


def test_a_standing_table_goes_on_from_the_last_run(spark, sf, tmp_path):
    table = f"{tmp_path}/reserves"
    first = reports.loan_reserves_incremental_append(spark, sf, table).count()
    assert reports.loan_reserves_incremental_append(spark, sf, table).count() == first
    assert jobs.last_commit(spark, table)[0] == 1


def test_load_time_filter_reaches_the_scan(spark, sf):
    plan = reports.bitemporal_state_as_of(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(loaded_at" in plan
