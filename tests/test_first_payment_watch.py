"""Reports on first payments as made-up state rows land, over stops and in any batches."""

import datetime as dt

from helpers import D, state
from loanbook.sources.schemas import LOAN_STATES
from loanbook.streaming import jobs


def at(month, day):
    return dt.datetime(2025, month, day, 12)


def test_reports_follow_the_stream(spark, tmp_path):
    due = spark.createDataFrame([(k, D(2025, 9, 10)) for k in (1, 2, 3)] + [(4, D(2025, 12, 1))], "loan_key bigint, first_due_date date")
    landing, table, ckpt = (f"{tmp_path}/{n}" for n in ("landing", "table", "ckpt"))

    def land(*rows):
        spark.createDataFrame(rows, LOAN_STATES).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_first_payment_watch(spark, landing, due, table, ckpt)
        log = spark.read.schema(jobs.WATCH_SCHEMA + ", batch bigint").parquet(table).where("loan_key is not null")
        last = log.agg({"batch": "max"}).first()[0]
        return {(r.loan_key, r.outcome) for r in log.where(log.batch == last).collect()}

    bad = state(1, D(2025, 9, 11), None, dpd=1, loaded=at(9, 12))
    assert land(bad, bad, state(2, D(2025, 9, 10), None, dpd=5, loaded=at(9, 11))) == {(1, "default")}  # the due date itself does not count
    assert land(state(2, D(2025, 9, 20), None, dpd=0, loaded=at(9, 27))) == {(1, "passed"), (2, "passed"), (3, "passed")}
    assert land(state(3, D(2025, 9, 25), None, dpd=2, loaded=at(10, 9)), state(9, D(2025, 9, 25), None, dpd=2, loaded=at(10, 9))) == {(3, "default")}

    now = {r.loan_key: (r.outcome, r.reported_at and r.reported_at.day) for r in
           jobs.read_first_payment_watch(spark, table, due, D(2025, 10, 9)).collect()}
    assert now == {1: ("default", 12), 2: ("passed", None), 3: ("default", 9), 4: ("open", None)}
