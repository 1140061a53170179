"""The six marts as lasting tables, brought up to date run after run.

A run takes in the source rows loaded since the last committed run, finds the
months of each mart that they touch, and writes these months anew::

    <warehouse>/<mart>/run=<n>-<attempt>/month=<first day>/...
    <warehouse>/_state/run=<n>-<attempt>/...   loans and users as the run saw them
    <warehouse>/_commits/<n>                   written last

The commit names the folder that holds each month of each mart, so one small
file takes all six tables from one state to the next.  A run that stops before
it changes nothing that a reader sees, and the next run starts from the last
commit, in any session.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.config import ReportConfig, add_months
from loanbook.functions import rules
from loanbook.operators import temporal
from loanbook.plans import jobs, marts
from loanbook.sources import fs
from loanbook.sources.tables import LoanTables

SOURCES = ("loans", "loan_states", "payment_schedule", "officer_assignments", "reserves")
# The day by whose month each mart is stored.
STORED_BY = {
    "disbursements": "disbursed_on",
    "portfolio_snapshots": "snapshot_date",
    "loan_reserves": "reserve_date",
    "first_payment_default": "disbursed_on",
    "vintage": "snapshot_date",
    "roll_rate": "snapshot_date",
}
# What the money of a mart adds up to.
MONEY = {
    "disbursements": "amount",
    "portfolio_snapshots": "principal",
    "loan_reserves": "principal_reserve + interest_reserve",
    "vintage": "principal",
    "roll_rate": "principal",
}


def _differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that only one of two tables has."""
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def _each_month(first: Column, last: Column | None, cfg: ReportConfig) -> Column:
    """A day in every month that a range of days touches; without ``last`` the range is open."""
    end = F.lit(cfg.last_month_end) if last is None else F.coalesce(F.last_day(last), F.lit(cfg.last_month_end))
    return F.explode(temporal.covered_month_ends(F.trunc(first, "month"), end, cfg.first_month_end, cfg.last_month_end)).alias("day")


def touched_months(known: LoanTables, new: LoanTables, loans: DataFrame, users: DataFrame,
                   cfg: ReportConfig) -> dict[str, list[dt.date]]:
    """Per mart, the months whose rows the ``new`` source rows may change.

    ``known`` holds all rows up to this run.  ``loans`` are those that are new
    or differ from the last run, also by their client status (an earlier loan
    of the customer may have arrived late); ``users`` likewise.
    """
    keys = loans.select("loan_key").distinct()
    states = new.loan_states.unionByName(known.loan_states.join(keys, "loan_key", "left_semi"))
    reserves = new.reserves.unionByName(known.reserves.join(keys, "loan_key", "left_semi"))
    assigned = new.officer_assignments.unionByName(
        known.officer_assignments.join(users.select("user_key").distinct(), "user_key", "left_semi"))
    # First payments: a new schedule, or arrears that begin within the days that count.
    overdue = new.loan_states.where("dpd > 0").select("loan_key").distinct()
    due = marts.first_due_dates(known.payment_schedule.join(overdue, "loan_key", "left_semi"))
    watched = (new.payment_schedule.select("loan_key")
               .unionByName(marts.first_overdue_start(new, due, cfg.fpd_days).select("loan_key")).distinct())

    before = cfg.roll_rate_month_ends[0]
    covered = states.select(F.explode(temporal.covered_month_ends(
        F.col("valid_from"), temporal.state_last_day(F.col("valid_to")), before, cfg.last_month_end)).alias("day"))
    on_book = loans.select(_each_month(F.col("disbursed_on"), None, cfg))
    responsible = assigned.select(_each_month(F.col("start_date"), F.col("end_date"), cfg))
    days = [
        (loans.select("disbursed_on"), ["disbursements", "first_payment_default"]),
        (known.status.join(watched, "loan_key", "left_semi").select("disbursed_on"), ["first_payment_default"]),
        (states.select("valid_from"), ["portfolio_snapshots"]),
        (responsible, ["portfolio_snapshots"]),
        (reserves.select("reserve_date"), ["loan_reserves"]),
        (covered, ["vintage", "roll_rate"]),
        (covered.select(F.date_add("day", 1)), ["roll_rate"]),  # the next month starts from this one's state
        (on_book, ["vintage"]),
    ]
    parts = [df.toDF("day").select(F.explode(F.array(*map(F.lit, names))).alias("mart"), F.trunc("day", "month").alias("month")).distinct()
             for df, names in days]
    touched = reduce(DataFrame.unionByName, parts).where(marts.in_period("month", cfg)).distinct()
    out: dict[str, list[dt.date]] = {name: [] for name in STORED_BY}
    for mart, month in touched.collect():  # at most one row for each mart and month of the period
        out[mart].append(month)
    return out


def refresh(t: LoanTables, warehouse: str, until: dt.datetime | None = None, cfg: ReportConfig = ReportConfig()) -> int:
    """Take in all rows loaded since the last run, up to ``until`` (UTC); returns the run's number, or 0 without new rows.

    Afterwards each mart equals its full build over all rows taken in so far.
    Users have no load time: their names are compared with those of the last run.
    """
    spark = t.loans.sparkSession
    last, done = jobs.last_commit(spark, warehouse)
    lo = done["hwm"] if done else None
    if until is not None:
        hi = rules.utc_micros(until)
    else:
        loads = reduce(DataFrame.unionByName, [getattr(t, s).select("loaded_at") for s in SOURCES])
        hi = loads.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    if hi is None or (lo is not None and hi <= lo):
        return 0

    run = f"run={last + 1}-{uuid.uuid4().hex[:8]}"
    known, new = copy.copy(t), copy.copy(t)
    for name in SOURCES:
        setattr(known, name, jobs.loaded_between(getattr(t, name), None, hi))
        setattr(new, name, jobs.loaded_between(getattr(t, name), lo, hi))

    def kept(df: DataFrame, name: str, folder: str = run) -> DataFrame:
        return spark.read.schema(df.schema).parquet(f"{warehouse}/_state/{folder}/{name}")

    known.status = None
    for name, df in (("loans", marts.loans_with_status(known, cfg)), ("users", t.users)):
        df.write.parquet(f"{warehouse}/_state/{run}/{name}")
    known.status, known.users = kept(marts.loans_with_status(known, cfg), "loans"), kept(t.users, "users")
    if done:
        changed = _differences(known.status, kept(known.status, "loans", done["state"]))
        months = touched_months(known, new, changed, _differences(known.users, kept(known.users, "users", done["state"])), cfg)
    else:
        months = {name: cfg.month_starts for name in STORED_BY}

    def write(name: str) -> tuple[str, dict]:
        """Write the touched months of a mart; returns its schema and where each of its months now is."""
        build, columns, _ = jobs.MART_BUILDERS[name]
        there = dict(done["marts"][name]["months"]) if done else {}
        if not months[name]:
            return name, done["marts"][name]
        # Vintages need all loans of the period; the others only see the months in question.
        span = cfg if name == "vintage" else replace(cfg, start=min(months[name]), end=add_months(max(months[name]), 1))
        rows = build(known, span).select(*columns)
        month = F.trunc(STORED_BY[name], "month")
        folder = f"{warehouse}/{name}/{run}"
        # Rebalancing gives each month as many files of even size as it needs.
        (rows.withColumn("month", month).where(F.col("month").isin(months[name])).hint("rebalance", "month")
         .write.partitionBy("month").parquet(folder))
        for m in months[name]:
            there.pop(m.isoformat(), None)  # a month may have lost all its rows
        there |= {d.split("=")[1]: run for d in fs.list_dirs(spark, folder) if d.startswith("month=")}
        return name, {"schema": rows.schema.jsonValue(), "months": there}

    with ThreadPoolExecutor(max_workers=len(STORED_BY)) as pool:
        tables = dict(pool.map(write, STORED_BY))
    fs.write_text(spark, f"{warehouse}/_commits/{last + 1}", json.dumps({"hwm": hi, "state": run, "marts": tables}))
    return last + 1


def read(spark: SparkSession, warehouse: str, mart: str) -> DataFrame:
    """A mart as of the last committed run."""
    run, done = jobs.last_commit(spark, warehouse)
    if not run:
        raise FileNotFoundError(f"no committed run of {warehouse}")
    table = done["marts"][mart]
    schema = StructType.fromJson(table["schema"])
    paths = [f"{warehouse}/{mart}/{folder}/month={month}" for month, folder in sorted(table["months"].items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows and money of every mart per month: of disbursement, reserve or snapshot."""
    parts = []
    for mart, day in STORED_BY.items():
        month = F.trunc("disbursed_on" if mart == "vintage" else day, "month")
        total = F.coalesce(F.sum(F.expr(MONEY[mart])), F.lit(0)) if mart in MONEY else F.lit(None)
        parts.append(read(spark, warehouse, mart).groupBy(month.alias("month"))
                     .agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(29,2)").alias("total"))
                     .select(F.lit(mart).alias("mart"), "month", "row_count", "total"))
    return reduce(DataFrame.unionByName, parts)
