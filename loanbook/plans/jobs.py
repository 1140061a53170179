"""Batch jobs that publish tables: the full refresh, the dashboard and the
incremental refreshes.

Incremental jobs keep their progress as committed runs::

    <table>/data/run=<n>/...       rows written by run n
    <table>/_commits/<n>           written last; holds run n's high-water mark

A run that stops before its commit marker leaves no visible trace: the next
attempt reuses the same run number and overwrites that run's folder, so no
row is lost or repeated.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import ReportConfig, add_months
from loanbook.functions import rules
from loanbook.plans import marts, quality
from loanbook.sources import fs, sinks
from loanbook.sources.tables import LoanTables

MART_BUILDERS = {
    "disbursements": (marts.disbursements, marts.DISBURSEMENT_COLUMNS, None),
    "portfolio_snapshots": (marts.portfolio_snapshots, marts.PORTFOLIO_COLUMNS, "snapshot_date"),
    "loan_reserves": (marts.loan_reserves, marts.RESERVE_COLUMNS, "reserve_date"),
    "first_payment_default": (marts.first_payment_default, marts.FPD_COLUMNS, None),
    "vintage": (marts.vintage, marts.VINTAGE_COLUMNS, "cohort_month"),
    "roll_rate": (marts.roll_rate, marts.ROLL_RATE_COLUMNS, "snapshot_date"),
}


def _with_month(df: DataFrame, day_col: str | None) -> tuple[DataFrame, list[str] | None]:
    if day_col is None:
        return df, None
    return df.withColumn("month", F.trunc(day_col, "month")), ["month"]


def refresh_all_marts(t: LoanTables, warehouse: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Build the six marts and publish each as a new version of its table.

    Loan keys are validated once, before any mart.  Client status is
    computed once and written to the run's work folder; every mart reads that
    table, which also cuts the lineage the marts share.  A failed run leaves
    the earlier versions readable; a rerun on the same inputs gives the same
    tables.  Returns one row per mart with the number of rows written.
    """
    spark = t.loans.sparkSession
    quality.assert_loan_keys(t.loans)
    status = marts.loans_with_status(t, cfg)
    status_path = sinks.replace_table(status, f"{warehouse}/_work/loan_status")
    shared = copy.copy(t)  # the caller's tables stay as they are
    shared.status = spark.read.schema(status.schema).parquet(status_path)

    def publish(name: str) -> tuple[str, int]:
        build, columns, day_col = MART_BUILDERS[name]
        df, parts = _with_month(build(shared, cfg).select(*columns), day_col)
        path = sinks.replace_table(df, f"{warehouse}/{name}", parts)
        return name, spark.read.schema(df.schema).parquet(path).count()  # a mart may be empty

    # The marts are independent once the status table exists; their jobs are
    # submitted together so the scheduler can overlap them.
    with ThreadPoolExecutor(max_workers=len(MART_BUILDERS)) as pool:
        counts = list(pool.map(publish, MART_BUILDERS))
    return spark.createDataFrame(counts, "mart string, row_count bigint")


# --------------------------------------------------------------------------- dashboard
def risk_dashboard(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per month end and branch combining new business, portfolio,
    arrears, first-payment default and reserves."""
    ends = [F.lit(e) for e in cfg.month_ends]
    m = F.last_day("disbursed_on")
    disb = marts.disbursements(t, cfg).groupBy(m.alias("month_end"), "branch_id").agg(
        F.count(F.lit(1)).alias("disbursed_loans"), F.sum("amount").alias("_amt"))
    book = marts.month_end_book(t, cfg, ["branch_id"])
    par = book.groupBy(F.col("snapshot_date").alias("month_end"), "branch_id").agg(
        F.sum("principal").alias("_vol"),
        F.sum(F.when(F.col("dpd") > 30, F.col("principal"))).alias("_par30"))
    fpd = marts.first_payment_default(t, cfg).groupBy(m.alias("month_end"), "branch_id").agg(
        F.count(F.when(F.col("is_fpd"), F.lit(1))).alias("fpd_loans"), F.count(F.lit(1)).alias("fpd_cohort"))
    res = (marts.loan_reserves(t, cfg).where(F.col("reserve_date").isin(ends))
           .groupBy(F.col("reserve_date").alias("month_end"), "branch_id")
           .agg(F.sum(F.col("principal_reserve") + F.col("interest_reserve")).alias("_res")))
    keys = ["month_end", "branch_id"]
    out = disb.join(par, keys, "full").join(fpd, keys, "full").join(res, keys, "full")
    vol = F.coalesce(F.col("_vol"), F.lit(0)).cast("decimal(28,2)")
    par30 = F.coalesce(F.col("_par30"), F.lit(0)).cast("decimal(28,2)")
    return out.select(
        "month_end", "branch_id",
        F.coalesce(F.col("disbursed_loans"), F.lit(0)).cast("bigint").alias("disbursed_loans"),
        F.coalesce(F.col("_amt"), F.lit(0)).cast("decimal(28,2)").alias("disbursed_amount"),
        vol.alias("volume"), par30.alias("par30_principal"),
        rules.double_ratio(par30, vol).alias("par30_share"),
        F.coalesce(F.col("fpd_loans"), F.lit(0)).cast("bigint").alias("fpd_loans"),
        F.coalesce(F.col("fpd_cohort"), F.lit(0)).cast("bigint").alias("fpd_cohort"),
        F.coalesce(F.col("_res"), F.lit(0)).cast("decimal(29,2)").alias("reserve"))


def replace_months(df: DataFrame, table: str, month_col: str, months: list[dt.date]) -> str:
    """Publish ``df``, recomputed for ``months``, as a new version of ``table``.

    All earlier rows of these months go, also of a month that now has none;
    other months are carried over unchanged."""
    spark = df.sparkSession
    current = sinks.current_version(spark, table)
    if current is not None:
        old = spark.read.schema(df.schema).option("basePath", current).parquet(current).select(*df.columns)
        df = old.where(~F.col(month_col).isin(months)).unionByName(df.where(F.col(month_col).isin(months)))
    return sinks.replace_table(df, table, [month_col])


# --------------------------------------------------------------------------- committed runs
def commits(spark: SparkSession, table: str) -> dict[int, dict]:
    """What each committed run of ``table`` recorded."""
    out = {}
    for name in fs.list_files(spark, f"{table}/_commits"):
        if name.isdigit():
            out[int(name)] = json.loads(fs.read_text(spark, f"{table}/_commits/{name}"))
    return out


def last_commit(spark: SparkSession, table: str) -> tuple[int, dict | None]:
    runs = commits(spark, table)
    return max(runs.items(), default=(0, None))


def _commit(spark: SparkSession, table: str, run: int, hwm_micros: int | None) -> None:
    fs.write_text(spark, f"{table}/_commits/{run}", json.dumps({"hwm": hwm_micros}))


def loaded_between(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Rows loaded in (lo, hi], in microseconds since the epoch; None leaves an end open."""
    # The bare column is compared, so that the condition reaches the Parquet scan.
    if hi is not None:
        df = df.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(hi)))
    if lo is not None:
        df = df.where(F.col("loaded_at") > F.timestamp_micros(F.lit(lo)))
    return df


def _upper_bound(df: DataFrame, until: dt.datetime | None) -> int | None:
    if until is not None:
        return rules.utc_micros(until)
    row = df.agg(F.max(F.unix_micros("loaded_at")).alias("m")).first()
    return row["m"]


def append_new_reserves(t: LoanTables, table: str, until: dt.datetime | None = None,
                        cfg: ReportConfig = ReportConfig()) -> int:
    """One run of the incremental reserve mart: append the mart rows of the
    reserve records loaded since the last committed run.  Returns the run
    number (0 when there was nothing to do)."""
    spark = t.loans.sparkSession
    last, info = last_commit(spark, table)
    lo = info["hwm"] if info else None
    hi = _upper_bound(t.reserves, until)
    if hi is None or (lo is not None and hi <= lo):
        return 0
    run = last + 1
    rows = marts.loan_reserves(t, cfg, reserves=loaded_between(t.reserves, lo, hi))
    sinks.write_once(rows, f"{table}/data/run={run}")
    _commit(spark, table, run, hi)
    return run


RESERVE_MART_SCHEMA = (
    "customer_id bigint, loan_id bigint, product_id int, disbursed_on date, reserve_type_name string, "
    "reserve_category string, principal_reserve decimal(18,2), interest_reserve decimal(18,2), "
    "reserve_reason string, reserve_date date, client_status string, branch_id int, office_id int")


def read_appended(spark: SparkSession, table: str, columns: list[str],
                  schema: str = RESERVE_MART_SCHEMA) -> DataFrame:
    """Union of the committed runs of an append-only table (declared schema,
    so runs that appended nothing read as empty)."""
    paths = [f"{table}/data/run={n}" for n in sorted(commits(spark, table))]
    if not paths:
        raise FileNotFoundError(f"no committed run of {table}")
    return spark.read.schema(schema).parquet(*paths).select(*columns)


PORTFOLIO_SCHEMA = (
    "customer_id bigint, loan_id bigint, product_id int, snapshot_date date, principal decimal(18,2), "
    "interest decimal(18,2), dpd int, client_status string, repayment_status string, officer_name string, "
    "officer_role string, branch_id int, office_id int, snapshot_month date")


def refresh_portfolio(t: LoanTables, table: str, until: dt.datetime | None = None,
                      cfg: ReportConfig = ReportConfig()) -> int:
    """One run of the incremental portfolio mart.

    Takes the state rows loaded since the last committed run, recomputes the
    mart rows of every (loan, state start day) they touch from all rows
    known up to this run's mark, and merges them by ``(loan_id,
    snapshot_date)`` (replace or insert).  Only the snapshot months the new
    rows touch are rewritten; the commit marker records which run holds
    each month, so a run costs what it touches, not the whole mart.
    """
    spark = t.loans.sparkSession
    last, info = last_commit(spark, table)
    lo = info["hwm"] if info else None
    layout = dict(info.get("months", {})) if info else {}
    hi = _upper_bound(t.loan_states, until)
    if hi is None or (lo is not None and hi <= lo):
        return 0
    run = last + 1
    known = loaded_between(t.loan_states, None, hi)
    touched = (loaded_between(t.loan_states, lo, hi).where(marts.in_period("valid_from", cfg))
               .select("loan_key", "valid_from").distinct())
    # At most one entry per month of the reporting period.
    starts = sorted(r[0] for r in touched.select(F.trunc("valid_from", "month")).distinct().collect())
    months = [m.isoformat() for m in starts]
    # Only states that start in these months are read again.
    span = replace(cfg, start=starts[0], end=add_months(starts[-1], 1)) if starts else cfg
    scoped = LoanTables(spark, t.base, t.validate)
    for name in ("loans", "officer_assignments", "users"):
        setattr(scoped, name, getattr(t, name))
    scoped.loan_states = known.join(touched, ["loan_key", "valid_from"], "left_semi")
    fresh = marts.portfolio_snapshots(scoped, span)
    old = _read_months(spark, table, {m: layout[m] for m in months if m in layout})
    if old is not None:
        keys = fresh.select("loan_id", "snapshot_date")
        merged = old.join(keys, ["loan_id", "snapshot_date"], "left_anti").unionByName(fresh)
    else:
        merged = fresh
    merged = merged.withColumn("snapshot_month", F.trunc("snapshot_date", "month"))
    target = f"{table}/data/run={run}"
    sinks.write_once(merged, target, ["snapshot_month"])
    for name in fs.list_dirs(spark, target):
        if name.startswith("snapshot_month="):
            layout[name.split("=", 1)[1]] = run
    fs.write_text(spark, f"{table}/_commits/{run}", json.dumps({"hwm": hi, "months": layout}))
    return run


def _read_months(spark: SparkSession, table: str, layout: dict[str, int]) -> DataFrame | None:
    """Mart rows of the given months, each read from the run that holds it."""
    by_run: dict[int, list[str]] = {}
    for month, run in layout.items():
        by_run.setdefault(run, []).append(month)
    parts = []
    for run, months in sorted(by_run.items()):
        base = f"{table}/data/run={run}"
        paths = [f"{base}/snapshot_month={m}" for m in sorted(months)]
        parts.append(spark.read.schema(PORTFOLIO_SCHEMA).option("basePath", base).parquet(*paths)
                     .select(*marts.PORTFOLIO_COLUMNS))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_portfolio(spark: SparkSession, table: str) -> DataFrame:
    """The current mart: every month from the run that last rewrote it."""
    last, info = last_commit(spark, table)
    if not last:
        raise FileNotFoundError(f"no committed run of {table}")
    out = _read_months(spark, table, info.get("months", {}))
    if out is None:
        return spark.createDataFrame([], PORTFOLIO_SCHEMA).select(*marts.PORTFOLIO_COLUMNS)
    return out
