"""Risk metrics over the month-end book and the marts.

Balances are summed per date only, never across dates.  Sums of
``decimal(18,2)`` money are ``decimal(28,2)``; ratios are doubles and are
NULL on a zero or NULL divisor.  Aggregations run on Spark's two-phase hash
aggregate, so group skew is absorbed by map-side combining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.config import BUCKETS, ReportConfig, add_months, month_end
from loanbook.functions import rules
from loanbook.functions.rules import double_ratio
from loanbook.operators import temporal
from loanbook.operators.sequence import eligible_loans
from loanbook.plans import marts
from loanbook.sources.tables import LoanTables

MONEY_SUM = "decimal(28,2)"


def _sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# --------------------------------------------------------------------------- book metrics
def portfolio_volume(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Outstanding principal and book rows per month end and branch."""
    book = marts.month_end_book(t, cfg, ["branch_id"])
    return book.groupBy("snapshot_date", "branch_id").agg(
        _sum(F.col("principal")).alias("volume"), F.count(F.lit(1)).alias("loans"))


def loan_count(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Live loans (principal > 0) per month end, branch and client status."""
    book = marts.month_end_book(t, cfg, ["branch_id", "client_status"])
    return book.groupBy("snapshot_date", "branch_id", "client_status").agg(
        _count_if(F.col("principal") > 0).alias("active_loans"))


def portfolio_at_risk(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                      book: DataFrame | None = None) -> DataFrame:
    """PAR 1, 30 and 90 on overall DPD per month end and branch.

    NULL DPD counts as not overdue.  A group without overdue principal has 0
    at risk; its volume is NULL when no row has a principal.
    """
    book = book if book is not None else marts.month_end_book(t, cfg, ["branch_id"])
    dpd, p = F.col("dpd"), F.col("principal")
    agg = book.groupBy("snapshot_date", "branch_id").agg(
        _sum(p).alias("volume"),
        _sum0(F.when(dpd >= 1, p)).alias("par1_principal"),
        _sum0(F.when(dpd > 30, p)).alias("par30_principal"),
        _sum0(F.when(dpd > 90, p)).alias("par90_principal"))
    return agg.select("*", *[double_ratio(f"par{n}_principal", "volume").alias(f"par{n}_share")
                             for n in (1, 30, 90)])


def par30_branch_pivot(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """PAR 30 share per branch, one column per month end of the period."""
    par = portfolio_at_risk(t, cfg)
    names = [f"m_{e.year:04d}_{e.month:02d}" for e in cfg.month_ends]
    keyed = par.withColumn("_m", F.date_format("snapshot_date", "'m_'yyyy_MM"))
    wide = keyed.groupBy("branch_id").pivot("_m", names).agg(F.first("par30_share"))
    return wide.select("branch_id", *[F.col(n).cast("double").alias(n) for n in names])


def dpd_bucket_distribution(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Loans and principal per principal-arrears bucket at each month end."""
    book = marts.month_end_book(t, cfg).withColumn("bucket", rules.dpd_bucket("principal_dpd"))
    return book.groupBy("snapshot_date", "bucket").agg(
        F.count(F.lit(1)).alias("loans"), _sum(F.col("principal")).alias("principal"))


def approx_distinct_borrowers(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct borrowers per month end and branch by HyperLogLog++ (1% target error)."""
    book = marts.month_end_book(t, cfg, ["customer_key", "branch_id"])
    return book.groupBy("snapshot_date", "branch_id").agg(
        F.approx_count_distinct("customer_key", 0.01).alias("borrowers"),
        F.count(F.lit(1)).alias("book_rows"))


def approx_principal_quantiles(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Median, 90th and 99th percentile of principal per product and month end,
    from a mergeable quantile sketch (rank error 1/10000 of the group)."""
    book = marts.month_end_book(t, cfg, ["product_id"]).where(F.col("principal").isNotNull())
    q = F.percentile_approx("principal", [0.5, 0.9, 0.99], 10000)
    agg = book.groupBy("snapshot_date", "product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("snapshot_date", "product_id", "n",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def customer_exposure(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Each borrower's total debt and worst arrears per month end."""
    book = marts.month_end_book(t, cfg, ["customer_key"]).where(F.col("customer_key").isNotNull())
    return book.groupBy("snapshot_date", "customer_key").agg(
        F.count(F.lit(1)).alias("loans"),
        _count_if(F.col("principal") > 0).alias("live_loans"),
        _sum(F.col("principal")).alias("principal"),
        F.max("dpd").alias("max_dpd"),
        F.coalesce(F.max(F.col("dpd") > 0), F.lit(False)).alias("in_arrears"))


def top_customer_concentration(t: LoanTables, cfg: ReportConfig = ReportConfig(), top: int = 20) -> DataFrame:
    """The largest borrowers per month end and their share of the whole book.

    The per-date ranking keeps ``top`` rows per date; Spark applies the limit
    partially before the shuffle, so no task sorts all customers of a date.
    """
    book = marts.month_end_book(t, cfg, ["customer_key"])
    totals = book.groupBy("snapshot_date").agg(F.sum("principal").alias("_total"))
    exposure = (book.where(F.col("customer_key").isNotNull())
                .groupBy("snapshot_date", "customer_key").agg(_sum(F.col("principal")).alias("principal"))
                .where(F.col("principal").isNotNull()))
    w = Window.partitionBy("snapshot_date").orderBy(F.desc("principal"), F.asc("customer_key"))
    ranked = exposure.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    ranked = ranked.join(totals, "snapshot_date").withColumn("share", double_ratio("principal", "_total"))
    cw = Window.partitionBy("snapshot_date").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.select("snapshot_date", F.col("rank").cast("int").alias("rank"), "customer_key",
                         "principal", "share", F.sum("share").over(cw).alias("cumulative_share"))


def office_par_top10(t: LoanTables, cfg: ReportConfig = ReportConfig(), top: int = 10) -> DataFrame:
    """The offices with the worst PAR 30 share at each month end."""
    book = marts.month_end_book(t, cfg, ["branch_id", "office_id"]).where(F.col("office_id").isNotNull())
    p = F.col("principal")
    agg = (book.groupBy("snapshot_date", "branch_id", "office_id")
           .agg(_sum(p).alias("volume"), _sum0(F.when(F.col("dpd") > 30, p)).alias("_par30"))
           .where(F.col("volume") != 0)
           .withColumn("par30_share", double_ratio("_par30", "volume")))
    w = Window.partitionBy("snapshot_date").orderBy(
        F.desc("par30_share"), F.desc("volume"), F.asc("branch_id"), F.asc("office_id"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("snapshot_date", F.col("rank").cast("int").alias("rank"), "branch_id",
                         "office_id", "volume", "par30_share")


def product_performance(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Month-end volume, live loans and PAR 30 per product, with the month's new business."""
    book = marts.month_end_book(t, cfg, ["product_id"])
    p = F.col("principal")
    stock = book.groupBy(F.col("snapshot_date").alias("month_end"), "product_id").agg(
        F.sum(p).alias("_vol"), _count_if(p > 0).alias("_live"),
        F.sum(F.when(F.col("dpd") > 30, p)).alias("_par30"))
    flow = (marts.disbursements(t, cfg)
            .groupBy(F.last_day("disbursed_on").alias("month_end"), "product_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt")))
    both = stock.join(flow, ["month_end", "product_id"], "full")
    vol = F.coalesce(F.col("_vol"), F.lit(0)).cast(MONEY_SUM)
    return both.select(
        "month_end", "product_id", vol.alias("volume"),
        F.coalesce(F.col("_live"), F.lit(0)).cast("bigint").alias("live_loans"),
        double_ratio(F.coalesce(F.col("_par30"), F.lit(0)), vol).alias("par30_share"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("disbursed_loans"),
        F.coalesce(F.col("_amt"), F.lit(0)).cast(MONEY_SUM).alias("disbursed_amount"))


def arrears_by_officer_name(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                            as_of: dt.date | None = None) -> DataFrame:
    """Overdue book per originating officer at one month end, with names
    matched regardless of case, spacing and Unicode form.

    Rows are first aggregated per raw name, so the name normaliser (a
    vectorised UDF) runs once per distinct spelling rather than per loan.
    """
    day = as_of or cfg.last_month_end
    sample = temporal.sample_states(t.loan_states, "month_end", day, day,
                                    payload=["principal", "dpd"])
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key", "originating_officer")
    book = sample.join(loans, "loan_key")
    overdue = F.col("dpd") > 0
    per_name = book.groupBy("originating_officer").agg(
        F.count(F.lit(1)).alias("loans"), _count_if(overdue).alias("overdue_loans"),
        F.sum(F.when(overdue, F.col("principal"))).alias("_amt"))
    keyed = per_name.withColumn("officer_key", rules.name_key(F.col("originating_officer")))
    return keyed.groupBy("officer_key").agg(
        F.sum("loans").cast("bigint").alias("loans"),
        F.sum("overdue_loans").cast("bigint").alias("overdue_loans"),
        _sum0(F.col("_amt")).alias("overdue_principal"))


# --------------------------------------------------------------------------- officers
def _book_with_officer(t: LoanTables, cfg: ReportConfig, loan_columns=None) -> DataFrame:
    book = marts.month_end_book(t, cfg, loan_columns)
    officers = temporal.assignment_at_month_ends(t.officer_assignments, cfg.first_month_end,
                                                 cfg.last_month_end)
    return book.join(officers, ["loan_key", "snapshot_date"], "left")


def officer_portfolio_quality(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Portfolio and PAR 30 of each responsible employee and role per month end."""
    rows = _book_with_officer(t, cfg)
    rows = rows.withColumn("officer_role", F.when(F.col("user_key").isNotNull(), rules.officer_role()))
    p = F.col("principal")
    agg = rows.groupBy("snapshot_date", "user_key", "officer_role").agg(
        F.count(F.lit(1)).alias("loans"), _sum0(p).alias("volume"),
        _sum0(F.when(F.col("dpd") > 30, p)).alias("par30_principal"))
    users = t.users.select("user_key", F.col("full_name").alias("officer_name"))
    return agg.join(users, "user_key", "left").select(
        "snapshot_date", "user_key", "officer_role", "officer_name", "loans", "volume",
        "par30_principal", double_ratio("par30_principal", "volume").alias("par30_share"))


def collection_workload(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Size and depth of the overdue book per responsible role and month end."""
    rows = _book_with_officer(t, cfg).where(F.col("dpd") > 0)
    role = F.when(F.col("user_key").isNull(), F.lit("unassigned")).otherwise(rules.officer_role())
    return rows.groupBy("snapshot_date", role.alias("role")).agg(
        F.count(F.lit(1)).alias("loans"), _sum0(F.col("principal")).alias("overdue_principal"),
        _count_if(F.col("dpd") > 90).alias("over_90"),
        F.avg(F.col("dpd").cast("double")).alias("mean_dpd"))


# --------------------------------------------------------------------------- mart summaries
def disbursement_summary(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Monthly disbursements by client status and product."""
    d = marts.disbursements(t, cfg)
    return d.groupBy(F.trunc("disbursed_on", "month").alias("disbursement_month"),
                     "client_status", "product_id").agg(
        F.count(F.lit(1)).alias("loans"), _sum(F.col("amount")).alias("amount"),
        _count_if(F.col("closed_same_day")).alias("closed_same_day_loans"),
        F.avg(F.col("term_months").cast("double")).alias("average_term"))


def fpd_rate(t: LoanTables, cfg: ReportConfig = ReportConfig(), as_of: dt.date | None = None) -> DataFrame:
    """First-payment-default rate per disbursement month and client status.

    With ``as_of`` only loans whose 15-day window has ended count.
    """
    fpd = marts.first_payment_default(t, cfg)
    if as_of is not None:
        fpd = fpd.where(F.date_add("first_due_date", cfg.fpd_days) < F.lit(as_of))
    agg = fpd.groupBy(F.trunc("disbursed_on", "month").alias("cohort_month"), "client_status").agg(
        F.count(F.lit(1)).alias("loans"), _count_if(F.col("is_fpd")).alias("fpd_loans"))
    return agg.withColumn("fpd_rate", double_ratio("fpd_loans", "loans"))


def reserve_summary(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Reserve totals per date, category and class, with category and date subtotals."""
    # The category needs the class code, which the mart does not display, so
    # the mart's row set (period, eligible loan) is rebuilt from the source rows.
    src = t.reserves.where(marts.in_period("reserve_date", cfg))
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key")
    rows = src.join(loans, "loan_key").withColumn(
        "reserve_category", rules.reserve_category("reserve_type_id", cfg.classified_types))
    agg = rows.rollup("reserve_date", "reserve_category", "reserve_type_id").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("records"),
        F.count_distinct("loan_id").alias("loans"),
        _sum(F.col("principal_reserve")).alias("principal_reserve"),
        _sum(F.col("interest_reserve")).alias("interest_reserve"))
    level = F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "category").otherwise("date")
    return agg.where(F.col("_g") != 7).select(
        "reserve_date", level.alias("level"), "reserve_category", "reserve_type_id", "records",
        "loans", "principal_reserve", "interest_reserve",
        (F.col("principal_reserve") + F.col("interest_reserve")).cast("decimal(29,2)").alias("total_reserve"))


def repayment_status_summary(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Overdue snapshots with and without repayment, per month and client status."""
    p = marts.portfolio_snapshots(t, cfg)
    return p.groupBy(F.trunc("snapshot_date", "month").alias("snapshot_month"), "client_status",
                     "repayment_status").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("loan_id").alias("loans"),
        _sum(F.col("principal")).alias("principal"))


def roll_rate_matrix(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                     roll: DataFrame | None = None) -> DataFrame:
    """Bucket transition matrix between consecutive month ends, by count and balance."""
    roll = roll if roll is not None else marts.roll_rate(t, cfg)
    agg = roll.groupBy("snapshot_date", "previous_bucket", "current_bucket").agg(
        F.count(F.lit(1)).alias("loans"), _sum0(F.col("principal")).alias("principal"))
    w = Window.partitionBy("snapshot_date", "previous_bucket")
    return agg.select("*",
                      double_ratio(F.col("loans"), F.sum("loans").over(w)).alias("loan_share"),
                      double_ratio(F.col("principal"), F.sum("principal").over(w)).alias("principal_share"))


def flow_rates(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Monthly flow rates down the arrears buckets, and the cure rate."""
    roll = marts.roll_rate(t, cfg)
    prev, cur = F.col("previous_bucket"), F.col("current_bucket")

    def rate(a: str, b: str) -> Column:
        return double_ratio(_count_if((prev == a) & (cur == b)), _count_if(prev == a))

    return roll.groupBy("snapshot_date").agg(
        rate("0", "1-30").alias("flow_0"), rate("1-30", "31-60").alias("flow_30"),
        rate("31-60", "61-90").alias("flow_60"), rate("61-90", "90+").alias("flow_90"),
        rate("1-30", "0").alias("cure"))


def vintage_curve(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                  vintage: DataFrame | None = None) -> DataFrame:
    """Overdue principal over the cohort's disbursed amount, per cohort and months on book."""
    v = vintage if vintage is not None else marts.vintage(t, cfg)
    p, dpd = F.col("principal"), F.col("dpd")
    agg = v.groupBy("cohort_month", "mob").agg(
        F.count(F.lit(1)).alias("loans"), _sum(F.col("amount")).alias("cohort_amount"),
        _sum0(F.when(dpd >= 1, p)).alias("overdue_1"), _sum0(F.when(dpd > 30, p)).alias("overdue_30"))
    return agg.select("*", double_ratio("overdue_1", "cohort_amount").alias("ratio_1"),
                      double_ratio("overdue_30", "cohort_amount").alias("ratio_30"))


def vintage_triangle_wide(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The vintage triangle: one row per cohort, ``mob_k`` holds ratio_30 at age k."""
    curve = vintage_curve(t, cfg)
    n = len(cfg.month_ends)
    wide = curve.groupBy("cohort_month").pivot("mob", list(range(n))).agg(F.first("ratio_30"))
    return wide.select("cohort_month", *[F.col(str(k)).cast("double").alias(f"mob_{k}") for k in range(n)])


def cumulative_default_curve(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Share of each cohort that has reached 90+ DPD by each month on book."""
    v = marts.vintage(t, cfg)
    cells = v.groupBy("cohort_month", "mob").agg(F.lit(1).alias("_x")).drop("_x")
    size = v.groupBy("cohort_month").agg(F.count_distinct("loan_id").alias("loans"))
    first_default = (v.where(F.col("dpd") > 90).groupBy("cohort_month", "loan_id")
                     .agg(F.min("mob").alias("mob")))
    new_defaults = first_default.groupBy("cohort_month", "mob").agg(F.count(F.lit(1)).alias("_new"))
    w = Window.partitionBy("cohort_month").orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    curve = (cells.join(new_defaults, ["cohort_month", "mob"], "left")
             .withColumn("defaulted", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w).cast("bigint")))
    return curve.join(size, "cohort_month").select(
        "cohort_month", "mob", "loans", "defaulted",
        double_ratio("defaulted", "loans").alias("cum_default_rate"))


def client_status_quality(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """New versus repeat borrowers: early default and arrears at 3 and 6 months on book."""
    v = marts.vintage(t, cfg)
    bad = F.col("dpd") > 30

    def at(mob: int) -> Column:
        m = F.col("mob") == mob
        return double_ratio(_count_if(m & bad), _count_if(m))

    q = v.groupBy("cohort_month", "client_status").agg(
        F.count_distinct("loan_id").alias("loans"), at(3).alias("bad_3"), at(6).alias("bad_6"))
    fpd = (marts.first_payment_default(t, cfg)
           .groupBy(F.trunc("disbursed_on", "month").alias("cohort_month"), "client_status")
           .agg(double_ratio(_count_if(F.col("is_fpd")), F.count(F.lit(1))).alias("fpd_rate")))
    return q.join(fpd, ["cohort_month", "client_status"], "left").select(
        "cohort_month", "client_status", "loans", "fpd_rate", "bad_3", "bad_6")


def early_warning_list(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                       as_of: dt.date | None = None) -> DataFrame:
    """Loans whose DPD rose strictly at each of the last three month ends."""
    from loanbook.config import add_months, month_end

    now = as_of or cfg.last_month_end
    m1 = month_end(add_months(now, -2))
    m2 = month_end(add_months(now, -1))
    sample = temporal.sample_states(t.loan_states, "month_end", m1, now, payload=["principal", "dpd"])
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key", "loan_id")
    d = F.col("snapshot_date")
    per_loan = sample.groupBy("loan_key").agg(
        F.max(F.when(d == F.lit(m1), F.col("dpd"))).alias("dpd_m1"),
        F.max(F.when(d == F.lit(m2), F.col("dpd"))).alias("dpd_m2"),
        F.max(F.when(d == F.lit(now), F.col("dpd"))).alias("dpd_now"),
        F.max(F.when(d == F.lit(now), F.col("principal"))).alias("principal"))
    rising = per_loan.where((F.col("dpd_m1") < F.col("dpd_m2")) & (F.col("dpd_m2") < F.col("dpd_now")))
    return rising.join(loans, "loan_key").select("loan_id", "dpd_m1", "dpd_m2", "dpd_now", "principal")


def loan_lifetime_summary(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per eligible loan: span of its state history, worst DPD and first 30+/90+ days."""
    s = t.loan_states.where(F.col("valid_from").isNotNull())
    vf, dpd = F.col("valid_from"), F.col("dpd")
    per_loan = s.groupBy("loan_key").agg(
        F.min(vf).alias("first_state"), F.max(vf).alias("last_state"), F.max(dpd).alias("max_dpd"),
        F.min(F.when(dpd > 30, vf)).alias("first_30"), F.min(F.when(dpd > 90, vf)).alias("first_90"),
        F.count_distinct(F.struct("valid_from", "valid_to")).alias("states"))
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key", "loan_id", "disbursed_on")
    return per_loan.join(loans, "loan_key").select(
        "loan_id", "disbursed_on", "first_state", "last_state", "max_dpd", "first_30", "first_90",
        F.datediff("first_30", "disbursed_on").alias("days_to_30"), "states")


def survival_to_30_dpd(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                       horizons: tuple[int, ...] = tuple(range(30, 361, 30))) -> DataFrame:
    """Kaplan-Meier survival to the first 30+ DPD state, for new and repeat borrowers.

    Loans are reduced to one (time, event) pair, then to counts per status
    and day; the product-limit estimate is a running sum of log factors over
    those counts, read off at each horizon by a second running window.
    """
    loans = (marts.loans_with_status(t, cfg).where(marts.in_period("disbursed_on", cfg))
             .select("loan_key", "disbursed_on", "closed_on", "client_status"))
    # States may carry another loan's number, so they are matched by key.
    first30 = (t.loan_states.where((F.col("dpd") > 30) & F.col("valid_from").isNotNull())
               .groupBy("loan_key").agg(F.min("valid_from").alias("_event")))
    spell = loans.join(first30, "loan_key", "left")
    end = F.coalesce(F.col("_event"), F.col("closed_on"), F.lit(cfg.data_end))
    spell = spell.select("client_status",
                         F.greatest(F.datediff(end, "disbursed_on"), F.lit(0)).alias("time"),
                         F.col("_event").isNotNull().alias("event"))
    per_day = spell.groupBy("client_status", "time").agg(
        F.count(F.lit(1)).alias("_n_at"), _count_if(F.col("event")).alias("_d"))
    spark = per_day.sparkSession
    grid = spark.createDataFrame([(s, h) for s in ("new", "repeat") for h in horizons],
                                 "client_status string, time int")
    queries = grid.join(per_day.select("client_status").distinct(), "client_status", "left_semi")
    queries = queries.withColumn("_q", F.lit(True))
    rows = per_day.withColumn("_q", F.lit(False)).unionByName(
        queries.withColumn("_n_at", F.lit(0).cast("bigint")).withColumn("_d", F.lit(0).cast("bigint")))
    # Loans still at risk at a day: all loans minus those whose time is earlier.
    order = Window.partitionBy("client_status").orderBy("time", "_q")
    before = Window.partitionBy("client_status").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy("client_status")
    rows = rows.withColumn("_at_risk", F.sum("_n_at").over(total) - F.coalesce(F.sum("_n_at").over(before), F.lit(0)))
    factor = F.when(F.col("_d") > 0, 1 - F.col("_d") / F.col("_at_risk"))
    run = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("_zero", F.sum(F.when(factor <= 0, 1).otherwise(0)).over(run))
            .withColumn("_logs", F.sum(F.when(factor > 0, F.log(factor)).otherwise(0.0)).over(run)))
    survival = F.when(F.col("_zero") > 0, F.lit(0.0)).otherwise(F.exp("_logs"))
    return rows.where("_q").select("client_status", F.col("time").cast("int").alias("t"),
                                   F.col("_at_risk").cast("bigint").alias("at_risk"),
                                   survival.alias("survival"))


def _project_mix(horizon: int):
    """Turns one row of transition counts into the projected mixes."""

    def project(batches):
        import numpy as np
        import pyarrow as pa

        index = {b: i for i, b in enumerate(BUCKETS)}
        moves, mix = np.zeros((len(BUCKETS),) * 2), np.zeros(len(BUCKETS))
        for row in (r for batch in batches for counts in batch.column("counts").to_pylist() for r in counts):
            if row["previous"] is not None:
                moves[index[row["previous"]], index[row["bucket"]]] += row["moved"]
            mix[index[row["bucket"]]] += row["latest"]
        unseen = moves.sum(axis=1) == 0
        moves[unseen, unseen] = 1  # without observed moves, loans stay where they are
        moves /= moves.sum(axis=1, keepdims=True)
        mix /= mix.sum() or 1
        out = []
        for h in range(1, horizon + 1):
            mix = mix @ moves
            out += [{"horizon": h, "bucket": b, "share": float(x)} for b, x in zip(BUCKETS, mix)]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("horizon", pa.int32()), ("bucket", pa.string()), ("share", pa.float64())]))

    return project


def markov_bucket_projection(t: LoanTables, cfg: ReportConfig = ReportConfig(), horizon: int = 12,
                             window_from: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    """Bucket mix projected ``horizon`` months ahead with the recent average transition matrix.

    One sample of the history at the month ends from the one before
    ``window_from`` on gives both the moves between buckets and the starting
    mix.  They are counted per pair of buckets; only this table, which does not
    grow with the data, is put into one row and multiplied out.
    """
    before = month_end(add_months(window_from.replace(day=1), -1))
    sample = temporal.sample_states(t.loan_states, "month_end", before, cfg.last_month_end, payload=["principal_dpd"])
    by_day = Window.partitionBy("loan_key").orderBy("snapshot_date")
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key")
    moves = (sample.join(loans, "loan_key").withColumn("bucket", rules.dpd_bucket("principal_dpd"))
             .withColumns({"_before": F.lag("snapshot_date").over(by_day), "_bucket": F.lag("bucket").over(by_day)})
             .withColumn("previous", F.when(rules.consecutive_months("_before", "snapshot_date"), F.col("_bucket"))))
    counts = moves.groupBy("previous", "bucket").agg(
        F.count("previous").alias("moved"), _count_if(F.col("snapshot_date") == F.lit(cfg.last_month_end)).alias("latest"))
    one_row = counts.agg(F.collect_list(F.struct("previous", "bucket", "moved", "latest")).alias("counts"))
    return one_row.mapInArrow(_project_mix(horizon), "horizon int, bucket string, share double")


def daily_portfolio_at_risk(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """PAR 1, 30 and 90 per branch on every day of the period.

    The same measures as :func:`portfolio_at_risk`, computed on the daily
    book, so arrears that build up and cure within a month are visible.
    """
    daily = marts.daily_book(t, cfg)
    return portfolio_at_risk(t, cfg, book=daily)


# --------------------------------------------------------------------------- reserve analytics
def _current_reserves(t: LoanTables, cfg: ReportConfig) -> DataFrame:
    """Latest version of each eligible loan's reserve per month end, with its
    total (principal + interest) and the loan's branch."""
    from loanbook.plans.quality import latest_reserves

    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key", "branch_id")
    latest = latest_reserves(t.reserves).join(loans, "loan_key")
    return latest.withColumn("reserve", F.col("principal_reserve") + F.col("interest_reserve"))


def _with_previous(r: DataFrame, cfg: ReportConfig, how: str) -> DataFrame:
    """Pairs each loan's reserve at a period month end with its reserve at the
    month end before (an equi-join on the shifted date).  Reserves dated within
    a month are no month-end balance."""
    ends = [F.lit(e) for e in cfg.month_ends]
    r = r.where(F.col("reserve_date") == F.last_day("reserve_date"))
    cur = r.where(F.col("reserve_date").isin(ends)).select(
        "loan_key", F.col("reserve_date").alias("snapshot_date"), F.col("branch_id").alias("_branch_c"),
        F.col("reserve_type_id").alias("current_type"), F.col("reserve").alias("_cur"))
    prev = r.select("loan_key", F.last_day(F.add_months("reserve_date", 1)).alias("snapshot_date"),
                    F.col("branch_id").alias("_branch_p"),
                    F.col("reserve_type_id").alias("previous_type"), F.col("reserve").alias("_prev"))
    prev = prev.where(F.col("snapshot_date").isin(ends))
    return cur.join(prev, ["loan_key", "snapshot_date"], how)


def reserve_class_migration(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Loans and reserves moving between reserve classes from one month end to the next."""
    pairs = _with_previous(_current_reserves(t, cfg), cfg, "inner")
    return pairs.groupBy("snapshot_date", "previous_type", "current_type").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("_cur").cast("decimal(29,2)").alias("reserve"))


def reserve_movement(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Reserve roll-forward per branch and month end: opening, added on new
    loans, released on loans that left, changed on continuing loans, closing.
    By construction opening + added + changed - released = closing."""
    pairs = _with_previous(_current_reserves(t, cfg), cfg, "full")
    both = F.col("_cur").isNotNull() & F.col("_prev").isNotNull()
    zero = F.lit(0).cast("decimal(29,2)")
    rows = pairs.select("snapshot_date", F.coalesce("_branch_c", "_branch_p").alias("branch_id"), "_cur", "_prev",
                        both.alias("_both"))
    agg = rows.groupBy("snapshot_date", "branch_id").agg(
        F.sum("_prev").alias("_open"), F.sum("_cur").alias("_close"),
        F.sum(F.when(F.col("_prev").isNull(), F.col("_cur"))).alias("_added"),
        F.sum(F.when(F.col("_cur").isNull(), F.col("_prev"))).alias("_released"),
        F.sum(F.when(F.col("_both"), F.col("_cur") - F.col("_prev"))).alias("_changed"))
    return agg.select(
        "snapshot_date", "branch_id",
        F.coalesce(F.col("_open"), zero).cast("decimal(29,2)").alias("opening"),
        F.coalesce(F.col("_added"), zero).cast("decimal(29,2)").alias("added"),
        F.coalesce(F.col("_released"), zero).cast("decimal(29,2)").alias("released"),
        F.coalesce(F.col("_changed"), zero).cast("decimal(30,2)").alias("changed"),
        F.coalesce(F.col("_close"), zero).cast("decimal(29,2)").alias("closing"))


def reserve_coverage(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Reserves against the PAR 90 principal and the whole book, per month end and branch."""
    ends = [F.lit(e) for e in cfg.month_ends]
    res = (_current_reserves(t, cfg).where(F.col("reserve_date").isin(ends))
           .groupBy(F.col("reserve_date").alias("snapshot_date"), "branch_id")
           .agg(F.sum("reserve").alias("_res")))
    book = marts.month_end_book(t, cfg, ["branch_id"])
    p = F.col("principal")
    stock = book.groupBy("snapshot_date", "branch_id").agg(
        F.sum(F.when(F.col("dpd") > 90, p)).alias("_par90"), F.sum(p).alias("_vol"))
    both = res.join(stock, ["snapshot_date", "branch_id"], "full")
    reserve = F.coalesce(F.col("_res"), F.lit(0)).cast("decimal(29,2)")
    par90 = F.coalesce(F.col("_par90"), F.lit(0)).cast(MONEY_SUM)
    vol = F.coalesce(F.col("_vol"), F.lit(0)).cast(MONEY_SUM)
    return both.select("snapshot_date", "branch_id", reserve.alias("reserve"), par90.alias("par90_principal"),
                       vol.alias("volume"), double_ratio(reserve, par90).alias("coverage"),
                       double_ratio(reserve, vol).alias("reserve_ratio"))


def reserve_vs_arrears(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Reserve and principal of the same loans per month end, reserve class and arrears bucket.

    Loans with a reserve but no balance have a null bucket; loans with a
    balance but no reserve are the rows that are not ``reserved``.
    """
    reserves = (_current_reserves(t, cfg).where(F.col("reserve_date").isin([F.lit(e) for e in cfg.month_ends]))
                .select("loan_key", F.col("reserve_date").alias("snapshot_date"), "reserve_type_id", "reserve",
                        F.lit(True).alias("reserved")))
    book = marts.month_end_book(t, cfg).select("loan_key", "snapshot_date", "principal",
                                               rules.dpd_bucket("principal_dpd").alias("bucket"))
    both = reserves.join(book, ["loan_key", "snapshot_date"], "full").withColumn("reserved", F.coalesce("reserved", F.lit(False)))
    sums = both.groupBy("snapshot_date", "reserved", "reserve_type_id", "bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("reserve"), F.lit(0)).cast("decimal(29,2)").alias("reserve"),
        F.coalesce(F.sum("principal"), F.lit(0)).cast(MONEY_SUM).alias("principal"))
    return sums.withColumn("coverage", double_ratio(F.col("reserve"), F.col("principal")))


# --------------------------------------------------------------------------- recovery and handovers
def cure_and_recovery(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Recovery within 6 and 12 months after a loan first passed 90 days past due, by cohort and branch.

    A loan recovers on the first later day on which a state with no day past
    due begins, or when it closes.  Only loans whose 6 or 12 months are over
    by the last known day count in a rate.
    """
    states = t.loan_states.where(F.col("valid_from").isNotNull())
    bad = states.where(F.col("dpd") > 90).groupBy("loan_key").agg(F.min("valid_from").alias("_bad"))
    # Days, not rows, meet the default day: a loan restated all day long brings one row.
    current = states.where(F.col("dpd") == 0).select("loan_key", "valid_from").distinct()
    cured = (current.join(bad, "loan_key").where(F.col("valid_from") > F.col("_bad"))
             .groupBy("loan_key").agg(F.min("valid_from").alias("_cured")))
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key", "branch_id", "disbursed_on", "closed_on")
    rows = loans.join(bad, "loan_key").join(cured, "loan_key", "left")
    closed = F.when(F.col("closed_on") >= F.col("_bad"), F.col("closed_on"))
    rows = rows.withColumn("_recovered", F.least("_cured", closed))
    counts = [F.count(F.lit(1)).alias("loans")]
    for n in (6, 12):
        end = F.add_months("_bad", n)
        over = end <= F.lit(cfg.data_end)
        counts += [F.count(F.when(over, 1)).alias(f"observed_{n}"),
                   F.count(F.when(over & (F.col("_recovered") <= end), 1)).alias(f"recovered_{n}")]
    out = rows.groupBy(F.trunc("disbursed_on", "month").alias("cohort_month"), "branch_id").agg(*counts)
    rate = {n: double_ratio(F.col(f"recovered_{n}"), F.col(f"observed_{n}")).alias(f"rate_{n}") for n in (6, 12)}
    return out.select("cohort_month", "branch_id", "loans", "observed_6", "recovered_6", rate[6],
                      "observed_12", "recovered_12", rate[12])


def officer_handovers(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Changes of the responsible employee in the period, per month and pair of roles."""
    from loanbook.plans.quality import officer_responsibility_segments

    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key")
    segments = officer_responsibility_segments(t.officer_assignments).join(loans, "loan_key", "left_semi")
    before = Window.partitionBy("loan_key").orderBy("segment_from")
    changed = (segments.withColumn("from_role", F.lag("officer_role").over(before))
               .withColumn("_from_user", F.lag("user_key").over(before))
               .where((F.col("user_key") != F.col("_from_user")) & marts.in_period("segment_from", cfg)))
    return changed.groupBy(F.trunc("segment_from", "month").alias("handover_month"), "from_role",
                           F.col("officer_role").alias("to_role")).agg(
        F.count(F.lit(1)).alias("handovers"), F.count_distinct("loan_key").alias("loans"))


# --------------------------------------------------------------------------- drift of new business
def disbursement_drift(t: LoanTables, cfg: ReportConfig = ReportConfig(), reference: dt.date | None = None) -> DataFrame:
    """Stability index of each month's new loans against those of ``reference`` (by default the period's first month).

    For amount (in tenths of the reference month), term, product, branch and
    client status: the sum of ``(p - q) * ln(p / q)`` over the bins' shares of
    the month and of the reference month.  0 means no drift.
    """
    reference = reference or cfg.start
    loans = marts.disbursements(t, cfg).withColumn("month", F.trunc("disbursed_on", "month"))
    tenths = "array(" + ", ".join(f"percentile_disc({i / 10}) WITHIN GROUP (ORDER BY amount)" for i in range(1, 10)) + ")"
    cuts = loans.where(F.col("month") == F.lit(reference)).agg(F.expr(tenths).cast("array<decimal(18,2)>")).first()[0]
    above = sum((F.when(F.col("amount") > F.lit(cut), 1).otherwise(0) for cut in cuts if cut is not None), F.lit(0))
    features = {"amount": above} | {name: F.col(name) for name in ("term_months", "product_id", "branch_id", "client_status")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), value.cast("string").alias("bin")) for name, value in features.items()]))
    counts = loans.select("month", each.alias("f")).groupBy("month", "f.feature", "f.bin").agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per month and bin; a bin may be empty in a month.
    bins = counts.groupBy("feature", "bin").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"))
    rows = bins.select("feature", F.explode(F.array(*map(F.lit, cfg.month_starts))).alias("month"), "by_month").select(
        "feature", "month", *(F.coalesce(F.col("by_month")[m], F.lit(0)).alias(c) for c, m in (("now", F.col("month")), ("then", F.lit(reference)))))
    group = Window.partitionBy("feature", "month")
    share = {c: F.col(c) / F.nullif(F.sum(c).over(group), F.lit(0)) for c in ("now", "then")}
    p, q = (F.when(share[c] == 0, 0.0001).otherwise(share[c]) for c in ("now", "then"))
    return (rows.select("month", "feature", "now", p.alias("p"), q.alias("q")).groupBy("month", "feature")
            .agg(F.sum("now").alias("loans"), F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("drift")).where("loans > 0"))
