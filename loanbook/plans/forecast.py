"""What is still to come from the loans already on the book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.config import ReportConfig
from loanbook.functions import rules
from loanbook.operators.sequence import eligible_loans
from loanbook.sources.tables import LoanTables


def first_default(states: DataFrame) -> DataFrame:
    """Day each loan first passed 90 days past due; loans that never did are left out."""
    return (states.where((F.col("dpd") > 90) & F.col("valid_from").isNotNull())
            .groupBy("loan_key").agg(F.min("valid_from").alias("first_90")))


def lifetime_default_forecast(t: LoanTables, cfg: ReportConfig = ReportConfig(), horizon: int = 36) -> DataFrame:
    """Cumulative default rate of every disbursement cohort up to ``horizon`` months on book.

    Months that a cohort has lived through show what happened.  Each later
    month adds the share of loans that defaulted at that age in all cohorts
    old enough to tell.  After the first aggregate, the work is on one row per
    cohort and age, whatever the number of loans.
    """
    loans = (eligible_loans(t.loans, cfg.excluded_products).where(F.col("disbursed_on") < F.lit(cfg.end))
             .join(first_default(t.loan_states), "loan_key", "left"))
    age = F.greatest(rules.months_on_book("disbursed_on", "first_90"), F.when(F.col("first_90").isNotNull(), 0))
    counts = loans.groupBy(F.trunc("disbursed_on", "month").alias("cohort_month"), age.alias("mob")).agg(F.count(F.lit(1)).alias("defaults"))
    cohort = Window.partitionBy("cohort_month")
    # One row per cohort and age: the ages that saw defaults, completed to all of 0 to horizon.
    ages = F.map_from_entries(F.collect_list(F.when(F.col("mob").isNotNull(), F.struct("mob", "defaults"))))
    cells = (counts.groupBy("cohort_month").agg(F.sum("defaults").alias("loans"), ages.alias("by_age"))
             .select("cohort_month", "loans", "by_age", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("mob")))
    observed = F.col("mob") <= rules.months_on_book("cohort_month", F.lit(cfg.last_month_end))
    cells = cells.select("cohort_month", "mob", "loans", observed.alias("observed"), F.coalesce(F.col("by_age")[F.col("mob")], F.lit(0)).alias("defaults"))
    same_age = Window.partitionBy("mob")
    seen = F.sum(F.when(F.col("observed"), F.col("loans"))).over(same_age)
    hazard = F.coalesce(F.sum(F.when(F.col("observed"), F.col("defaults"))).over(same_age) / seen, F.lit(0.0))
    upto = cohort.orderBy("mob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum(F.when(F.col("observed"), F.col("defaults")).otherwise(0)).over(upto) / F.col("loans")
    expected = F.sum(F.when(F.col("observed"), 0.0).otherwise(F.col("hazard"))).over(upto)
    return cells.withColumn("hazard", hazard).select(
        "cohort_month", "mob", "loans", "observed", F.least(known + expected, F.lit(1.0)).alias("default_rate"))


def default_or_closure(t: LoanTables, cfg: ReportConfig = ReportConfig(), every: int = 90, last: int = 1080) -> DataFrame:
    """Share of loans that default, and share that close first, up to each age in days, by approved term.

    The two rule each other out: a loan that has closed can no longer default,
    so it leaves the loans at risk without counting as a survivor.  Loans that
    have done neither leave on the last known day.  All steps after the first
    count work on one row per term and day of age.
    """
    loans = (eligible_loans(t.loans, cfg.excluded_products).where(F.col("disbursed_on").isNotNull())
             .join(first_default(t.loan_states), "loan_key", "left"))
    defaulted = F.col("first_90").isNotNull() & (F.col("closed_on").isNull() | (F.col("first_90") <= F.col("closed_on")))
    closed = ~defaulted & F.col("closed_on").isNotNull()
    end = F.coalesce(F.least("first_90", "closed_on"), F.lit(cfg.data_end))
    days = loans.groupBy("term_months", F.greatest(F.datediff(end, "disbursed_on"), F.lit(0)).alias("time")).agg(
        F.count(F.lit(1)).alias("loans"), F.count(F.when(defaulted, 1)).alias("d"), F.count(F.when(closed, 1)).alias("c"))
    term = Window.partitionBy("term_months").orderBy("time")
    days = days.withColumn("n", F.sum("loans").over(term.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    # Nobody is left after a day on which all loans at risk default or close, so that day's factor is never used.
    stay = F.log(F.nullif(1 - (F.col("d") + F.col("c")) / F.col("n"), F.lit(0.0)))
    days = days.withColumn("s", F.exp(F.coalesce(F.sum(stay).over(term.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))))
    at = days.withColumn("t", F.explode(F.array(*map(F.lit, range(every, last + 1, every)))))
    upto = F.col("time") <= F.col("t")
    share = lambda event: F.sum(F.when(upto, F.col("s") * F.col(event) / F.col("n")).otherwise(0.0))
    return at.groupBy("term_months", "t").agg(
        F.sum(F.when(F.col("time") >= F.col("t"), F.col("loans")).otherwise(0)).alias("at_risk"),
        share("d").alias("default_share"), share("c").alias("closed_share"))
