"""Money received against what was due.

A loan's payments settle its instalments oldest first, each in full before the
next.  The money received up to some day therefore covers the schedule up to
one point, and everything here follows from two running totals per loan: what
fell due and what came in.  No payment is ever paired with an instalment, and
a loan with very many payments enters with one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.config import ReportConfig
from loanbook.functions import ordering, rules
from loanbook.operators import temporal
from loanbook.operators.sequence import eligible_loans
from loanbook.operators.topn import first_per_group
from loanbook.plans import marts, quality
from loanbook.sources.tables import LoanTables

MONEY_SUM = "decimal(28,2)"
LEDGER_COLUMNS = ["loan_key", "instalment_no", "pay_date", "amount_due", "amount_paid", "settled_on", "days_late"]


def daily_receipts(payments: DataFrame) -> DataFrame:
    """Money received per loan and day: the latest version of each payment, without reversed ones."""
    current = first_per_group(payments, ["payment_id"], [F.col(c) for c in ("loaded_at", "amount", "paid_on", "loan_key")],
                              ["loan_key", "paid_on", "amount"])
    return (current.where(F.col("amount") > 0).groupBy("loan_key", "paid_on")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("received")))


def instalments(schedule: DataFrame) -> DataFrame:
    """Current instalments with a due day and an amount; ``due_up_to`` is the loan's total up to and including each."""
    due = quality.current_schedule(schedule).where(F.col("pay_date").isNotNull() & (F.col("amount_due") > 0))
    so_far = Window.partitionBy("loan_key").orderBy("pay_date", "instalment_no")
    return due.select("loan_key", "instalment_no", "pay_date", "amount_due",
                      F.sum("amount_due").over(so_far).cast(MONEY_SUM).alias("due_up_to"))


def repayment_ledger(t: LoanTables) -> DataFrame:
    """What each instalment received, and when and how late it was settled.

    Instalments and days with payments are lined up by their running totals.
    An instalment is settled on the first day whose total reaches its own.
    """
    so_far = Window.partitionBy("loan_key").orderBy("paid_on")
    days = daily_receipts(t.payments).select("loan_key", "paid_on", F.sum("received").over(so_far).cast(MONEY_SUM).alias("total"))
    lines = (instalments(t.payment_schedule).withColumn("total", F.col("due_up_to"))
             .unionByName(days, allowMissingColumns=True))
    reached = Window.partitionBy("loan_key").orderBy(F.desc("total"))  # equal totals count as reached
    received = F.max(F.when(F.col("paid_on").isNotNull(), F.col("total"))).over(Window.partitionBy("loan_key"))
    lines = lines.select("*", F.min("paid_on").over(reached).alias("settled_on"), F.coalesce(received, F.lit(0)).alias("received"))
    before = F.col("due_up_to") - F.col("amount_due")
    paid = F.greatest(F.least(F.col("received") - before, F.col("amount_due")), F.lit(0)).cast("decimal(18,2)")
    return (lines.where(F.col("amount_due").isNotNull())
            .withColumn("amount_paid", paid).withColumn("days_late", F.datediff("settled_on", "pay_date")).select(*LEDGER_COLUMNS))


def unapplied_money(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Money that no instalment took, per loan: paid beyond the schedule, or on a loan without one."""
    received = daily_receipts(payments).groupBy("loan_key").agg(F.sum("received").alias("received"))
    applied = ledger.groupBy("loan_key").agg(F.sum("amount_paid").alias("applied"))
    rest = F.col("received") - F.coalesce("applied", F.lit(0))
    return received.join(applied, "loan_key", "left").select("loan_key", rest.cast(MONEY_SUM).alias("unapplied")).where("unapplied > 0")


def totals_on(points: DataFrame, due: DataFrame, receipts: DataFrame) -> DataFrame:
    """``points`` (``loan_key``, ``day`` and others) with the loan's money up to and including each day.

    Adds ``received``, ``due`` and, over the whole schedule, ``scheduled``.
    ``due`` has the columns ``loan_key``, ``day`` and ``amount_due``.
    """
    rows = (points.select("loan_key", "day", F.struct(*points.columns).alias("point"))
            .unionByName(due.select("loan_key", "day", F.col("amount_due").alias("in_due")), allowMissingColumns=True)
            .unionByName(receipts.select("loan_key", F.col("paid_on").alias("day"), F.col("received").alias("in_received")),
                         allowMissingColumns=True))
    loan = Window.partitionBy("loan_key")

    def total(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast(MONEY_SUM)

    totals = rows.select("point", total("in_received", loan.orderBy("day")).alias("received"),
                         total("in_due", loan.orderBy("day")).alias("due"), total("in_due", loan).alias("scheduled"))
    return totals.where(F.col("point").isNotNull()).select("point.*", "received", "due", "scheduled")


def arrears_from_payments(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Days past due at each month end worked out from schedule and payments, beside the recorded ones.

    Loans without an instalment have nothing to compare and are left out.
    """
    due = instalments(t.payment_schedule)
    book = marts.month_end_book(t, cfg, ["branch_id"]).select(
        "loan_key", "loan_id", F.col("snapshot_date").alias("day"), "branch_id", F.col("dpd").alias("recorded_dpd"))
    # An instalment is overdue from the day after it was due.
    overdue_from = due.select("loan_key", F.date_add("pay_date", 1).alias("day"), "amount_due")
    points = totals_on(book, overdue_from, daily_receipts(t.payments)).where(F.col("scheduled") > 0)
    # The earliest instalment that the money received does not cover in full.
    lines = (points.select("loan_key", F.struct(*points.columns).alias("point"), F.col("received").alias("total"))
             .unionByName(due.select("loan_key", "pay_date", F.col("due_up_to").alias("total")), allowMissingColumns=True))
    beyond = Window.partitionBy("loan_key").orderBy(F.desc("total"), F.col("pay_date").isNotNull())
    lines = lines.select("point", F.min("pay_date").over(beyond).alias("unpaid_from")).where(F.col("point").isNotNull())
    days = F.datediff("day", "unpaid_from")
    computed = F.when(days > 0, days).otherwise(0)
    return lines.select("point.*", "unpaid_from").select(
        "loan_key", "loan_id", F.col("day").alias("snapshot_date"), "branch_id", computed.alias("computed_dpd"), "recorded_dpd",
        F.greatest(F.col("due") - F.col("received"), F.lit(0)).cast(MONEY_SUM).alias("overdue_amount"),
        ((computed > 30) == F.coalesce(F.col("recorded_dpd") > 30, F.lit(False))).alias("same_par30"))


def prepayment_speed(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Share of what was still to fall due after each month that borrowers paid within it, per product.

    Only money beyond everything due up to the month's end is a prepayment.
    """
    ends = F.explode(F.array(*[F.lit(e) for e in cfg.roll_rate_month_ends]))  # with the month end before the first
    loans = eligible_loans(t.loans, cfg.excluded_products).where(F.col("disbursed_on") < F.lit(cfg.month_starts[-1]))
    points = loans.select("loan_key", "product_id", "disbursed_on", "closed_on", ends.alias("day"))
    due = instalments(t.payment_schedule).withColumnRenamed("pay_date", "day")
    totals = totals_on(points, due, daily_receipts(t.payments))
    month = F.trunc("day", "month")
    totals = totals.select("*", month.alias("month"), F.lag("received").over(Window.partitionBy("loan_key").orderBy("day")).alias("received_before"))
    later = F.col("scheduled") - F.col("due")

    def ahead(received: str) -> Column:
        return F.greatest(F.least(F.col(received) - F.col("due"), later), F.lit(0))

    live = (F.col("disbursed_on") < F.col("month")) & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.col("month")))
    sums = totals.where(F.col("received_before").isNotNull() & live).groupBy("month", "product_id").agg(
        F.sum(later - ahead("received_before")).cast(MONEY_SUM).alias("open_due"),
        F.sum(ahead("received") - ahead("received_before")).cast(MONEY_SUM).alias("prepaid"))
    rate = rules.double_ratio("prepaid", "open_due")
    return sums.where(F.col("open_due") > 0).select(
        "month", "product_id", "open_due", "prepaid", rate.alias("prepayment_rate"), (1 - F.pow(1 - rate, F.lit(12))).alias("annual_rate"))


def recovery_after_default(t: LoanTables, cfg: ReportConfig = ReportConfig(), months: int = 24) -> DataFrame:
    """Money received within 1 to ``months`` months after loans first pass 90 days past due, against the debt then.

    A loan counts in a row only once that many months have passed for it.
    Loans and payments are first reduced to sums per quarter, months passed and
    month of payment, so only these few sums are spread over the months.
    """
    states = t.loan_states
    first = (states.where((F.col("dpd") > 90) & F.col("valid_from").isNotNull())
             .groupBy("loan_key").agg(F.min("valid_from").alias("day"))
             .join(eligible_loans(t.loans, cfg.excluded_products).select("loan_key"), "loan_key"))
    covering = states.join(first, "loan_key").where(rules.covers("valid_from", "valid_to", "day"))
    debt = first_per_group(covering, ["loan_key", "day"], ordering.state_order(), ["principal"]).where(F.col("principal") > 0)
    passed = F.size(F.filter(F.sequence(F.lit(1), F.lit(months)), lambda m: F.add_months(F.col("day"), m) <= F.lit(cfg.data_end)))
    debt = debt.select("loan_key", "day", F.trunc("day", "quarter").alias("default_quarter"), passed.alias("passed"), "principal")
    started = rules.months_on_book("day", "paid_on")
    paid_in = F.greatest(started + (F.col("paid_on") > F.add_months("day", started)).cast("int"), F.lit(1))
    paid = daily_receipts(t.payments).join(debt, "loan_key").where(F.col("paid_on") > F.col("day")).withColumn("m", paid_in)
    keys = ["default_quarter", "passed"]
    sums = (debt.groupBy(*keys).agg(F.lit(1).alias("m"), F.count(F.lit(1)).alias("loans"), F.sum("principal").alias("exposure"))
            .unionByName(paid.groupBy(*keys, "m").agg(F.sum("received").alias("recovered")), allowMissingColumns=True))
    rows = sums.where(F.col("m") <= F.col("passed")).withColumn("m", F.explode(F.sequence("m", "passed")))
    out = rows.groupBy("default_quarter", "m").agg(
        F.sum("loans").alias("loans"), F.sum("exposure").cast(MONEY_SUM).alias("exposure"),
        F.coalesce(F.sum("recovered"), F.lit(0)).cast(MONEY_SUM).alias("recovered"))
    return out.withColumn("recovery_rate", rules.double_ratio("recovered", "exposure"))


def reserve_policy_check(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Booked principal reserve of each loan and month end against the policy rate of its class.

    The rate table is first reduced to one rate per class and month end, so
    loans meet at most a year of rates and never the policy's history.
    """
    ends = temporal.covered_month_ends(F.col("valid_from"), F.lit(None).cast("date"), cfg.first_month_end, cfg.last_month_end)
    rates = first_per_group(t.provisioning_rates.withColumn("snapshot_date", F.explode(ends)), ["reserve_type_id", "snapshot_date"],
                            [F.col("valid_from"), F.col("rate_key")], ["rate"])
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key", "branch_id")
    reserves = quality.latest_reserves(t.reserves.where(F.col("reserve_date").isin(cfg.month_ends))).select(
        "loan_key", F.col("reserve_date").alias("snapshot_date"), "reserve_type_id", "principal_reserve")
    book = temporal.sample_states(t.loan_states, "month_end", cfg.first_month_end, cfg.last_month_end, payload=["principal"])
    both = (book.join(reserves, ["loan_key", "snapshot_date"], "full").join(loans, "loan_key")
            .join(rates, ["reserve_type_id", "snapshot_date"], "left"))
    required = F.round(F.col("principal") * F.col("rate") * F.lit("0.01").cast("decimal(2,2)"), 2).cast("decimal(18,2)")
    finding = (F.when(F.col("principal_reserve").isNull(), "no_reserve").when(F.col("principal").isNull(), "no_balance")
               .when(F.col("rate").isNull(), "no_rate").when(F.col("principal_reserve") < F.col("required"), "short")
               .when(F.col("principal_reserve") > F.col("required"), "over").otherwise("ok"))
    return both.withColumn("required", required).select(
        "loan_key", "snapshot_date", "branch_id", "reserve_type_id", "principal", "principal_reserve", "rate", "required", finding.alias("finding"))
