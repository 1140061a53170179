"""How and why PAR 30 changed: between two states of knowledge, and from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.config import ReportConfig
from loanbook.functions import ordering, rules
from loanbook.operators import temporal
from loanbook.operators.sequence import eligible_loans
from loanbook.operators.topn import candidate
from loanbook.plans import marts
from loanbook.sources.tables import LoanTables


def _total(amount: Column, where: Column | None = None, kind: str = "decimal(28,2)") -> Column:
    return F.coalesce(F.sum(amount if where is None else F.when(where, amount)), F.lit(0)).cast(kind)


def par_restatement(t: LoanTables, cfg: ReportConfig = ReportConfig(), cutoff_days: int = 5) -> DataFrame:
    """Volume and PAR 30 per month end and branch, as first reported and as known now.

    The reported book holds what had been loaded up to ``cutoff_days`` days
    after the month end.  Both books come from one pass over the history: each
    loan's covering states are reduced to the first in state order among all
    and the first among those loaded in time.
    """
    deadline = F.date_add("snapshot_date", cutoff_days)
    in_time = rules.utc_date("loaded_at") <= deadline
    ends = temporal.covered_month_ends(F.col("valid_from"), temporal.state_last_day(F.col("valid_to")),
                                       cfg.first_month_end, cfg.last_month_end)
    state = candidate(ordering.state_order(), ["principal", "dpd"])
    states = (t.loan_states.withColumn("snapshot_date", F.explode(ends)).groupBy("loan_key", "snapshot_date")
              .agg(F.max(state).alias("now"), F.max(F.when(in_time, state)).alias("then")))
    loans = eligible_loans(t.loans, cfg.excluded_products).select("loan_key", "branch_id", "loaded_at")
    books = states.join(loans, "loan_key").select(
        "snapshot_date", "branch_id", "now.principal", "now.dpd",
        F.when(in_time, F.col("then")).alias("then"))
    reported = F.col("then").isNotNull()
    was, was_dpd = F.col("then.principal"), F.col("then.dpd")
    same = reported & was.eqNullSafe(F.col("principal")) & was_dpd.eqNullSafe(F.col("dpd"))
    sums = books.groupBy("snapshot_date", "branch_id").agg(
        _total(was).alias("reported_volume"), _total(F.col("principal")).alias("current_volume"),
        _total(was, was_dpd > 30).alias("reported_par30"), _total(F.col("principal"), F.col("dpd") > 30).alias("current_par30"),
        F.count(F.when(~same, 1)).alias("changed_loans"))
    return sums.select(
        "snapshot_date", "branch_id", "reported_volume", "current_volume", "reported_par30", "current_par30",
        *[rules.double_ratio(f"{b}_par30", f"{b}_volume").alias(f"{b}_par30_share") for b in ("reported", "current")], "changed_loans")


def par_movement(t: LoanTables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """PAR 30 per month end and branch, from its opening to its closing amount.

    ``opening + entered + changed - cured - gone = closing``.  Every book row
    is the new state at its own month end and the old state at the next one,
    so the two meet in an aggregate instead of a join of the book with itself.
    """
    book = marts.month_end_book(t, cfg, ["branch_id"], month_ends="with_previous")
    at = F.explode(F.array(F.struct(F.lit(True).alias("is_new"), F.col("snapshot_date").alias("day")),
                           F.struct(F.lit(False).alias("is_new"), F.last_day(F.date_add("snapshot_date", 1)).alias("day"))))
    rows = (book.select("loan_key", "branch_id", F.when(F.col("dpd") > 30, F.coalesce("principal", F.lit(0))).alias("risk"), at.alias("at"))
            .where(F.col("at.day").between(F.lit(cfg.first_month_end), F.lit(cfg.last_month_end))))
    loans = rows.groupBy("loan_key", F.col("at.day").alias("snapshot_date"), "branch_id").agg(
        F.max(F.when(F.col("at.is_new"), F.col("risk"))).alias("new"), F.max(F.when(~F.col("at.is_new"), F.col("risk"))).alias("old"),
        F.max("at.is_new").alias("on_book"))
    new, old, on_book = F.col("new"), F.col("old"), F.col("on_book")
    return loans.groupBy("snapshot_date", "branch_id").agg(
        _total(old).alias("opening"), _total(new, old.isNull()).alias("entered"), _total(old, on_book & new.isNull()).alias("cured"),
        _total(old, ~on_book).alias("gone"), _total(new - old, kind="decimal(29,2)").alias("changed"), _total(new).alias("closing"))
