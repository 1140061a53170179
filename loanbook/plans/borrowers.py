"""Distinct borrowers over any span of months, from stored monthly summaries.

A summary is a sketch of the customers with a loan on the book at one month end
in one branch.  Sketches combine without counting anyone twice, so a span of
months or the whole bank is answered from a few kilobytes per branch and month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.config import ReportConfig, add_months
from loanbook.plans import marts
from loanbook.sources.tables import LoanTables

SUMMARY_SCHEMA = "branch_id int, customers binary, snapshot_date date"
SKETCH_SIZE = 14  # 2^14 registers: a standard error below 1%


def store_summaries(t: LoanTables, table: str, month_ends: Sequence[dt.date], cfg: ReportConfig = ReportConfig()) -> None:
    """Write the summaries of consecutive ``month_ends`` to ``table``; those of other months stay as they are."""
    months = replace(cfg, start=month_ends[0].replace(day=1), end=add_months(month_ends[-1], 1))
    book = marts.month_end_book(t, months, ["branch_id", "customer_key"])
    (book.groupBy("snapshot_date", "branch_id").agg(F.hll_sketch_agg("customer_key", F.lit(SKETCH_SIZE)).alias("customers"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(table))


def borrowers_over_spans(summaries: DataFrame, month_ends: Sequence[dt.date]) -> DataFrame:
    """Estimated distinct borrowers for every run of consecutive ``month_ends``, per branch and for the bank (null branch)."""
    ends = F.array(*[F.lit(e) for e in month_ends])
    first = F.explode(F.filter(ends, lambda e: e <= F.col("snapshot_date"))).alias("first_month_end")
    last = F.explode(F.filter(ends, lambda e: e >= F.col("snapshot_date"))).alias("last_month_end")
    spans = summaries.select("*", first).select("*", last)
    branches = spans.groupBy("first_month_end", "last_month_end", "branch_id").agg(F.hll_union_agg("customers").alias("customers"))
    bank = (branches.groupBy("first_month_end", "last_month_end").agg(F.hll_union_agg("customers").alias("customers"))
            .withColumn("branch_id", F.lit(None).cast("int")))
    return branches.unionByName(bank).select("first_month_end", "last_month_end", "branch_id",
                                             F.hll_sketch_estimate("customers").alias("borrowers"))
