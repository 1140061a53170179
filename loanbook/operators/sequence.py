"""Eligible loans and each customer's loan sequence.

Client status ('new' for a customer's first eligible loan) is needed by
every mart.  It is computed without a window over customers: the first loan
per customer is a partial ``max`` aggregate (so an umbrella customer or the
NULL-customer group is reduced map side), and the result is attached by
``loan_key``, which is unique.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.config import DEFAULT_EXCLUDED_PRODUCTS
from loanbook.functions.rules import client_status, is_eligible
from loanbook.operators.topn import first_per_group


def eligible_loans(loans: DataFrame, excluded: Iterable[int] = DEFAULT_EXCLUDED_PRODUCTS) -> DataFrame:
    """Loans with a reportable product; the base set of every mart."""
    return loans.where(is_eligible("product_id", excluded))


def _loan_order():
    # disbursed_on ascending with NULL last, then loan_key ascending,
    # expressed for a max: NOT NULL flag first, then negated day and key.
    return [F.col("disbursed_on").isNotNull(),
            -F.unix_date(F.col("disbursed_on")),
            -F.col("loan_key")]


def first_loans(eligible: DataFrame) -> DataFrame:
    """``loan_key`` of the first eligible loan of every customer (NULL customers form one group)."""
    return first_per_group(eligible, ["customer_key"], _loan_order(), ["loan_key"]).select("loan_key")


def with_client_status(eligible: DataFrame) -> DataFrame:
    """Eligible loans with ``client_status``; ranking runs over all dates, so
    a loan's status never depends on the reporting period."""
    firsts = first_loans(eligible).withColumn("_first", F.lit(True))
    return (eligible.join(firsts, "loan_key", "left")
            .withColumn("client_status",
                        F.when(F.col("_first"), F.lit("new")).otherwise(F.lit("repeat")))
            .drop("_first"))


def loan_sequence(eligible: DataFrame) -> DataFrame:
    """Position of each eligible loan among its customer's, from 1 without gaps.

    Order: ``disbursed_on`` ascending with NULL last, then ``loan_key``.  The
    rank is split in two so no task holds a whole customer: loans are ranked
    within (customer, day) and offset by the count of the customer's loans on
    earlier days, taken from a per-(customer, day) count table whose running
    sum runs over at most one row per calendar day of a customer.
    """
    base = eligible.select("loan_key", "loan_id", "customer_key", "disbursed_on")
    day_w = Window.partitionBy("customer_key", "disbursed_on").orderBy("loan_key")
    ranked = base.withColumn("_local", F.row_number().over(day_w))
    counts = base.groupBy("customer_key", "disbursed_on").agg(F.count(F.lit(1)).alias("_n"))
    cum_w = (Window.partitionBy("customer_key")
             .orderBy(F.asc_nulls_last("disbursed_on"))
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(cum_w), F.lit(0)))
    joined = ranked.join(
        offsets.select(F.col("customer_key").alias("_ck"), F.col("disbursed_on").alias("_dd"), "_offset"),
        F.col("customer_key").eqNullSafe(F.col("_ck")) & F.col("disbursed_on").eqNullSafe(F.col("_dd")))
    seq = (F.col("_local") + F.col("_offset")).cast("int")
    return joined.select("loan_key", "loan_id", "customer_key", "disbursed_on",
                         seq.alias("sequence"), client_status(seq).alias("client_status"))
