"""Business rules as native Spark column expressions.

Each function returns a :class:`~pyspark.sql.Column` so the rules run inside
whole-stage code generation.  NULL handling is part of each rule and is
spelled out where it matters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import (
    COLLECTOR_TYPE,
    DEFAULT_CLASSIFIED_TYPES,
    DEFAULT_EXCLUDED_PRODUCTS,
    LAWYER_TYPE,
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_eligible(product: str | Column = "product_id",
                excluded: Iterable[int] = DEFAULT_EXCLUDED_PRODUCTS) -> Column:
    """Reportable product: known and not excluded.  A NULL product is not eligible."""
    p = col(product)
    return p.isNotNull() & ~p.isin(list(excluded))


def client_status(sequence: str | Column) -> Column:
    """'new' for a customer's first eligible loan, 'repeat' otherwise."""
    return F.when(col(sequence) == 1, F.lit("new")).otherwise(F.lit("repeat"))


def closed_same_day(disbursed_on: str | Column = "disbursed_on",
                    closed_on: str | Column = "closed_on") -> Column:
    """True when the loan closed on its disbursement day; false for open loans."""
    return F.coalesce(col(closed_on) == col(disbursed_on), F.lit(False))


def officer_role(type_id: str | Column = "officer_type_id") -> Column:
    """5 lawyer, 6 collector; any other code, NULL included, is a credit officer."""
    t = col(type_id)
    return (F.when(t == LAWYER_TYPE, F.lit("lawyer"))
            .when(t == COLLECTOR_TYPE, F.lit("collector"))
            .otherwise(F.lit("credit_officer")))


def reserve_category(type_id: str | Column = "reserve_type_id",
                     classified: Iterable[int] = DEFAULT_CLASSIFIED_TYPES) -> Column:
    """'classified' for the classified reserve classes, 'unclassified' otherwise (NULL too)."""
    return (F.when(col(type_id).isin(list(classified)), F.lit("classified"))
            .otherwise(F.lit("unclassified")))


def repayment_status(dpd: str | Column = "dpd", principal: str | Column = "principal",
                     amount: str | Column = "amount") -> Column:
    """Overdue with untouched principal, overdue after some repayment, or not overdue.

    Any difference from the disbursed amount counts as repayment.  An overdue
    snapshot whose principal or amount is NULL falls through to 'not_overdue'.
    """
    overdue = col(dpd) > 0
    return (F.when(overdue & (col(principal) == col(amount)), F.lit("none_repaid"))
            .when(overdue & (col(principal) != col(amount)), F.lit("some_repaid"))
            .otherwise(F.lit("not_overdue")))


def dpd_bucket(days: str | Column = "principal_dpd") -> Column:
    """Arrears bucket: '0', '1-30', '31-60', '61-90', else '90+'.

    '90+' starts at 91 days and also receives NULL and negative values.
    """
    d = col(days)
    return (F.when(d == 0, F.lit("0"))
            .when(d.between(1, 30), F.lit("1-30"))
            .when(d.between(31, 60), F.lit("31-60"))
            .when(d.between(61, 90), F.lit("61-90"))
            .otherwise(F.lit("90+")))


def months_on_book(disbursed_on: str | Column, day: str | Column) -> Column:
    """Calendar-month age; the disbursement month is 0."""
    a, b = col(disbursed_on), col(day)
    return (F.lit(12) * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)).cast("int")


def month_start(day: str | Column) -> Column:
    return F.trunc(col(day), "month")


def covers(valid_from: str | Column, valid_to: str | Column, day: str | Column) -> Column:
    """Half-open range [valid_from, valid_to) contains ``day``; a NULL bound is unbounded."""
    lo, hi, d = col(valid_from), col(valid_to), col(day)
    return (lo.isNull() | (lo <= d)) & (hi.isNull() | (d < hi))


def active_on(start: str | Column, end: str | Column, day: str | Column) -> Column:
    """Closed interval [start, end] contains ``day``; a NULL end is still open."""
    s, e, d = col(start), col(end), col(day)
    return (s <= d) & (e.isNull() | (d <= e))


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_micros(ts: dt.datetime) -> int:
    """Microseconds since the epoch of a naive UTC datetime."""
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def double_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when the divisor is NULL or zero."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def _name_normalizer():
    # Built in a factory so the function is shipped to Python workers by
    # value and does not require the package to be installed there.
    def normalize(s: pd.Series) -> pd.Series:
        import unicodedata

        def one(v):
            if v is None:
                return None
            v = unicodedata.normalize("NFC", v)
            return " ".join(v.split()).lower()

        return s.map(one, na_action="ignore").astype(object)

    return normalize


name_key = F.pandas_udf(_name_normalizer(), T.StringType())
name_key.__doc__ = (
    "Matching key of a hand-typed name: Unicode NFC, trimmed, inner white-space"
    " runs collapsed to one space, Unicode lower case.  NULL stays NULL.  Spark"
    " has no built-in Unicode normalisation, so this is an Arrow-batched pandas"
    " UDF; callers apply it to distinct names only."
)


def consecutive_months(previous: str | Column, current: str | Column) -> Column:
    """True when ``previous`` falls in the month right before ``current``'s.

    Compared on month starts, so day-of-month clamping never matters
    (31 January and 28 February are consecutive).
    """
    return F.trunc(F.add_months(col(previous), 1), "month") == F.trunc(col(current), "month")
