"""Small in-memory loan books for unit tests."""

from __future__ import annotations

import datetime as dt

from loanbook.sources.schemas import SCHEMAS

D = dt.date
TS = dt.datetime(2024, 1, 1, 12, 0)


class Book:
    """A LoanTables look-alike over DataFrames built from Python rows."""

    def __init__(self, spark, **rows):
        for name, schema in SCHEMAS.items():
            data = rows.get(name, [])
            setattr(self, name, spark.createDataFrame(data, schema))
        self.base, self.validate = None, False


def loan(key, customer=None, product=1201, amount="1000.00", disbursed=D(2025, 8, 10), closed=None,
         branch=1, office=101, officer="A B", term=12):
    import decimal

    return (key, 1000 + key, customer, None if customer is None else 500 + customer, product,
            decimal.Decimal(amount), term, disbursed, closed, officer, branch, office, TS)


def state(key, vf, vt, principal="1000.00", dpd=0, pdpd=None, interest="0.00", loaded=TS, loan_id=None):
    import decimal

    return (key, 1000 + key if loan_id is None else loan_id, vf, vt,
            None if principal is None else decimal.Decimal(principal),
            None if interest is None else decimal.Decimal(interest), dpd, dpd if pdpd is None else pdpd, loaded)
