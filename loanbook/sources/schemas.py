"""Declared schemas of the warehouse tables the reports read.

Money is ``decimal(18,2)``, days are ``date`` and load times ``timestamp``.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOANS = _schema(
    ("loan_key", T.LongType()),
    ("loan_id", T.LongType()),
    ("customer_key", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.IntegerType()),
    ("amount", MONEY),
    ("term_months", T.IntegerType()),
    ("disbursed_on", T.DateType()),
    ("closed_on", T.DateType()),
    ("originating_officer", T.StringType()),
    ("branch_id", T.IntegerType()),
    ("office_id", T.IntegerType()),
    ("loaded_at", T.TimestampType()),
)

LOAN_STATES = _schema(
    ("loan_key", T.LongType()),
    ("loan_id", T.LongType()),
    ("valid_from", T.DateType()),
    ("valid_to", T.DateType()),
    ("principal", MONEY),
    ("interest", MONEY),
    ("dpd", T.IntegerType()),
    ("principal_dpd", T.IntegerType()),
    ("loaded_at", T.TimestampType()),
)

PAYMENT_SCHEDULE = _schema(
    ("loan_key", T.LongType()),
    ("pay_date", T.DateType()),
    ("instalment_no", T.IntegerType()),
    ("amount_due", MONEY),
    ("loaded_at", T.TimestampType()),
)

OFFICER_ASSIGNMENTS = _schema(
    ("loan_key", T.LongType()),
    ("user_key", T.LongType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("officer_type_id", T.IntegerType()),
    ("loaded_at", T.TimestampType()),
)

USERS = _schema(
    ("user_key", T.LongType()),
    ("full_name", T.StringType()),
    ("login", T.StringType()),
    ("branch_id", T.IntegerType()),
)

RESERVES = _schema(
    ("loan_key", T.LongType()),
    ("loan_id", T.LongType()),
    ("reserve_date", T.DateType()),
    ("reserve_type_id", T.IntegerType()),
    ("reserve_type_name", T.StringType()),
    ("principal_reserve", MONEY),
    ("interest_reserve", MONEY),
    ("reserve_reason", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("loan_key", T.LongType()),
    ("paid_on", T.DateType()),
    ("amount", MONEY),
    ("loaded_at", T.TimestampType()),
)

PROVISIONING_RATES = _schema(
    ("rate_key", T.LongType()),
    ("reserve_type_id", T.IntegerType()),
    ("valid_from", T.DateType()),
    ("rate", MONEY),
)

SCHEMAS: dict[str, T.StructType] = {
    "loans": LOANS,
    "loan_states": LOAN_STATES,
    "payment_schedule": PAYMENT_SCHEDULE,
    "officer_assignments": OFFICER_ASSIGNMENTS,
    "users": USERS,
    "reserves": RESERVES,
    "payments": PAYMENTS,
    "provisioning_rates": PROVISIONING_RATES,
}
