"""Total orders used to pick one row out of competing versions.

Each order is a list of columns that compares *descending*: the greatest
value under Spark's struct ordering (NULL smallest) sorts first.  That lets
"first row per group" run as a plain ``max`` aggregate, which Spark combines
partially on the map side, so a hot key never lands whole in one task.
Ascending tie-breaks are expressed by negation and "NULL first" by a
leading NULL flag.  Names stand for columns as they are, so that a row picked
by them need not carry these columns twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def state_order() -> list[Column | str]:
    """valid_from desc (NULL last), valid_to desc (NULL first), then principal,
    dpd, principal_dpd, interest desc (NULL last); load time and loan id break
    the remaining ties so the pick is deterministic."""
    return [
        "valid_from",
        F.col("valid_to").isNull(),
        "valid_to",
        "principal",
        "dpd",
        "principal_dpd",
        "interest",
        "loaded_at",
        "loan_id",
    ]


def assignment_order() -> list[Column | str]:
    """Latest start first; ties by user_key ascending, then officer_type_id
    ascending with NULL last; the end date settles exact duplicates."""
    return [
        "start_date",
        -F.col("user_key"),
        F.col("officer_type_id").isNotNull(),
        -F.col("officer_type_id"),
        F.col("end_date").isNull(),
        "end_date",
    ]


def schedule_version_order() -> list[Column]:
    """Latest load first, then pay_date desc (NULL last), then amount_due desc."""
    return [F.col("loaded_at"), F.col("pay_date"), F.col("amount_due")]
