"""Reporting parameters shared by every mart and metric."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Product codes excluded from all loan-book reporting.
DEFAULT_EXCLUDED_PRODUCTS: tuple[int, ...] = (
    1205, 1206, 1207, 1210, 1223, 1224, 1237, 1238, 1239, 1240,
    1241, 1242, 1244, 1248, 1258, 1269, 1288, 1289, 1291,
)

# Officer type codes with their own role; every other code is a credit officer.
LAWYER_TYPE = 5
COLLECTOR_TYPE = 6

# Reserve classes counted as classified assets.
DEFAULT_CLASSIFIED_TYPES: tuple[int, ...] = (4, 5, 6)

# Arrears buckets on principal days past due, in severity order.
BUCKETS: tuple[str, ...] = ("0", "1-30", "31-60", "61-90", "90+")


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_end(day: dt.date) -> dt.date:
    """Last day of the month of ``day``."""
    return add_months(day, 1) - dt.timedelta(days=1)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of a reporting run.

    ``start`` (inclusive) and ``end`` (exclusive) bound the reporting period
    and must both be first days of a month.  ``data_end`` is the last day for
    which the warehouse holds data; open survival spells are censored there.
    """

    start: dt.date = dt.date(2025, 7, 1)
    end: dt.date = dt.date(2026, 7, 1)
    excluded_products: tuple[int, ...] = DEFAULT_EXCLUDED_PRODUCTS
    classified_types: tuple[int, ...] = DEFAULT_CLASSIFIED_TYPES
    fpd_days: int = 15
    data_end: dt.date = dt.date(2026, 8, 5)
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.end.day != 1:
            raise ValueError("period bounds must be first days of a month")
        if self.end <= self.start:
            raise ValueError("period end must come after its start")

    @property
    def month_starts(self) -> list[dt.date]:
        out, day = [], self.start
        while day < self.end:
            out.append(day)
            day = add_months(day, 1)
        return out

    @property
    def month_ends(self) -> list[dt.date]:
        """Month ends of the period, e.g. 2025-07-31 .. 2026-06-30."""
        return [month_end(d) for d in self.month_starts]

    @property
    def first_month_end(self) -> dt.date:
        return month_end(self.start)

    @property
    def last_month_end(self) -> dt.date:
        return self.end - dt.timedelta(days=1)

    @property
    def roll_rate_month_ends(self) -> list[dt.date]:
        """The period's month ends plus the one before, so the first month has a predecessor."""
        return [month_end(add_months(self.start, -1))] + self.month_ends
