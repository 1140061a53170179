"""Final projection of a mart to the Russian-language column names and
value labels the BI dashboard displays.

The marts keep English column names and codes; this module renames the
columns and turns codes into the labels the dashboard shows.  The mapping
values below are the dashboard's own names and must be kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Display names of the mart columns, per mart, in column order.
DISPLAY_NAMES: dict[str, dict[str, str]] = {
    "disbursements": {
        "customer_id": "ID клиента", "loan_id": "ID кредита", "product_id": "ID продукта",
        "amount": "Сумма кредита", "term_months": "Срок кредита (мес.)", "disbursed_on": "Дата выдачи",
        "closed_same_day": "Закрытие кредита в день выдачи", "client_status": "Статус клиента",
        "originating_officer": "Кредитный специалист", "branch_id": "ID филиала", "office_id": "ID отделения",
    },
    "portfolio_snapshots": {
        "customer_id": "ID клиента", "loan_id": "ID кредита", "product_id": "ID продукта",
        "snapshot_date": "Дата среза", "principal": "Остаток по ОД", "interest": "Остаток по процентам",
        "dpd": "Кол-во дней просрочки", "client_status": "Статус клиента",
        "repayment_status": "Погашения по просроченному кредиту", "officer_name": "Сотрудник",
        "officer_role": "Тип сотрудника", "branch_id": "ID филиала", "office_id": "ID отделения",
    },
    "loan_reserves": {
        "customer_id": "ID клиента", "loan_id": "ID кредита", "product_id": "ID продукта",
        "disbursed_on": "Дата выдачи", "reserve_type_name": "Классификация РППУ",
        "reserve_category": "Категория классификации", "principal_reserve": "РППУ по ОД",
        "interest_reserve": "РППУ по процентам", "reserve_reason": "Основание для РППУ",
        "reserve_date": "Дата РППУ", "client_status": "Статус клиента", "branch_id": "ID филиала",
        "office_id": "ID отделения",
    },
    "first_payment_default": {
        "customer_id": "ID клиента", "loan_id": "ID кредита", "product_id": "ID продукта",
        "disbursed_on": "Дата выдачи", "branch_id": "ID филиала", "office_id": "ID отделения",
        "first_due_date": "Дата первого платежа по графику", "is_fpd": "FPD", "client_status": "Статус клиента",
    },
    "vintage": {
        "customer_id": "ID клиента", "loan_id": "ID кредита", "product_id": "ID продукта",
        "disbursed_on": "Дата выдачи", "cohort_month": "Месяц выдачи", "amount": "Сумма кредита",
        "snapshot_date": "Дата среза", "mob": "Возраст кредита MOB", "principal": "Остаток ОД на конец месяца",
        "dpd": "Дни просрочки на конец месяца", "overdue_principal": "Просроченный ОД на конец месяца",
        "client_status": "Статус клиента", "branch_id": "ID филиала", "office_id": "ID отделения",
    },
    "roll_rate": {
        "loan_id": "ID кредита", "product_id": "ID продукта", "previous_bucket": "Предыдущий бакет",
        "current_bucket": "Текущий бакет", "principal": "Остаток ОД", "snapshot_date": "Дата среза",
        "branch_id": "ID филиала", "office_id": "ID отделения", "client_status": "Статус клиента",
    },
}

# Labels of coded values: yes/no flags, client status, employee role,
# repayment status of an overdue loan, reserve category.
YES, NO = "Да", "Нет"
CLIENT_STATUS = {"new": "Новый", "repeat": "Повторный"}
OFFICER_ROLE = {"lawyer": "Юрист", "collector": "Коллектор", "credit_officer": "КС"}
REPAYMENT_STATUS = {"none_repaid": "Нет", "some_repaid": "Да", "not_overdue": "Просрочки нет"}
RESERVE_CATEGORY = {"classified": "Классифицированные активы", "unclassified": "Неклассифицированные активы"}

VALUE_LABELS = {
    "client_status": CLIENT_STATUS,
    "officer_role": OFFICER_ROLE,
    "repayment_status": REPAYMENT_STATUS,
    "reserve_category": RESERVE_CATEGORY,
}
FLAGS = ("closed_same_day", "is_fpd")


def _label(name: str, c: Column) -> Column:
    if name in FLAGS:
        return F.when(c, F.lit(YES)).when(~c, F.lit(NO))
    mapping = VALUE_LABELS.get(name)
    if mapping is None:
        return c
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label)))
    return out


def with_display_labels(mart: DataFrame, name: str) -> DataFrame:
    """Rename ``mart``'s columns to display names and label its coded values.

    Display names contain spaces and dots, so downstream SQL must quote them
    with backticks.
    """
    names = DISPLAY_NAMES[name]
    return mart.select(*[_label(c, F.col(c)).alias(names[c]) for c in names])
