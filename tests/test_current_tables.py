"""Current-version tables: loads in any order give the latest versions and leave other files alone."""

import datetime as dt
import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from loanbook.plans import current_tables
from loanbook.sources import fs
from loanbook.sources.schemas import SCHEMAS

D = dt.date


def reserve(loan, day, amount, loaded):
    money = decimal.Decimal(amount)
    return (loan, 1000 + loan, day, 1, "standard", money, money, None, loaded)


def files(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(table) for name in names if name.endswith(".parquet")}


def current_files(df):
    return {f.removeprefix("file://").removeprefix("file:") for f in df.inputFiles()}


def test_a_load_rewrites_only_the_months_it_touches(spark, tmp_path):
    table = str(tmp_path / "reserves")
    july, august, t = D(2025, 7, 31), D(2025, 8, 31), dt.datetime(2025, 9, 1)
    rows = [reserve(1, july, "10", t), reserve(2, july, "20", t), reserve(1, august, "30", t)]
    source = lambda: spark.createDataFrame(rows, SCHEMAS["reserves"])
    amounts = lambda: {(r.loan_key, r.reserve_date): int(r.principal_reserve) for r in current_tables.read(spark, table).collect()}
    assert current_tables.read(spark, table) is None
    assert current_tables.take_in(source().limit(0), table, current_tables.RESERVES) == 0
    assert current_tables.take_in(source(), table, current_tables.RESERVES) == 1
    before, written = current_files(current_tables.read(spark, table)), files(table)

    rows += [reserve(1, august, "31", t + dt.timedelta(days=1)), reserve(3, august, "5", t + dt.timedelta(days=1))]
    assert current_tables.take_in(source(), table, current_tables.RESERVES) == 2
    assert amounts() == {(1, july): 10, (2, july): 20, (1, august): 31, (3, august): 5}
    after = current_files(current_tables.read(spark, table))
    assert {f for f in before if "2025-07" in f} == {f for f in after if "2025-07" in f} != set()
    assert all("2025-08" in f for f in files(table) - written) and written <= files(table)
    assert current_tables.take_in(source(), table, current_tables.RESERVES) == 0


def test_a_run_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    table, t = str(tmp_path / "reserves"), dt.datetime(2025, 9, 1)
    first = spark.createDataFrame([reserve(1, D(2025, 7, 31), "10", t)], SCHEMAS["reserves"])
    both = first.unionByName(spark.createDataFrame([reserve(1, D(2025, 7, 31), "11", t + dt.timedelta(1))], SCHEMAS["reserves"]))
    current_tables.take_in(first, table, current_tables.RESERVES)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(fs, "write_text", stop)
        with pytest.raises(InterruptedError):
            current_tables.take_in(both, table, current_tables.RESERVES)
    assert [int(r.principal_reserve) for r in current_tables.read(spark, table).collect()] == [10]
    assert current_tables.take_in(both, table, current_tables.RESERVES) == 2
    assert [int(r.principal_reserve) for r in current_tables.read(spark, table).collect()] == [11]


def test_many_small_loads_of_schedules_equal_one(spark, tmp_path):
    r, t, size = random.Random(4), dt.datetime(2025, 1, 1), current_tables.KEYS_PER_PART
    rows = [(r.choice([1, size - 1, size, 2 * size + 5]), r.choice([None, D(2025, 1, r.randint(1, 28))]), r.randint(1, 4),
             decimal.Decimal(r.randint(1, 9)), t + dt.timedelta(days=r.randrange(6))) for _ in range(120)]
    source = spark.createDataFrame(rows, SCHEMAS["payment_schedule"])
    for day in range(6):
        current_tables.take_in(source, str(tmp_path / "s"), current_tables.SCHEDULE, t + dt.timedelta(days=day))
    got = {(x.loan_key, x.instalment_no): (x.loaded_at, x.pay_date or D.min, x.amount_due) for x in current_tables.read(spark, str(tmp_path / "s")).collect()}
    want = {}
    for loan, day, number, amount, loaded in rows:
        want[loan, number] = max(want.get((loan, number), (dt.datetime.min,)), (loaded, day or D.min, amount))
    assert got == want
    parts = current_tables.read(spark, str(tmp_path / "s")).select(F.input_file_name().alias("f")).distinct()
    assert {f.split("part=")[1].split("/")[0] for f, in parts.collect()} == {"0", "1", "2"}
