"""Every report with reference SQL must equal it, on the regular and on the
odd (nulls, repeats, repeated keys) tables."""

import os

import pytest

from loanbook import reports
from loanbook.compare import diff
from loanbook.plans import reference_sql

from conftest import duck

NAMES = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
         and isinstance(getattr(reference_sql, n.upper(), None), str)]


def test_registry_is_wide():
    assert len(NAMES) >= 55


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf, name):
    got = getattr(reports, name)(spark, sf).toPandas()
    want = duck(sf, getattr(reference_sql, name.upper()))
    assert diff(got, want) == ""


ODD = NAMES


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    base = f"{data_root}/odd"
    if not os.path.isdir(base):
        pytest.skip("no odd-rows tables next to the scale folders")
    got = getattr(reports, name)(spark, base).toPandas()
    want = duck(base, getattr(reference_sql, name.upper()))
    assert diff(got, want) == ""
