import os

import duckdb
import pytest

from loanbook.session import build_session

TABLES = ["loans", "loan_states", "payment_schedule", "officer_assignments", "users", "reserves",
          "payments", "provisioning_rates"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", app="loanbook-tests",
                      **{"spark.sql.shuffle.partitions": "8",
                         "spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt"))})
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("ckpt2")))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return f"{data_root}/sf0.01"


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()
