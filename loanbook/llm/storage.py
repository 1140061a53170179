"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanbook.session import run_folder
from loanbook.sources import fs

# Folders written since the innermost call of ``settled`` began.
_written: ContextVar[list[str]] = ContextVar("written", default=[])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    What follows starts from the written files: a lost executor costs only the
    work since then, and repeated reads see the same rows.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    _written.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the result of ``build`` and delete the tables that it stored on the way."""
    outer = _written.get()
    token = _written.set([])
    try:
        result = stored(build(), name)
        *steps, last = _written.get()
    finally:
        _written.reset(token)
    for path in steps:
        fs.delete_own(spark, path)
    outer.append(last)
    return result


def drop_used_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of work that is done and stored.

    Spark does so when the driver collects garbage, which may be long after a
    large exchange.  A finished query is garbage once its last events have been
    handled, so this asks twice, a moment apart.
    """
    for _ in range(2):
        time.sleep(1)
        gc.collect()
        spark.sparkContext._jvm.System.gc()
