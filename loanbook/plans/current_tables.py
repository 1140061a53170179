"""Tables that hold the current version of each record and change only where a load has rows.

A table is stored in parts: reserves by month, schedules by ranges of loan
keys.  A load rewrites the parts it touches; the files of all others stay::

    <table>/run=<n>-<attempt>/part=<value>/...
    <table>/_commits/<n>                        written last

The commit names the folder that holds each part.  A run that stops before it
changes nothing that a reader sees, and the next run starts from the last
commit, in any session.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.functions import rules
from loanbook.plans import jobs, quality
from loanbook.sources import fs

# Loan keys are handed out in order, so new loans share a part and old parts are rarely written again.
KEYS_PER_PART = 10_000_000  # about a gigabyte of instalments


@dataclass(frozen=True)
class CurrentTable:
    """How a table is kept: ``merge`` picks the current rows of the old ones (or None) and the
    new ones; ``part`` names the part of a row and must be the same for all versions of a record."""

    merge: Callable[[DataFrame | None, DataFrame], DataFrame]
    part: Callable[[], Column]


RESERVES = CurrentTable(quality.merge_latest_reserves, lambda: F.date_format("reserve_date", "yyyy-MM"))
SCHEDULE = CurrentTable(quality.merge_current_schedule, lambda: F.expr(f"string(loan_key div {KEYS_PER_PART})"))


def take_in(source: DataFrame, table: str, kind: CurrentTable, until: dt.datetime | None = None) -> int:
    """Merge the rows of ``source`` loaded since the last run, up to ``until`` (UTC), into ``table``.

    Returns the run's number, or 0 without new rows.  Of two runs at the same
    time, the later one to finish fails and leaves the table as it is.
    """
    spark = source.sparkSession
    last, done = jobs.last_commit(spark, table)
    lo = done["hwm"] if done else None
    hi = rules.utc_micros(until) if until is not None else None
    new = jobs.loaded_between(source, lo, hi)
    part = F.coalesce(kind.part(), F.lit("none")).alias("part")
    # No more rows than the table has parts.
    touched = dict(new.groupBy(part).agg(F.max(F.unix_micros("loaded_at"))).collect())
    if not touched:
        return 0
    new = jobs.loaded_between(source, lo, hi := max(touched.values()) if hi is None else hi)
    there = done["parts"] if done else {}
    old = _read(spark, table, done["schema"], {p: there[p] for p in touched if p in there}) if done else None
    merged = kind.merge(old, new)
    run = f"run={last + 1}-{uuid.uuid4().hex[:8]}"
    # Rebalancing gives each part as many files of even size as it needs.
    merged.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{table}/{run}")
    state = {"hwm": hi, "schema": merged.schema.jsonValue(), "parts": there | {p: run for p in touched}}
    fs.write_text(spark, f"{table}/_commits/{last + 1}", json.dumps(state))
    return last + 1


def read(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as of the last committed run; None before the first."""
    run, done = jobs.last_commit(spark, table)
    return _read(spark, table, done["schema"], done["parts"]) if run else None


def _read(spark: SparkSession, table: str, schema: dict, parts: dict[str, str]) -> DataFrame:
    columns = StructType.fromJson(schema)
    paths = [f"{table}/{run}/part={part}" for part, run in sorted(parts.items())]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)
