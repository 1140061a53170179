"""Table sinks for marts and derived tables.

A table is a folder of committed versions::

    <table>/v=<sequence>/part-*.parquet   (+ Spark's _SUCCESS marker)

Writing a new version never touches the earlier ones, so a failed or
half-written run leaves the previous version readable; readers always open
the newest version that carries ``_SUCCESS``.  Replacing a table therefore
means adding a version, and a rerun with the same inputs gives the same
content.  Old versions are kept as history; pruning them is an operational
task outside these jobs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources import fs

SUCCESS = "_SUCCESS"


def _versions(spark: SparkSession, table: str) -> list[str]:
    committed = []
    for name in fs.list_dirs(spark, table):
        if name.startswith("v=") and fs.exists(spark, f"{table}/{name}/{SUCCESS}"):
            committed.append(name)
    return sorted(committed)


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = _versions(spark, table)
    return f"{table}/{versions[-1]}" if versions else None


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of ``table`` and return its path."""
    spark = df.sparkSession
    previous = _versions(spark, table)
    seq = max([int(v[2:]) for v in previous] + [int(time.time() * 1000) - 1]) + 1
    path = f"{table}/v={seq:015d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Open the newest committed version of ``table``."""
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table}")
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever an interrupted attempt left there.

    Used for idempotent batch slots: a batch id always maps to one folder, so
    a retried batch overwrites its own earlier, uncommitted attempt.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
