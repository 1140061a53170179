"""Readers for the warehouse tables.

Every table is read with its declared schema, never an inferred one, and
the file's own footer schema is checked first so that a file whose columns
or types drifted is rejected instead of being silently cast or nulled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanbook.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match in order."""
    if _comparable(found) != _comparable(declared):
        raise SchemaMismatch(
            f"{name}: file schema {_comparable(found)} differs from declared {_comparable(declared)}"
        )


def read_table(spark: SparkSession, base: str, name: str, validate: bool = True) -> DataFrame:
    """Read ``name`` under ``base`` with its declared schema.

    With ``validate`` the footer schema is compared first (a metadata-only
    read on the driver); the data itself is then scanned lazily so that
    filters and column pruning reach the Parquet reader.
    """
    declared = SCHEMAS[name]
    path = table_path(base, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class LoanTables:
    """The source tables of a loan book under one folder.

    Each table is opened (and its schema checked) on first use only, so a
    job reads exactly the tables it touches.
    """

    def __init__(self, spark: SparkSession, base: str, validate: bool = True):
        self.spark, self.base, self.validate = spark, base, validate

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, self.validate)

    @cached_property
    def loans(self) -> DataFrame:
        return self._read("loans")

    @cached_property
    def loan_states(self) -> DataFrame:
        return self._read("loan_states")

    @cached_property
    def payment_schedule(self) -> DataFrame:
        return self._read("payment_schedule")

    @cached_property
    def officer_assignments(self) -> DataFrame:
        return self._read("officer_assignments")

    @cached_property
    def users(self) -> DataFrame:
        return self._read("users")

    @cached_property
    def reserves(self) -> DataFrame:
        return self._read("reserves")

    @cached_property
    def payments(self) -> DataFrame:
        return self._read("payments")

    @cached_property
    def provisioning_rates(self) -> DataFrame:
        return self._read("provisioning_rates")
