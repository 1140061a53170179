"""Declared schemas, validated readers and table sinks."""

from loanbook.sources.schemas import SCHEMAS
from loanbook.sources.tables import LoanTables, SchemaMismatch, read_table

__all__ = ["SCHEMAS", "LoanTables", "SchemaMismatch", "read_table"]
