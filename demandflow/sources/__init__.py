"""Declared schemas, table readers and writers."""

from demandflow.sources.schemas import RAW_SCHEMAS, raw_schema
from demandflow.sources.tables import (
    read_table, read_tables, read_csv, MarketplaceTables, write_table, write_splits, write_report,
    append_new_results, materialize,
)

__all__ = [
    "RAW_SCHEMAS", "raw_schema", "read_table", "read_tables", "read_csv", "MarketplaceTables",
    "write_table", "write_splits", "write_report", "append_new_results", "materialize",
]
