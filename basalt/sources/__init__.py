"""Reading and writing: Parquet tables, CSV/JSON files, catalog tables and reports."""

from basalt.sources.tables import read_table, read_csv, read_json, read_format
from basalt.sources.sinks import (
    write_parquet, write_partitioned, write_report, write_format, run_discarding, save_table,
)

__all__ = [
    "read_table", "read_csv", "read_json", "read_format",
    "write_parquet", "write_partitioned", "write_report", "write_format", "run_discarding",
    "save_table",
]
