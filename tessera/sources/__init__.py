"""Readers and writers: Parquet tables, raw text lines, CSV, pandas exchange."""

from tessera.sources.tables import SCHEMAS, read_table, table_path
from tessera.sources.files import (
    parse_delimited,
    parse_whitespace,
    read_csv_declared,
    read_csv_inferred,
    read_text_lines,
    sql_over_views,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "parse_delimited",
    "parse_whitespace",
    "read_csv_declared",
    "read_csv_inferred",
    "read_text_lines",
    "sql_over_views",
]
