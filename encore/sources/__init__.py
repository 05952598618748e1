"""Declared schemas, table readers, result writers and saved-result readers."""

from encore.sources import schemas
from encore.sources.inference import column_types, read_inferred, read_text_columns
from encore.sources.saved import (
    conform_columns,
    conform_saved_favorites,
    conform_saved_loyalty,
    conform_saved_night,
    read_saved_parts,
)
from encore.sources.sinks import write_csv, write_parquet
from encore.sources.tables import load, read_table, table_path

__all__ = [
    "column_types",
    "conform_columns",
    "conform_saved_favorites",
    "conform_saved_loyalty",
    "conform_saved_night",
    "load",
    "read_inferred",
    "read_saved_parts",
    "read_table",
    "read_text_columns",
    "schemas",
    "table_path",
    "write_csv",
    "write_parquet",
]
