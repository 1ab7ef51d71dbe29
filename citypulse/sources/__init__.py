"""Readers of the raw inputs, sinks for outputs, and the shared work folder."""

from citypulse.sources.tables import read_raw, table_path
from citypulse.sources.sinks import (
    read_table,
    write_lines,
    write_single_csv,
    write_table,
)
from citypulse.sources.workspace import shared_dir

__all__ = ["read_raw", "read_table", "shared_dir", "table_path", "write_lines", "write_single_csv", "write_table"]
