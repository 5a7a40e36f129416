"""Typed table sources and Parquet sinks."""

from tradeworks.sources.tables import load, load_all, read_stream
from tradeworks.sources.sinks import (backup, committed, read_table, restore_columns, write_once,
                                      write_table)

__all__ = ["load", "load_all", "read_stream", "backup", "committed", "read_table", "restore_columns",
           "write_once", "write_table"]
