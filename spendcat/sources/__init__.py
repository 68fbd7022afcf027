"""Readers and writers: Parquet tables, delimited archive parts, TSV output."""
from spendcat.sources.tables import read_table, work_dir

__all__ = [
    "read_table",
    "work_dir",
]
