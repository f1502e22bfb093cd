"""Readers and writers: Parquet tables, text part files and streams."""

from linkrank.sources.tables import read_table, stream_table

__all__ = [
    "read_table",
    "stream_table",
]
