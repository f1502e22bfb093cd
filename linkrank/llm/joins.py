"""Joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir

#: Rows of a few numbers each; about 30 MB in a task's memory.
BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, computed once; sent whole to every task if it has few rows, else joined by a shuffle."""
    checkpoint_dir(table.sparkSession)
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
