"""Broadcasting behind a checked size, and partitions of limited size.

A side is broadcast only after counting its rows against a bound; beyond the
bound the join stays a shuffle join (and adaptive execution may still pick a
broadcast at run time from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a small lookup side is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000

# Rows for each partition of a shuffle whose tasks sort or group them in memory.
ROWS_PER_PARTITION = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def partitions_for(table: DataFrame, rows_each: int = ROWS_PER_PARTITION) -> int:
    """So many partitions that each gets about ``rows_each`` rows of ``table``, however large it is.

    Count the stored table itself, not a filter of it: Spark then only reads file footers.
    """
    return max(1, -(-table.count() // rows_each))
