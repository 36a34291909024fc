"""Top-k per group.

Uses a ranking window filtered to ``rank <= k``; Spark plans this with a
partial ``WindowGroupLimit`` before the shuffle, so each task sends at most k
rows per group and a hot group does not flood one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank", dense: bool = False) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``dense=True`` gives equal ``order`` values the same rank (used when exact
    copies must count once).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranker = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_col, ranker.over(w)).where(F.col(rank_col) <= k) \
             .withColumn(rank_col, F.col(rank_col).cast("int"))
