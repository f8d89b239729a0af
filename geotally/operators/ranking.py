"""Per-group ranking: exact top K with a total order, or ranks with ties.

Counts are aggregated before ranking, so a group holds one row per distinct
key, never raw occurrences.  ``row_number`` with a limit is planned as a
``WindowGroupLimit`` on both sides of the shuffle, so each task keeps at most
K rows per group before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_by: list[str], order_by: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` (a total order)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_by).orderBy(*order_by) if group_by \
        else Window.orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k_with_ties(df: DataFrame, group_by: list[str], value: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows with a strictly larger ``value``)
    is at most k; tied rows share a rank, so a group may return more than k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_by).orderBy(F.col(value).desc())
    return (df.withColumn(rank_col, F.rank().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))
