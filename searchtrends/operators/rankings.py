"""Top-k reports: overall and per group, with explicit, total tie-breaking.

Overall top-k compiles to ``TakeOrderedAndProject`` (each task keeps k rows,
one task merges them).  Per-group top-k uses ``row_number`` over a window; Spark
inserts a ``WindowGroupLimit`` that trims each partition to k rows per group
before the shuffle, so a hot group never moves more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order``, numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    # The unpartitioned window only numbers the k rows the limit kept.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group in ``order``, numbered 1..k per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
