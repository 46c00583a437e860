"""Totals by group on every row, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

LARGE_GROUP = 1000


def with_group_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of equal ``key``, nulls together.

    Groups with more than one in ``LARGE_GROUP`` of all rows would fill one task
    of a join.  There are fewer than ``LARGE_GROUP`` of those, so their totals
    are broadcast, and only the other rows are shuffled.
    """
    rows = stored(rows, "rows")
    totals = stored(rows.groupBy(F.col(key).alias("_key")).agg(
        F.sum(value).alias(name), F.count("*").alias("_n")), "totals")
    large = F.col("_n") * LARGE_GROUP > (totals.agg(F.sum("_n")).first()[0] or 0)
    hot = F.broadcast(totals.where(large).drop("_n"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    return (rows.join(hot, same).unionByName(
        rows.join(hot, same, "left_anti").join(totals.where(~large).drop("_n"), same)).drop("_key"))
