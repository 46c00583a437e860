"""Which search a click belongs to, and what that says of each query's results.

A click belongs to the latest search that the same user made with the same
words, half an hour before it at most.  Entries are ordered within half hours,
and one row tells each half hour of the last search before it, so a user who
writes a large share of the log doesn't fill one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sessions import MICROS

REACH_SECONDS = 30 * 60
MEASURES = ("searches", "clicked", "clicks", "wait")


def half_hour() -> Column:
    return F.floor(F.unix_micros("happened_at") / (REACH_SECONDS * MICROS))


def clicks_with_search(entries: DataFrame) -> DataFrame:
    """Every click with the ``search`` it belongs to, or null, and the microseconds of ``wait`` between them.

    Of searches at the same time the one with the greatest ``entry_id`` counts.
    """
    keys = ["user_id", "query", "_slot"]
    slotted = entries.withColumn("_slot", half_hour())
    search = F.when(~F.col("is_click"), F.struct("happened_at", "entry_id"))
    before = (slotted.where(~F.col("is_click")).groupBy(*keys).agg(F.max(search).alias("_before"))
              .withColumn("_slot", F.col("_slot") + 1))
    so_far = F.last(search, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("happened_at", "is_click", "entry_id"))
    latest = slotted.withColumn("_latest", so_far).where("is_click").join(before, keys, "left").withColumn(
        "search", F.coalesce("_latest", "_before"))
    wait = F.unix_micros("happened_at") - F.unix_micros("search.happened_at")
    near = wait <= REACH_SECONDS * MICROS
    return latest.select(*entries.columns, F.when(near, F.col("search")).alias("search"), F.when(near, wait).alias("wait"))


def _day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / (86_400 * MICROS)).cast("int")).alias("day")


def summed(rates: DataFrame) -> DataFrame:
    """Adds up rows of one query and day; those that come to nothing go."""
    sums = rates.groupBy("query", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.where(" OR ".join(f"{m} <> 0" for m in MEASURES))


def daily_outcomes(entries: DataFrame, matched: DataFrame) -> DataFrame:
    """For each query and day of search: searches, those clicked, their clicks, and the sum of waits for a first click."""
    zero = F.lit(0).cast("long")
    made = entries.where(~F.col("is_click")).select(
        "query", _day("happened_at"), (zero + 1).alias("searches"), *[zero.alias(m) for m in MEASURES[1:]])
    used = (matched.where("search IS NOT NULL").groupBy("query", "search")
            .agg(F.count("*").alias("clicks"), F.min("wait").alias("wait"))
            .select("query", _day("search.happened_at"), zero.alias("searches"), (zero + 1).alias("clicked"), "clicks", "wait"))
    return summed(made.unionByName(used))


def click_through(rates: DataFrame) -> DataFrame:
    """(query, day, searches, clicked, clicks, click_through, seconds_to_click) from summed outcomes."""
    clicked = F.col("clicked")
    return rates.where("searches > 0").select(
        "query", "day", "searches", "clicked", "clicks", (clicked / F.col("searches")).alias("click_through"),
        F.when(clicked > 0, F.col("wait") / clicked / MICROS).alias("seconds_to_click"))
