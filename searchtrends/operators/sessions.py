"""Visits: a user's log entries, cut where nothing happened for a while.

A single account can write a large share of a log, so no task sorts a whole
user.  Entries are ordered within (user, day), and what one day needs to know
of the days before it comes from one row for each user and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
MICROS = 1_000_000


def log_entries(log: DataFrame) -> DataFrame:
    """Each usable entry once, its query lower-cased and never trimmed; entries without a query are left out."""
    usable = log.where(F.col("query").isNotNull() & (F.col("query") != "")).distinct()
    return usable.select("entry_id", "user_id", F.lower("query").alias("query"), "is_click", "happened_at")


def _entry() -> Column:
    return F.struct("happened_at", "entry_id", "is_click", "query")


def with_previous(entries: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Adds the user's ``previous`` entry and whether the entry ``starts`` a session.

    Entries stand in the order of ``happened_at``, then ``entry_id``.  One that
    comes ``gap_seconds`` or more after the previous one starts a new session.
    """
    dated = entries.withColumn("_day", F.floor(F.unix_micros("happened_at") / (86_400 * MICROS)))
    days = dated.groupBy("user_id", "_day").agg(F.max(_entry()).alias("_last"))
    before = days.select("user_id", "_day", F.lag("_last").over(
        Window.partitionBy("user_id").orderBy("_day")).alias("_before"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("happened_at", "entry_id")
    pause = F.unix_micros("happened_at") - F.unix_micros("previous.happened_at")
    return (dated.join(before, ["user_id", "_day"])
            .withColumn("previous", F.coalesce(F.lag(_entry()).over(in_day), "_before"))
            .withColumn("starts", F.coalesce(pause >= gap_seconds * MICROS, F.lit(True)))
            .drop("_before"))


def with_session(entries: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Adds ``session``, the number of the entry's session among the user's, from 1 in time order."""
    marked = with_previous(entries, gap_seconds)
    starts = F.sum(F.col("starts").cast("int"))
    days = marked.groupBy("user_id", "_day").agg(starts.alias("_n"))
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offset = days.select("user_id", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("happened_at", "entry_id")
    return (marked.join(offset, ["user_id", "_day"])
            .withColumn("session", (F.col("_offset") + starts.over(in_day)).cast("int"))
            .drop("_day", "_offset", "previous", "starts"))


def session_paths(entries: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(user_id, session, started_at, path, ends_in_click, click_share), one row for each session.

    ``path`` lists the queries of its searches.  ``ends_in_click`` tells whether
    the session ends with a click on a result of the last one, and
    ``click_share`` for which share of the user's sessions that holds.
    """
    search = F.when(~F.col("is_click"), F.struct("happened_at", "entry_id", "query"))
    sessions = (with_session(entries, gap_seconds).groupBy("user_id", "session")
                .agg(F.min("happened_at").alias("started_at"), F.max(_entry()).alias("_last"),
                     F.transform(F.array_sort(F.collect_list(search)), lambda s: s["query"]).alias("path"))
                .withColumn("ends_in_click", F.col("_last.is_click") & F.coalesce(
                    F.col("_last.query") == F.try_element_at("path", F.lit(-1)), F.lit(False))))
    shares = sessions.groupBy("user_id").agg(F.avg(F.col("ends_in_click").cast("int")).alias("click_share"))
    return sessions.join(shares, "user_id").select(
        "user_id", "session", "started_at", "path", "ends_in_click", "click_share")


def reformulations(entries: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(query, next_query, n, users): searches followed at once by another search in the same session."""
    again = with_previous(entries, gap_seconds).where(
        ~F.col("starts") & ~F.col("is_click") & ~F.col("previous.is_click") & (F.col("previous.query") != F.col("query")))
    pairs = (again.groupBy(F.col("previous.query").alias("_from"), F.col("query").alias("next_query"), "user_id")
             .agg(F.count("*").alias("n")))
    return pairs.groupBy(F.col("_from").alias("query"), "next_query").agg(
        F.sum("n").alias("n"), F.count("*").alias("users"))
