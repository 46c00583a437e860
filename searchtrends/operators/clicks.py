"""Click validation, normalisation, deduplication and per-(query, day) counts.

A click is valid when query, click_time and time_spent are present and
non-empty and click_time has at least ten characters.  The normalised click is
``(query, click_time, time_spent, date_partition)``: the query lower-cased by
the locale-free Unicode mapping (never trimmed) and date_partition the first
ten characters of click_time, unchecked.

Plans are written so the Parquet scan reads only the four columns the jobs use,
validity filters run before any shuffle, and repeated deliveries are removed
with a hash aggregate on click_id (partial aggregation map-side), which spreads
evenly no matter how skewed the queries are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal

QUERY_MISSING = "query_missing"
CLICK_TIME_MISSING = "click_time_missing"
CLICK_TIME_SHORT = "click_time_short"
TIME_SPENT_MISSING = "time_spent_missing"

NORMALISED = ["query", "click_time", "time_spent", "date_partition"]


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def click_reject_reason(query: Column = None, click_time: Column = None,
                        time_spent: Column = None) -> Column:
    """The first failing check of a raw click, or null when it is valid."""
    q = F.col("query") if query is None else query
    t = F.col("click_time") if click_time is None else click_time
    s = F.col("time_spent") if time_spent is None else time_spent
    return (F.when(_missing(q), F.lit(QUERY_MISSING))
            .when(_missing(t), F.lit(CLICK_TIME_MISSING))
            .when(F.length(t) < 10, F.lit(CLICK_TIME_SHORT))
            .when(_missing(s), F.lit(TIME_SPENT_MISSING)))


def is_valid_click() -> Column:
    """Validity as a plain predicate (pushes IS NOT NULL into the scan)."""
    q, t, s = F.col("query"), F.col("click_time"), F.col("time_spent")
    return (q.isNotNull() & t.isNotNull() & s.isNotNull()
            & (q != F.lit("")) & (s != F.lit("")) & (F.length(t) >= 10))


def with_reject_reason(clicks: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing check or null) and ``valid``."""
    return (clicks.withColumn("reason", click_reject_reason())
            .withColumn("valid", F.col("reason").isNull()))


def fail_on_reject(df: DataFrame, reason_col: str = "reason", what: str = "row") -> DataFrame:
    """Strict mode: the job fails on the first row that carries a reason."""
    msg = F.concat(F.lit(f"rejected {what}: "), F.col(reason_col))
    return df.where(F.when(F.col(reason_col).isNotNull(), F.raise_error(msg))
                    .otherwise(F.lit(True)))


def dedup_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click_id.

    Repeated deliveries are exact copies of the whole row, so removing equal
    rows leaves each click_id once.  ``distinct`` plans a code-generated hash
    aggregate with map-side combine (``dropDuplicates`` on the key alone would
    need a sort-based ``first`` per column).
    """
    return clicks.distinct()


def normalize(clicks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(click_id, query, click_time, time_spent, date_partition, keep...) of valid clicks."""
    cols = [c for c in ["click_id"] if c in clicks.columns]
    return clicks.select(*cols,
                         F.lower("query").alias("query"),
                         "click_time", "time_spent",
                         F.substring("click_time", 1, 10).alias("date_partition"), *keep)


def valid_clicks(raw: DataFrame, strict: bool = False, dedup: bool = True) -> DataFrame:
    """Valid, normalised clicks, each click_id once.

    Invalid rows are dropped here (``rejected_clicks`` lists them); in strict
    mode the first invalid row fails the job instead.
    """
    base = raw.select("click_id", "query", "click_time", "time_spent")
    if strict:
        base = fail_on_reject(base.withColumn("reason", click_reject_reason()),
                              what="click").drop("reason")
    else:
        base = base.where(is_valid_click())
    if dedup:
        base = dedup_clicks(base)
    return normalize(base)


def rejected_clicks(raw: DataFrame) -> DataFrame:
    """Quarantine rows: every distinct invalid click with its first reason."""
    return (dedup_clicks(with_reject_reason(raw)).where(~F.col("valid")).drop("valid"))


def click_validation(raw: DataFrame) -> DataFrame:
    """(click_id, valid, reason) for every distinct click_id."""
    v = with_reject_reason(raw.select("click_id", "query", "click_time", "time_spent"))
    return dedup_clicks(v.select("click_id", "valid", "reason"))


def daily_counts(clicks: DataFrame, weight: str | None = None) -> DataFrame:
    """Clicks per (query, date_partition); ``weight`` sums a copies column instead."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (clicks.groupBy("query", "date_partition").agg(agg.cast("long").alias("n")))


def report_line(query: Column, n: Column, day: Column) -> Column:
    """'Query: <query> was run <n> times on day <day>' with count and day in place."""
    return F.concat(F.lit("Query: "), query, F.lit(" was run "), n.cast("string"),
                    F.lit(" times on day "), day)


def seconds_spent(time_spent: Column) -> Column:
    """Usable seconds: a finite, non-negative decimal, else null."""
    v = parse_decimal(time_spent)
    return F.when(v >= 0, v)


def time_spent_daily(clicks: DataFrame) -> DataFrame:
    """Clicks, timed clicks, total and mean seconds per (query, day)."""
    secs = clicks.withColumn("_s", seconds_spent(F.col("time_spent")))
    out = secs.groupBy("query", "date_partition").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count("_s").alias("timed"),
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("total_seconds"))
    return out.withColumn("mean_seconds",
                          F.when(F.col("timed") > 0, F.col("total_seconds") / F.col("timed")))


def is_calendar_day(day: Column) -> Column:
    """True when the text is a real date written yyyy-MM-dd."""
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    return (day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parsed.isNotNull()
            & (F.date_format(parsed, "yyyy-MM-dd") == day))


CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def clock_seconds(text: Column) -> Column:
    """Seconds since the epoch of a 'yyyy-MM-dd HH:mm:ss' text read as UTC, else null.

    Built from the calendar day and the clock fields, so no session time zone
    or daylight-saving shift enters the result.
    """
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    h, m, s = (F.substring(text, p, 2).cast("int") for p in (12, 15, 18))
    ok = text.rlike(CLOCK_PATTERN) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok & day.isNotNull(),
                  F.unix_date(day).cast("long") * 86400 + h * 3600 + m * 60 + s)


def click_delay_daily(raw: DataFrame) -> DataFrame:
    """Per day: valid clicks, clicks with a usable delay, mean and max delay in seconds.

    The delay is click_time - query_time when both are 'yyyy-MM-dd HH:mm:ss'
    texts and the click does not precede the query.
    """
    base = raw.select("click_id", "query", "click_time", "time_spent", "query_time") \
        .where(is_valid_click())
    delays = dedup_clicks(base).select(
        F.substring("click_time", 1, 10).alias("date_partition"),
        (clock_seconds(F.col("click_time")) - clock_seconds(F.col("query_time"))).alias("_d"))
    usable = F.when(F.col("_d") >= 0, F.col("_d"))
    return delays.groupBy("date_partition").agg(
        F.count(F.lit(1)).alias("clicks"), F.count(usable).alias("timed"),
        F.avg(usable).alias("mean_delay_seconds"), F.max(usable).alias("max_delay_seconds"))
