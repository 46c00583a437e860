"""Sliding-window counts built from panes.

A window of ``length`` seconds sliding by ``slide`` seconds is the union of
panes of ``gcd(length, slide)`` seconds.  Rows are first counted per
(pane, key) - a hash aggregate with map-side combine, so hot keys collapse
early - and only those pane counts are expanded to the windows they belong
to and summed.  Expanding rows into every window first (what ``F.window``
does) multiplies the input by length/slide before any aggregation.

Windows are half-open, ``[end - length, end)``, and their ends are multiples
of ``slide`` seconds since the epoch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rankings import top_k_per_group

MICROS = 1_000_000


def epoch_second(ts: Column) -> Column:
    """Whole seconds since the epoch (time-zone free)."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS)).cast("long")


def second_to_ts(sec: Column) -> Column:
    return F.timestamp_seconds(sec)


def truncate_ts(ts: Column, unit_seconds: int) -> Column:
    """Timestamp truncated to a whole number of seconds since the epoch (UTC)."""
    s = epoch_second(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(unit_seconds)))


def window_ends(pane_start: Column, pane: int, length: int, slide: int) -> Column:
    """Array of the ends (epoch seconds) of every window containing the pane."""
    first = F.ceil((pane_start + F.lit(pane)) / F.lit(slide)) * F.lit(slide)
    last = F.floor((pane_start + F.lit(length)) / F.lit(slide)) * F.lit(slide)
    return F.sequence(first.cast("long"), last.cast("long"), F.lit(slide).cast("long"))


# Window ends are grouped into buckets of this many seconds for the shuffle.
END_BUCKET_SECONDS = 3600


def expand_by_end_bucket(panes: DataFrame, key: str, first: str, last: str, slide: int,
                         bucket_seconds: int, measures: Sequence[str] = ("_n",)) -> DataFrame:
    """Moves pane counts to the tasks that own their window ends, then expands them.

    A pane's ends [first, last] fall into at most two end buckets, so each pane
    is sent (as one row per bucket) to the task of (key, bucket) and only there
    expanded into single window ends.  The shuffle carries pane rows, not
    expanded rows, and a hot key is still spread over its time buckets.
    Returns (_bucket, _end, key, measures...) rows partitioned by (key, _bucket).
    """
    b = F.lit(bucket_seconds)
    parts = panes.select("*", F.explode(F.sequence(F.floor(F.col(first) / b),
                                                   F.floor(F.col(last) / b))).alias("_bucket"))
    lo = F.greatest(F.col(first), F.col("_bucket") * b)
    hi = F.least(F.col(last), (F.col("_bucket") + 1) * b - F.lit(slide))
    routed = parts.select(key, "_bucket", *measures, lo.alias("_lo"), hi.alias("_hi")) \
        .repartition(key, "_bucket")
    return routed.select("_bucket", F.explode(F.sequence("_lo", "_hi", F.lit(slide).cast("long")))
                         .alias("_end"), key, *measures)


def sliding_counts(events: DataFrame, key: str = "hashtag", ts: str = "ts",
                   length: int = 180, slide: int = 1, weight: str | None = None,
                   bucket_seconds: int = END_BUCKET_SECONDS) -> DataFrame:
    """(window_end, key, n): occurrences per window and key, n > 0 only."""
    pane = math.gcd(length, slide)
    bucket = max(bucket_seconds - bucket_seconds % slide, slide * math.ceil(length / slide))
    sec = epoch_second(F.col(ts))
    panes = (events.select((sec - F.pmod(sec, F.lit(pane))).alias("_pane"), key,
                           (F.col(weight) if weight else F.lit(1)).alias("_w"))
             .groupBy("_pane", key).agg(F.sum("_w").alias("_n")))
    first = F.ceil((F.col("_pane") + F.lit(pane)) / F.lit(slide)) * F.lit(slide)
    last = F.floor((F.col("_pane") + F.lit(length)) / F.lit(slide)) * F.lit(slide)
    spans = panes.select(key, "_n", first.cast("long").alias("_first"),
                         last.cast("long").alias("_last")).where(F.col("_first") <= F.col("_last"))
    expanded = expand_by_end_bucket(spans, key, "_first", "_last", slide, bucket)
    return (expanded.groupBy("_bucket", "_end", key).agg(F.sum("_n").cast("long").alias("n"))
            .select(second_to_ts(F.col("_end")).alias("window_end"), key, "n")
            .where(F.col("n") > 0))


def pane_sums(panes: DataFrame, key: str, measures: Sequence[str], after: int,
              until: int | None = None) -> DataFrame:
    """(window_end, key, measures...) of the windows that end in (after, until].

    A pane counts in every window that ends from its ``first`` to its ``last``
    second, sliding by one second; the measures are summed.
    """
    last = F.col("last") if until is None else F.least("last", F.lit(until))
    spans = panes.select(key, *measures, F.greatest("first", F.lit(after + 1)).alias("_first"),
                         last.alias("_last")).where("_first <= _last")
    ends = expand_by_end_bucket(spans, key, "_first", "_last", 1, END_BUCKET_SECONDS, measures)
    return (ends.groupBy("_bucket", "_end", key).agg(*[F.sum(m).alias(m) for m in measures])
            .select(second_to_ts(F.col("_end")).alias("window_end"), key, *measures))


def window_top_k(counts: DataFrame, k: int = 10, key: str = "hashtag",
                 window_col: str = "window_end") -> DataFrame:
    """Per window: the k keys with the highest n, ties by key ascending; other columns stay."""
    ranked = top_k_per_group(counts, [window_col], [F.col("n").desc(), F.col(key).asc()], k)
    more = [c for c in counts.columns if c not in (window_col, key, "n")]
    return ranked.select(window_col, "rank", key, "n", *more)


def tumbling_counts(events: DataFrame, unit_seconds: int, key: str = "hashtag",
                    ts: str = "ts", out: str = "minute") -> DataFrame:
    """(bucket, key, n): occurrences per calendar bucket of ``unit_seconds``."""
    return (events.groupBy(truncate_ts(F.col(ts), unit_seconds).alias(out), key)
            .agg(F.count(F.lit(1)).alias("n")))
