"""Click queries and the clickstream batch job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import clicks as C
from ..operators.rankings import top_k, top_k_per_group
from ..functions.keyed import poisson_thresholds
from ..operators.sampling import keyed_poisson_sample, keyed_poisson_weights, random_sample
from ..schemas import ARCHIVE
from ..session import job_dir
from ..sources.archive import append_archive, overwrite_archive_days, read_archive
from ..sources.tables import read_table

TOP_K = 10
DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY = "2026-03-10", "2026-03-16"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_clicks")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.valid_clicks(_raw(spark, base_dir))


def _top(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    order = [F.col("n").desc(), F.col("query").asc(), F.col("date_partition").asc()]
    return top_k(counts, order, k).select("rank", "query", "date_partition", "n")


def _bottom(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    order = [F.col("n").asc(), F.col("query").asc(), F.col("date_partition").asc()]
    return top_k(counts, order, k).select("rank", "query", "date_partition", "n")


# --- row-level -------------------------------------------------------------------------

def click_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks, each click_id once, with lower-cased query and its day."""
    return _valid(spark, base_dir)


def click_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """(click_id, valid, reason) for every distinct click."""
    return C.click_validation(_raw(spark, base_dir))


def click_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click table without repeated deliveries, invalid rows included."""
    return C.dedup_clicks(_raw(spark, base_dir))


def click_preview(spark: SparkSession, base_dir: str, rows: int = 20) -> DataFrame:
    """The first 20 normalised clicks by (query, click_time, time_spent, click_id)."""
    order = [F.col(c).asc() for c in ("query", "click_time", "time_spent", "click_id")]
    return top_k(_valid(spark, base_dir), order, rows).select(
        "rank", "click_id", "query", "click_time", "time_spent", "date_partition")


# --- counts and rankings ---------------------------------------------------------------

def click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """n = number of distinct valid clicks."""
    return _valid(spark, base_dir).agg(F.count(F.lit(1)).alias("n"))


def query_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per (lower-cased query, day) over valid clicks, each click once."""
    return C.daily_counts(_valid(spark, base_dir))


def top_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most clicked (query, day) pairs over all days."""
    return _top(C.daily_counts(_valid(spark, base_dir)))


def bottom_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten least clicked (query, day) pairs among those that occur."""
    return _bottom(C.daily_counts(_valid(spark, base_dir)))


def ranked_report(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top and bottom k (query, day) pairs with their report lines."""
    both = (_top(counts, k).withColumn("direction", F.lit("top"))
            .unionByName(_bottom(counts, k).withColumn("direction", F.lit("bottom"))))
    return both.select("direction", "rank", "query", "date_partition", "n",
                       C.report_line(F.col("query"), F.col("n"), F.col("date_partition"))
                       .alias("line"))


def query_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report lines of the top and bottom rankings."""
    return ranked_report(C.daily_counts(_valid(spark, base_dir))).select("direction", "rank", "line")


def top_queries_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most clicked queries of every day, ties by query."""
    counts = C.daily_counts(_valid(spark, base_dir))
    return top_k_per_group(counts, ["date_partition"],
                           [F.col("n").desc(), F.col("query").asc()], TOP_K) \
        .select("date_partition", "rank", "query", "n")


def rising_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar day, the ten queries whose clicks grew most over the day before.

    The previous day's count comes from ``lag`` over each query's days, one
    shuffle on query of already aggregated rows (a query has one row per day).
    """
    counts = (C.daily_counts(_valid(spark, base_dir))
              .where(C.is_calendar_day(F.col("date_partition")))
              .withColumn("_d", F.to_date("date_partition", "yyyy-MM-dd")))
    w = Window.partitionBy("query").orderBy("_d")
    prev = counts.withColumn("_pd", F.lag("_d").over(w)).withColumn("_pn", F.lag("n").over(w))
    grown = prev.select(
        F.col("date_partition").alias("day"), "query", "n",
        F.when(F.date_add("_pd", 1) == F.col("_d"), F.col("_pn")).otherwise(F.lit(0))
        .cast("long").alias("n_prev"))
    grown = grown.withColumn("growth", F.col("n") - F.col("n_prev"))
    return top_k_per_group(grown, ["day"], [F.col("growth").desc(), F.col("query").asc()],
                           TOP_K).select("day", "rank", "query", "n", "n_prev", "growth")


def query_time_spent_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, clicks with usable seconds, and total and mean seconds per (query, day)."""
    return C.time_spent_daily(_valid(spark, base_dir))


def query_dwell_outliers(spark: SparkSession, base_dir: str, min_days: int = 3,
                         threshold: float = 3.0) -> DataFrame:
    """(query, day) groups whose mean dwell seconds lie far from the query's usual level.

    For each query with usable seconds on at least ``min_days`` days, the daily
    mean seconds are compared with the mean and population standard deviation
    of its other days; days at ``threshold`` deviations or more are listed
    (a broken or changed result page shows up as a jump in dwell time).  The
    per-query statistics are a window over each query's days - one row per day
    after aggregation, so a hot query costs no more than any other.
    """
    daily = C.time_spent_daily(_valid(spark, base_dir)).where(F.col("timed") > 0)
    w = Window.partitionBy("query")
    stats = (daily.withColumn("days", F.count(F.lit(1)).over(w))
             .withColumn("query_mean", (F.sum("mean_seconds").over(w) - F.col("mean_seconds"))
                         / F.nullif(F.col("days") - 1, F.lit(0)))
             .withColumn("_squares", F.sum(F.col("mean_seconds") ** 2).over(w) - F.col("mean_seconds") ** 2)
             .withColumn("_variance", F.col("_squares") / F.nullif(F.col("days") - 1, F.lit(0))
                         - F.col("query_mean") ** 2)
             # Rounding leaves a trace of variance where the other days are equal.
             .withColumn("query_stddev", F.when(F.col("_variance") > 1e-9 * F.col("query_mean") ** 2,
                                                F.sqrt("_variance")).otherwise(0.0)))
    z = (F.col("mean_seconds") - F.col("query_mean")) / F.nullif(F.col("query_stddev"), F.lit(0.0))
    return (stats.where((F.col("days") >= min_days) & (F.col("query_stddev") > 0))
            .withColumn("z", z).where(F.abs(F.col("z")) >= threshold)
            .select("query", "date_partition", "timed", "mean_seconds", "query_mean",
                    "query_stddev", "z"))


def query_click_delay_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from issuing a query to clicking a result, per day of the click."""
    return C.click_delay_daily(_raw(spark, base_dir))


# --- approximate summaries -------------------------------------------------------------

def query_distinct_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct queries per day (about 1% error)."""
    return (_valid(spark, base_dir).groupBy("date_partition")
            .agg(F.approx_count_distinct("query", rsd).cast("double").alias("distinct_queries")))


def heavy_hitters(df: DataFrame, item: str, k: int = TOP_K, tracked: int = 10_000,
                  out: str = "n_est") -> DataFrame:
    """Top k items by a frequent-items sketch of ``tracked`` counters.

    ``approx_top_k`` merges per-task sketches, so memory per task is bounded by
    ``tracked`` however many distinct items there are or how skewed they are.
    """
    sk = df.agg(F.expr(f"approx_top_k(`{item}`, {k}, {tracked})").alias("_top"))
    return (sk.select(F.posexplode("_top").alias("_p", "_e"))
            .select((F.col("_p") + 1).cast("int").alias("rank"),
                    F.col("_e.item").alias(item), F.col("_e.count").cast("long").alias(out)))


def query_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most clicked queries over all days, from a bounded frequent-items sketch."""
    return heavy_hitters(_valid(spark, base_dir), "query")


def time_spent_quantiles_approx(spark: SparkSession, base_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of usable seconds per day."""
    secs = _valid(spark, base_dir).select(
        "date_partition", C.seconds_spent(F.col("time_spent")).alias("s")).where(F.col("s").isNotNull())
    q = F.percentile_approx("s", [0.5, 0.9], accuracy)
    return (secs.groupBy("date_partition")
            .agg(F.count(F.lit(1)).alias("timed"), q.alias("_q"))
            .select("date_partition", "timed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# --- sampling --------------------------------------------------------------------------

def click_sample(spark: SparkSession, base_dir: str, fraction: float = 0.001,
                 salt: str = "sample") -> DataFrame:
    """Keyed Poisson sample with replacement: one row per (click_id, copy)."""
    s = keyed_poisson_sample(_valid(spark, base_dir), "click_id", fraction, salt)
    return s.select("click_id", "copy", "query", "click_time", "time_spent", "date_partition")


def click_sample_random(spark: SparkSession, base_dir: str, fraction: float = 0.001,
                        seed: int = 42) -> DataFrame:
    """Spark's seeded Poisson sample with replacement (fraction 0.001 by default)."""
    return random_sample(_valid(spark, base_dir), fraction, seed)


def top_queries_sampled(spark: SparkSession, base_dir: str, fraction: float = 0.001,
                        salt: str = "sample") -> DataFrame:
    """Top ten (query, day) pairs within the keyed sample, repeats counted."""
    w = keyed_poisson_weights(_valid(spark, base_dir), "click_id", fraction, salt)
    return _top(C.daily_counts(w, weight="copies"))


# --- the batch job and the archive -----------------------------------------------------

@dataclass
class ClickJobResult:
    report: DataFrame
    clicks: int
    archive_path: str
    quarantine_path: str


def run_clickstream_job(spark: SparkSession, clicks: DataFrame, out_dir: str,
                        sample_fraction: float | None = None, salt: str = "sample",
                        strict: bool = False, k: int = TOP_K,
                        files_per_day: int | None = None) -> ClickJobResult:
    """Validate, normalise, count, rank and archive one batch of raw clicks.

    Writes ``quarantine`` (invalid rows with a reason), appends to ``archive``
    (day-partitioned Parquet) and writes ``report`` (top and bottom k (query,
    day) pairs with report lines) under ``out_dir``.  The valid clicks are
    persisted once and reused by the count, the archive and the rankings.
    ``sample_fraction`` turns on the keyed Poisson sample (off by default).
    """
    archive, quarantine, report = f"{out_dir}/archive", f"{out_dir}/quarantine", f"{out_dir}/report"
    C.rejected_clicks(clicks) \
        .write.mode("overwrite").parquet(quarantine)
    valid = C.valid_clicks(clicks, strict=strict)
    if sample_fraction is not None:
        valid = keyed_poisson_sample(valid, "click_id", sample_fraction, salt).drop("copy")
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = valid.count()
        append_archive(valid, archive, files_per_day)
        counts = C.daily_counts(valid).persist(StorageLevel.MEMORY_AND_DISK)
        ranked_report(counts, k).coalesce(1).write.mode("overwrite").parquet(report)
        counts.unpersist()
    finally:
        valid.unpersist()
    return ClickJobResult(spark.read.parquet(report), n, archive, quarantine)


def clickstream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole click batch job over the click table; returns its report."""
    res = run_clickstream_job(spark, _raw(spark, base_dir), job_dir(spark, "clickstream"))
    return res.report.select("direction", "rank", "query", "date_partition", "n", "line")


def archive_clicks(raw: DataFrame, archive: str, quarantine: str,
                   files_per_day: int | None = None) -> None:
    """Appends the valid normalised clicks of a batch to the day-partitioned archive
    and the invalid ones, with their reason, to the quarantine table."""
    C.rejected_clicks(raw).write.mode("append").parquet(quarantine)
    append_archive(C.valid_clicks(raw), archive, files_per_day)


def _fresh_archive(spark: SparkSession, base_dir: str) -> str:
    out = job_dir(spark, "click-archive")
    archive_clicks(_raw(spark, base_dir), f"{out}/archive", f"{out}/quarantine")
    return f"{out}/archive"


def click_archive_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appends valid clicks to a new archive once and reads it back."""
    return read_archive(spark, _fresh_archive(spark, base_dir))


def click_archive_day_scan(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                           last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Archived rows of a day range; only those day folders are read."""
    return read_archive(spark, _fresh_archive(spark, base_dir), first_day, last_day) \
        .select("query", "click_time", "time_spent", "date_partition")


def archive_top_queries_range(spark: SparkSession, base_dir: str,
                              first_day: str = DEFAULT_FIRST_DAY,
                              last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """The ten most clicked queries of an archived day range, all days together."""
    rows = read_archive(spark, _fresh_archive(spark, base_dir), first_day, last_day)
    counts = rows.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("query").asc()], TOP_K).select("rank", "query", "n")


def rewrite_archive_days(batch: DataFrame, received_so_far: DataFrame, path: str,
                         normalised: bool = False, laid_out: bool = False) -> None:
    """Rerun-safe archiving of one batch.

    Every day the batch touches is rewritten with all valid clicks of that day
    received so far; days the batch does not touch are left alone.  Inputs are
    raw clicks, or valid normalised clicks when ``normalised`` is set; with
    ``laid_out`` they lie together by day already and are not shuffled again.
    """
    prep = (lambda df: df) if normalised else C.valid_clicks
    days = prep(batch).select("date_partition").distinct()
    rows = prep(received_so_far).join(F.broadcast(days), "date_partition", "left_semi")
    overwrite_archive_days(rows.select(*ARCHIVE.fieldNames()), path, laid_out=laid_out)


def click_archive_overwrite_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the rerun-safe archive once per daily batch of arrivals, then reruns the last.

    Batches are the clicks received on one UTC date, taken in date order; the
    result is the archive read back.  Clicks are validated and deduplicated
    once (copies share their arrival time, so every batch sees them the same
    way) and kept, together by day, for the sequence of runs.
    """
    rday = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    raw = _raw(spark, base_dir).select("click_id", "query", "click_time", "time_spent",
                                        "received_at")
    deduped = C.dedup_clicks(raw.where(C.is_valid_click())).withColumn("_rday", rday)
    valid = (C.normalize(deduped, keep=("_rday",)).hint("rebalance", "date_partition")
             .persist(StorageLevel.MEMORY_AND_DISK))
    path = f"{job_dir(spark, 'click-archive-days')}/archive"
    try:
        days = [r[0] for r in raw.select(rday.alias("d")).distinct().orderBy("d").collect()]
        if not days:
            return spark.createDataFrame([], ARCHIVE)
        for day in days + days[-1:]:
            rewrite_archive_days(valid.where(F.col("_rday") == F.lit(day)),
                                 valid.where(F.col("_rday") <= F.lit(day)), path, normalised=True,
                                 laid_out=True)
    finally:
        valid.unpersist()
    return read_archive(spark, path)


# --- the same results as DuckDB statements ---------------------------------------------
# DuckDB lower-cases with simple mappings; the rewrites below add Unicode's full
# mapping of dotted capital I and of final sigma, so queries compare with Spark's.

VALID_CLICKS_SQL = r"""
valid AS (
  SELECT DISTINCT ON (click_id) click_id,
         regexp_replace(lower(replace(query, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g')
           AS query,
         click_time, time_spent, substr(click_time, 1, 10) AS date_partition
  FROM search_clicks
  WHERE query <> '' AND time_spent <> '' AND length(click_time) >= 10
)"""

CLICK_NORMALIZE_SQL = f"WITH {VALID_CLICKS_SQL} SELECT * FROM valid"

CLICK_VALIDATE_SQL = """
SELECT DISTINCT ON (click_id) click_id, reason IS NULL AS valid, reason FROM (
  SELECT click_id, CASE
    WHEN query IS NULL OR query = '' THEN 'query_missing'
    WHEN click_time IS NULL OR click_time = '' THEN 'click_time_missing'
    WHEN length(click_time) < 10 THEN 'click_time_short'
    WHEN time_spent IS NULL OR time_spent = '' THEN 'time_spent_missing' END AS reason
  FROM search_clicks)"""

CLICK_COUNT_SQL = f"WITH {VALID_CLICKS_SQL} SELECT count(*) AS n FROM valid"

QUERY_DAILY_COUNTS_SQL = f"""
WITH {VALID_CLICKS_SQL}
SELECT query, date_partition, count(*) AS n FROM valid GROUP BY query, date_partition"""

TOP_QUERIES_SQL = f"""
WITH {VALID_CLICKS_SQL}, c AS (SELECT query, date_partition, count(*) AS n FROM valid GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, query, date_partition) AS INT) AS rank,
       query, date_partition, n
FROM c ORDER BY n DESC, query, date_partition LIMIT 10"""

BOTTOM_QUERIES_SQL = f"""
WITH {VALID_CLICKS_SQL}, c AS (SELECT query, date_partition, count(*) AS n FROM valid GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n, query, date_partition) AS INT) AS rank,
       query, date_partition, n
FROM c ORDER BY n, query, date_partition LIMIT 10"""

CLICK_PREVIEW_SQL = f"""
WITH {VALID_CLICKS_SQL}
SELECT CAST(row_number() OVER (ORDER BY query, click_time, time_spent, click_id) AS INT) AS rank,
       click_id, query, click_time, time_spent, date_partition
FROM valid ORDER BY query, click_time, time_spent, click_id LIMIT 20"""

CLICKSTREAM_REPORT_SQL = f"""
WITH {VALID_CLICKS_SQL}, c AS (SELECT query, date_partition, count(*) AS n FROM valid GROUP BY ALL),
t AS (SELECT 'top' AS direction,
             CAST(row_number() OVER (ORDER BY n DESC, query, date_partition) AS INT) AS rank, *
      FROM c ORDER BY n DESC, query, date_partition LIMIT 10),
b AS (SELECT 'bottom' AS direction,
             CAST(row_number() OVER (ORDER BY n, query, date_partition) AS INT) AS rank, *
      FROM c ORDER BY n, query, date_partition LIMIT 10)
SELECT direction, rank, query, date_partition, n,
       'Query: ' || query || ' was run ' || CAST(n AS VARCHAR) || ' times on day ' || date_partition
         AS line
FROM (SELECT * FROM t UNION ALL SELECT * FROM b)"""

QUERY_REPORT_SQL = f"SELECT direction, rank, line FROM ({CLICKSTREAM_REPORT_SQL})"

TOP_QUERIES_PER_DAY_SQL = f"""
WITH {VALID_CLICKS_SQL}, c AS (SELECT query, date_partition, count(*) AS n FROM valid GROUP BY ALL)
SELECT date_partition, rank, query, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date_partition ORDER BY n DESC, query) AS INT)
    AS rank FROM c) WHERE rank <= 10"""

RISING_QUERIES_SQL = f"""
WITH {VALID_CLICKS_SQL},
c AS (SELECT query, date_partition AS day, CAST(date_partition AS DATE) AS d, count(*) AS n
      FROM valid
      WHERE regexp_full_match(date_partition, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND strftime(try_strptime(date_partition, '%Y-%m-%d'), '%Y-%m-%d') = date_partition
      GROUP BY ALL),
g AS (SELECT c.day, c.query, c.n, coalesce(p.n, 0) AS n_prev, c.n - coalesce(p.n, 0) AS growth
      FROM c LEFT JOIN c p ON p.query = c.query AND p.d = c.d - 1)
SELECT day, rank, query, n, n_prev, growth FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY growth DESC, query) AS INT) AS rank
  FROM g) WHERE rank <= 10"""

QUERY_TIME_SPENT_DAILY_SQL = rf"""
WITH {VALID_CLICKS_SQL},
s AS (SELECT query, date_partition,
        CASE WHEN regexp_full_match(trim(time_spent, ' ' || chr(9) || chr(10) || chr(11) || chr(12)
                                         || chr(13)),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(time_spent, ' ' || chr(9) || chr(10) || chr(11) || chr(12)
                                || chr(13)) AS DOUBLE) END AS v
      FROM valid),
u AS (SELECT query, date_partition, CASE WHEN isfinite(v) AND v >= 0 THEN v END AS v FROM s)
SELECT query, date_partition, count(*) AS clicks, count(v) AS timed,
       coalesce(sum(v), 0.0) AS total_seconds,
       CASE WHEN count(v) > 0 THEN sum(v) / count(v) END AS mean_seconds
FROM u GROUP BY query, date_partition"""

ARCHIVE_TOP_QUERIES_RANGE_SQL = f"""
WITH {VALID_CLICKS_SQL}, c AS (SELECT query, count(*) AS n FROM valid
  WHERE date_partition BETWEEN '2026-03-10' AND '2026-03-16' GROUP BY query)
SELECT CAST(row_number() OVER (ORDER BY n DESC, query) AS INT) AS rank, query, n
FROM c ORDER BY n DESC, query LIMIT 10"""

CLICK_ARCHIVE_DAY_SCAN_SQL = f"""
WITH {VALID_CLICKS_SQL}
SELECT query, click_time, time_spent, date_partition FROM valid
WHERE date_partition BETWEEN '2026-03-10' AND '2026-03-16'"""

CLICK_DEDUP_SQL = "SELECT DISTINCT ON (click_id) * FROM search_clicks"

# Copies of a click in the keyed sample at the default fraction: the number of
# Poisson CDF values (mean 0.001) that the keyed draw u reaches.
SAMPLE_COPIES_SQL = " + ".join(
    f"CASE WHEN u >= {cdf!r} THEN 1 ELSE 0 END" for cdf in poisson_thresholds(0.001))

KEYED_SAMPLE_SQL = f"""{VALID_CLICKS_SQL},
drawn AS (SELECT *, ('0x' || substr(md5('sample:' || CAST(click_id AS VARCHAR)), 1, 8))::UBIGINT
                    / 4294967296.0 AS u FROM valid),
sampled AS (SELECT *, {SAMPLE_COPIES_SQL} AS copies FROM drawn)"""

CLICK_SAMPLE_SQL = f"""WITH {KEYED_SAMPLE_SQL}
SELECT click_id, CAST(unnest(range(1, copies + 1)) AS INT) AS copy, query, click_time, time_spent,
       date_partition
FROM sampled WHERE copies > 0"""

TOP_QUERIES_SAMPLED_SQL = f"""WITH {KEYED_SAMPLE_SQL},
c AS (SELECT query, date_partition, CAST(sum(copies) AS BIGINT) AS n FROM sampled WHERE copies > 0
      GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, query, date_partition) AS INT) AS rank,
       query, date_partition, n
FROM c ORDER BY n DESC, query, date_partition LIMIT 10"""

QUERY_CLICK_DELAY_DAILY_SQL = r"""
WITH v AS (SELECT DISTINCT ON (click_id) click_id, click_time, query_time FROM search_clicks
           WHERE query <> '' AND time_spent <> '' AND length(click_time) >= 10),
d AS (SELECT substr(click_time, 1, 10) AS date_partition,
        CASE WHEN regexp_full_match(click_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND regexp_full_match(query_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN epoch(try_strptime(click_time, '%Y-%m-%d %H:%M:%S'))
                  - epoch(try_strptime(query_time, '%Y-%m-%d %H:%M:%S')) END AS dl
      FROM v)
SELECT date_partition, count(*) AS clicks, count(CASE WHEN dl >= 0 THEN dl END) AS timed,
       avg(CASE WHEN dl >= 0 THEN dl END) AS mean_delay_seconds,
       CAST(max(CASE WHEN dl >= 0 THEN dl END) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY date_partition"""

QUERY_DWELL_OUTLIERS_SQL = f"""WITH d AS (SELECT * FROM ({QUERY_TIME_SPENT_DAILY_SQL}) WHERE timed > 0),
s AS (SELECT *, count(*) OVER (PARTITION BY query) AS days,
             avg(mean_seconds) OVER others AS query_mean,
             stddev_pop(mean_seconds) OVER others AS query_stddev FROM d
      WINDOW others AS (PARTITION BY query ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)),
z AS (SELECT *, (mean_seconds - query_mean) / query_stddev AS z FROM s
      WHERE days >= 3 AND query_stddev > 0)
SELECT query, date_partition, timed, mean_seconds, query_mean, query_stddev, z FROM z
WHERE abs(z) >= 3.0"""
