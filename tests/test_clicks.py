import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchtrends.operators import clicks as C
from searchtrends.operators.rankings import top_k
from searchtrends.operators.sampling import keyed_poisson_sample, keyed_split
from searchtrends.plans.clicks import ranked_report
from searchtrends.schemas import SEARCH_CLICKS

from .conftest import rows

T0 = dt.datetime(2026, 3, 1, 1, 0, 0)


def raw(spark, items):
    """Clicks made up for the test from (click_id, query, click_time, time_spent) tuples."""
    data = [(cid, "u1", "SKU-1", "toys", q, t, t, "City", "DE", "0,0", s, T0)
            for cid, q, t, s in items]
    return spark.createDataFrame(data, SEARCH_CLICKS)


def test_validation_reasons_in_order(spark):
    df = raw(spark, [
        (1, None, None, None), (2, "", "2026-03-01 10:00:00", "5"), (3, "tv", "", ""),
        (4, "tv", "2026", "5"), (5, "tv", "2026-03-01 10:00:00", ""), (6, "  ", "2026-03-01", " "),
        (7, "tv", "          ", "5"), (7, "tv", "          ", "5"),
    ])
    got = rows(C.click_validation(df))
    assert got == [(1, False, "query_missing"), (2, False, "query_missing"),
                   (3, False, "click_time_missing"), (4, False, "click_time_short"),
                   (5, False, "time_spent_missing"), (6, True, None), (7, True, None)]


def test_normalize_lowercases_without_trimming(spark):
    df = raw(spark, [(1, "TV", "2026-03-02 10:00:00", "3"), (2, "tv", "2026-03-02 11:00:00", "4"),
                     (2, "tv", "2026-03-02 11:00:00", "4"), (3, " Tv ", "2026-03-02T09:00:00Z", "1"),
                     (4, "İSTANBUL ΟΔΟΣ", "03/02/2026 10:00", "2")])
    norm = C.valid_clicks(df)
    assert rows(C.daily_counts(norm)) == [(" tv ", "2026-03-02", 1), ("i\u0307stanbul \u03bf\u03b4\u03bf\u03c2", "03/02/2026", 1),
                                         ("tv", "2026-03-02", 2)]
    again = norm.select(F.lower("query").alias("q"), "query")
    assert all(r.q == r.query for r in again.collect())
    assert all(len(r.date_partition) == 10 for r in norm.collect())


def test_strict_mode_fails(spark):
    df = raw(spark, [(1, "tv", "2026-03-02 10:00:00", "3"), (2, "", "2026-03-02 10:00:00", "3")])
    with pytest.raises(Exception, match="query_missing"):
        C.valid_clicks(df, strict=True).collect()


def test_rankings_break_ties_by_keys(spark):
    counts = spark.createDataFrame([("b", "d1", 2), ("a", "d2", 2), ("a", "d1", 2), ("c", "d1", 5),
                                    ("z", "d9", 1)], "query string, date_partition string, n long")
    report = ranked_report(counts, 3)
    top = [(r.rank, r.query, r.date_partition) for r in report.where("direction = 'top'")
           .orderBy("rank").collect()]
    assert top == [(1, "c", "d1"), (2, "a", "d1"), (3, "a", "d2")]
    line = report.where("direction = 'bottom' AND rank = 1").first().line
    assert line == "Query: z was run 1 times on day d9"


def test_report_line_puts_count_and_day_in_place(spark):
    df = spark.createDataFrame([("tv", "2024-01-02", 3)], "q string, d string, n long")
    line = df.select(C.report_line(F.col("q"), F.col("n"), F.col("d")).alias("l")).first().l
    assert line == "Query: tv was run 3 times on day 2024-01-02"


def test_time_spent_parsing(spark):
    df = raw(spark, [(1, "q", "2026-03-02 10:00:00", " 10 "), (2, "q", "2026-03-02 10:00:00", "-4"),
                     (3, "q", "2026-03-02 10:00:00", "N/A"), (4, "q", "2026-03-02 10:00:00", "1e1"),
                     (5, "p", "2026-03-02 10:00:00", "x")])
    got = rows(C.time_spent_daily(C.valid_clicks(df)))
    assert got == [("p", "2026-03-02", 1, 0, 0.0, None), ("q", "2026-03-02", 4, 2, 20.0, 10.0)]


def test_keyed_sample_ignores_partitioning(spark):
    base = spark.range(0, 20000).withColumnRenamed("id", "click_id")
    a = rows(keyed_poisson_sample(base, "click_id", 0.1, "sample"))
    b = rows(keyed_poisson_sample(base.repartition(7), "click_id", 0.1, "sample"))
    assert a == b
    assert 1700 < len(a) < 2300
    assert all(c >= 1 for _, c in a)


def test_keyed_split_is_disjoint_and_complete(spark):
    base = spark.range(0, 5000).withColumnRenamed("id", "line_id")
    s = keyed_split(base, "line_id")
    assert s.count() == 5000
    assert set(r.side for r in s.select("side").distinct().collect()) == {"train", "test"}
    assert s.groupBy("line_id").count().where("count > 1").count() == 0


def test_top_k_plan_is_take_ordered(spark):
    df = spark.range(100).withColumn("n", F.col("id") % 7)
    plan = top_k(df, [F.col("n").desc(), F.col("id")], 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_clock_seconds_is_strict_and_zone_free(spark):
    cases = ["2026-03-01 00:00:10", "1970-01-01 00:01:00", "2026-02-30 10:00:00",
             "2026-03-01 24:00:00", "2026-03-01T10:00:00Z", "03/01/2026 10:00", None, "2026"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.s for r in df.select(C.clock_seconds(F.col("t")).alias("s")).collect()]
    assert got == [1772323210, 60, None, None, None, None, None, None]
