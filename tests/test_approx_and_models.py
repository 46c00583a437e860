"""Queries without an exact statement: checked against exact answers, brute force
or held-out accuracy."""

import math
import re

import pytest
from pyspark.sql import functions as F
from searchtrends.operators import clicks as C
from searchtrends.operators import posts as P
from searchtrends.plans import classifier, clicks, posts


def test_distinct_queries_within_five_percent(spark, sf001):
    valid = C.valid_clicks(clicks._raw(spark, sf001))
    exact = dict(valid.groupBy("date_partition").agg(F.countDistinct("query")).collect())
    for day, est in clicks.query_distinct_approx(spark, sf001).collect():
        assert abs(est - exact[day]) <= 0.05 * exact[day]


def test_query_heavy_hitters_bounds(spark, sf001):
    valid = C.valid_clicks(clicks._raw(spark, sf001))
    n = valid.count()
    exact = dict(valid.groupBy("query").count().collect())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = clicks.query_heavy_hitters_approx(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.n_est - exact[r.query]) <= 0.01 * n
        assert exact[r.query] >= tenth - 0.02 * n


def test_hashtag_heavy_hitters_and_distinct(spark, sf001):
    tags = P.hashtag_events(posts._posts(spark, sf001), "received_at")
    total = tags.count()
    exact = dict(tags.groupBy("hashtag").count().collect())
    for r in posts.hashtag_heavy_hitters_approx(spark, sf001).collect():
        assert abs(r.n_est - exact[r.hashtag]) <= 0.01 * total
    written = P.hashtag_events(P.distinct_posts(posts._posts(spark, sf001)), "created_at")
    hours = dict(written.groupBy(F.date_trunc("hour", "ts")).agg(F.countDistinct("hashtag"))
                 .collect())
    for hour, est in posts.distinct_hashtags_approx(spark, sf001).collect():
        assert abs(est - hours[hour]) <= 0.05 * hours[hour]


def test_time_spent_quantile_ranks(spark, sf001):
    secs = C.valid_clicks(clicks._raw(spark, sf001)).select(
        "date_partition", C.seconds_spent(F.col("time_spent")).alias("s")).where("s IS NOT NULL")
    by_day = {}
    for day, s in secs.collect():
        by_day.setdefault(day, []).append(s)
    for r in clicks.time_spent_quantiles_approx(spark, sf001).collect():
        values = sorted(by_day[r.date_partition])
        assert r.timed == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * len(values)) <= 0.01 * len(values) + 1 for k in ranks)


def test_random_sample_size_and_rows(spark, sf001):
    valid = C.valid_clicks(clicks._raw(spark, sf001))
    n = valid.count()
    for seed in (1, 2, 3):
        s = clicks.click_sample_random(spark, sf001, 0.01, seed)
        k = s.count()
        assert abs(k - n * 0.01) <= 5 * math.sqrt(n * 0.01) + 5
        assert s.join(valid, list(valid.columns), "left_anti").count() == 0


def test_term_counts_laws(spark, sf001):
    counts = posts.term_counts(spark, sf001)
    assert counts.where("posts > n").count() == 0
    total = posts.term_stems(spark, sf001).select(F.sum(F.size("stems"))).first()[0]
    assert counts.agg(F.sum("n")).first()[0] == total


def test_classifier_form(spark, sf001):
    fit = classifier.sentiment_classifier_fit(spark, sf001)
    assert fit.columns == ["post_id", "label", "predicted"]
    assert {r.predicted for r in fit.collect()} <= {"POSITIVE", "NEUTRAL", "NEGATIVE"}
    pred = classifier.sentiment_classifier_predict(spark, sf001)
    assert pred.count() == pred.select("post_id").distinct().count()


@pytest.mark.slow
def test_classifier_held_out_accuracy(spark, data_root):
    fit = classifier.sentiment_classifier_fit(spark, f"{data_root}/sf0.1").cache()
    n = fit.count()
    acc = fit.where("label = predicted").count() / n
    top = max(c for _, c in fit.groupBy("label").count().collect()) / n
    assert acc >= 0.5 and acc >= top + 0.08
