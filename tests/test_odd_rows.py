"""Every batch query over the small tables with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from searchtrends.plans import click_export, clicks, posts, spend

BATCH = [clicks.click_normalize, clicks.click_validate, clicks.click_dedup, clicks.click_count,
         clicks.query_daily_counts, clicks.top_queries, clicks.bottom_queries, clicks.click_preview,
         clicks.query_report, clicks.top_queries_per_day, clicks.rising_queries,
         clicks.query_time_spent_daily, clicks.query_distinct_approx,
         clicks.query_heavy_hitters_approx, clicks.time_spent_quantiles_approx,
         clicks.click_sample, clicks.top_queries_sampled, click_export.click_csv_scan,
         click_export.click_csv_rejects, posts.word_explode, posts.hashtag_filter,
         posts.topic_filter, posts.text_validate, posts.sentence_split, posts.longest_sentence,
         posts.sentence_sentiment, posts.sentiment_label_query, posts.main_sentiment,
         posts.sentiment_label_counts, posts.hashtag_sentiment, posts.topic_sentiment_trend,
         posts.term_stems, posts.term_counts, posts.sliding_counts, posts.hashtag_minute_counts,
         posts.distinct_hashtags_approx, posts.hashtag_heavy_hitters_approx, posts.stream_preview,
         posts.trending_hashtags_event_time, posts.late_post_audit, spend.labeled_points,
         spend.labeled_point_rejects, spend.train_test_split, spend.regression_eval,
         posts.rising_hashtags, posts.top_authors_hourly, clicks.query_click_delay_daily,
         posts.hashtag_trend_lifetime, clicks.query_dwell_outliers]


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("query", BATCH, ids=lambda f: f.__name__)
def test_runs_on_odd_rows(spark, odd, query):
    query(spark, odd).collect()


def test_counts_add_up(spark, odd):
    total = clicks.click_count(spark, odd).first().n
    assert clicks.query_daily_counts(spark, odd).agg(F.sum("n")).first()[0] == total
    labelled = posts.sentiment_label_counts(spark, odd).agg(F.sum("posts")).first()[0]
    valid = posts.text_validate(spark, odd).where("valid").count()
    assert labelled == valid
    v = clicks.click_validate(spark, odd)
    assert v.count() == v.select("click_id").distinct().count()
