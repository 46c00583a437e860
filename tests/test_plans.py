"""Physical plans: pruned scans, pushed filters, no Python in the relational paths."""

from searchtrends.plans import clicks, posts


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_scan_is_pruned_and_filtered(spark, sf001):
    p = plan_of(clicks.query_daily_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(query), IsNotNull(time_spent), IsNotNull(click_time)" in p \
        or ("IsNotNull(query)" in p and "PushedFilters" in p)
    assert "ReadSchema: struct<click_id:bigint,query:string,click_time:string,time_spent:string>" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_rankings_use_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(clicks.top_queries(spark, sf001))
    assert "WindowGroupLimit" in plan_of(clicks.top_queries_per_day(spark, sf001))


def test_sentiment_runs_in_the_jvm(spark, sf001):
    p = plan_of(posts.main_sentiment(spark, sf001))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "ReadSchema: struct<post_id:bigint,text:string>" in p


def test_sliding_counts_aggregate_panes_before_expanding(spark, sf001):
    p = plan_of(posts.sliding_counts(spark, sf001))
    assert p.index("Generate explode(sequence") < p.rindex("HashAggregate")
