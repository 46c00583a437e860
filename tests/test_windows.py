import datetime as dt
import random

from pyspark.sql import functions as F

from searchtrends.operators import windows as W
from searchtrends.plans.posts import event_time_counts

from .conftest import rows

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(sec):
    return EPOCH + dt.timedelta(seconds=sec)


def events(spark, n=400, span=900, tags=("#a", "#b", "#c", "#d"), seed=7):
    rnd = random.Random(seed)
    data = [(ts(rnd.uniform(0, span)), rnd.choice(tags)) for _ in range(n)]
    return spark.createDataFrame(data, "ts timestamp, hashtag string")


def brute_force_windows(df, length, slide):
    w = F.window("ts", f"{length} seconds", f"{slide} seconds")
    return df.groupBy(w.alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.col("w.end").alias("window_end"), "hashtag", "n")


def test_panes_equal_expanded_windows(spark):
    ev = events(spark)
    for length, slide in ((180, 1), (60, 20), (30, 45)):
        if length % slide and slide > length:
            continue
        got = rows(W.sliding_counts(ev, "hashtag", "ts", length, slide))
        exp = rows(brute_force_windows(ev, length, slide))
        assert got == exp, (length, slide)


def test_window_counts_sum_to_length_times_occurrences(spark):
    ev = events(spark, n=250)
    total = W.sliding_counts(ev, "hashtag", "ts", 180, 1).agg(F.sum("n")).first()[0]
    assert total == 180 * 250


def test_half_open_windows(spark):
    ev = spark.createDataFrame([(ts(0), "#a"), (ts(1), "#a"), (ts(179), "#b")],
                               "ts timestamp, hashtag string")
    counts = W.sliding_counts(ev, "hashtag", "ts", 180, 1)
    a = counts.where("hashtag = '#a'")
    assert a.agg(F.max("n")).first()[0] == 2
    assert a.agg(F.min("window_end"), F.max("window_end")).first() == (
        ts(1).replace(tzinfo=None), ts(181).replace(tzinfo=None))
    assert counts.where("hashtag = '#b'").count() == 180


def test_top_k_per_window(spark):
    counts = spark.createDataFrame([(ts(5), "#b", 3), (ts(5), "#a", 3), (ts(5), "#c", 1),
                                    (ts(6), "#z", 1)], "window_end timestamp, hashtag string, n long")
    got = rows(W.window_top_k(counts, 2), "window_end", "rank", "hashtag")
    assert [(r, h) for _, r, h in got] == [(1, "#a"), (2, "#b"), (1, "#z")]


def test_event_time_counts_match_row_by_row_replay(spark):
    rnd = random.Random(11)
    posts = []
    for i in range(120):
        created = rnd.uniform(0, 1200)
        delay = rnd.choice([0.2, 0.5, 1.0, 3.0, 30.0, 400.0]) if i % 9 else 900.0
        tags = " ".join(rnd.choice(["#a", "#b", "#B", "#c,"]) for _ in range(rnd.randint(0, 3)))
        posts.append((i, ts(created), ts(created + delay), f"post {tags}"))
    df = spark.createDataFrame(posts, "post_id long, created_at timestamp, received_at timestamp, "
                                      "text string")
    got = rows(event_time_counts(df, 180, 10))
    expected = {}
    for pid, c, r, text in posts:
        m = max((c2 for _, c2, r2, _ in posts if r2 < r), default=None)
        s = int((c - EPOCH).total_seconds() // 1)
        for tag in [w.lower() for w in text.split(" ") if w.startswith("#")]:
            for e in range(s + 1, s + 181):
                if m is None or ts(e) > m - dt.timedelta(seconds=10):
                    key = (ts(e).replace(tzinfo=None), tag)
                    expected[key] = expected.get(key, 0) + 1
    assert got == sorted(((k[0], k[1], v) for k, v in expected.items()), key=repr)


def test_event_time_board_job_writes_board_and_late_posts(spark, sf001, tmp_path):
    from searchtrends.plans import posts
    raw = posts._posts(spark, sf001)
    board, late = posts.run_event_time_board(spark, raw, str(tmp_path / "job"))
    assert rows(board) == rows(posts.trending_hashtags_event_time(spark, sf001))
    assert rows(late) == rows(posts.late_post_audit(spark, sf001))
