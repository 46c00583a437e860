from searchtrends import cli


def test_regression_from_text_lines(spark, tmp_path):
    src = tmp_path / "lines.txt"
    # Observation lines made up for the test, one malformed.
    src.write_text("1.5,2\n2.5,3\nx,1\n0.5,1\n3,4\n4,5.5\n1.5,2\n1.5,2\n1.5,2\n")
    cli.main(["regression", "--input", str(src), "--text", "--out", str(tmp_path / "out")])
    pred = spark.read.parquet(str(tmp_path / "out" / "predictions"))
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rejected.count() == 1
    assert pred.count() == pred.select("line_id").distinct().count()  # repeated lines have ids of their own
    assert pred.columns == ["line_id", "label", "feature", "prediction"]
    assert spark.read.parquet(str(tmp_path / "out" / "model")).count() == 1


def test_clickstream_from_table(spark, sf001, tmp_path, capsys):
    cli.main(["clickstream", "--input", f"{sf001}/search_clicks.parquet", "--out", str(tmp_path)])
    out = capsys.readouterr().out
    assert out.startswith("valid clicks: ")
    assert out.count("Query: ") == 20


def test_trend_board_from_a_feed_folder(spark, tmp_path):
    import datetime as dt

    from searchtrends.schemas import SOCIAL_POSTS
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Posts made up for the test.
    posts = [(i, 1, t0, t0 + dt.timedelta(seconds=i), "en", f"x #a #b{i % 2}") for i in range(5)]
    spark.createDataFrame(posts, SOCIAL_POSTS).coalesce(1).write.parquet(str(tmp_path / "feed"))
    cli.main(["trends", "--source", str(tmp_path / "feed"), "--sink", str(tmp_path / "sink"),
              "--checkpoint", str(tmp_path / "ck"), "--available-now"])
    board = spark.read.parquet(str(tmp_path / "sink"))
    assert set(board.columns) >= {"window_end", "rank", "hashtag", "n"}


def test_report_from_export_files(spark, tmp_path, capsys):
    """Clicks made up for the test, in two files; the larger one is read in several blocks."""
    head = "user;sku;category;query;click_time;query_time;city;country;location;time_spent"

    def click(query, day, spent="5"):
        return f"u;s;c;{query};2026-03-0{day} 10:00:00;t;x;y;z;{spent}"

    (tmp_path / "in").mkdir()
    many = [head, *[click("TV", 1) + "\r"] * 400, "u;s;c;too short", *[click('"a;b"', 2)] * 300, click("", 1)]
    (tmp_path / "in" / "one.csv").write_text("\n".join(many) + "\n")
    (tmp_path / "in" / "two.csv").write_text("\n".join([head, click("tv", 1), "", click("x", 3, "")]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        cli.main(["click-report", "--input", str(tmp_path / "in"), "--out", str(tmp_path / "out")])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    out = capsys.readouterr().out
    assert "valid clicks: 701\nQuery: tv was run 401 times on day 2026-03-01\nQuery: a;b was run 300 times" in out
    lines = spark.read.parquet(str(tmp_path / "out" / "lines"))
    bad = lines.where("status <> 'valid'").select("file_name", "line_no", "status", "reason").collect()
    assert sorted(map(tuple, bad)) == [("one.csv", 402, "malformed", None), ("one.csv", 703, "invalid", "query_missing"),
                                       ("two.csv", 4, "invalid", "time_spent_missing")]
    cli.main(["click-report", "--input", str(tmp_path / "in"), "--out", str(tmp_path / "half"), "--sample", "0.5"])
    assert 250 < spark.read.parquet(str(tmp_path / "half" / "archive")).count() < 450


def test_posts_are_labelled_alike_in_batch_and_live(spark, tmp_path):
    import datetime as dt

    from searchtrends.schemas import SENTIMENT_LEXICON, SOCIAL_POSTS
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Posts made up for the test.
    posts = [(1, 1, t0, t0, "en", "Bad. A good day!"), (2, 1, t0, t0, "en", "bad"), (3, 1, t0, t0, "en", None)]
    spark.createDataFrame(posts, SOCIAL_POSTS).write.parquet(str(tmp_path / "posts"))
    spark.createDataFrame([("good", 1), ("bad", -1)], SENTIMENT_LEXICON).write.parquet(str(tmp_path / "words"))
    for name, more in (("batch", []), ("live", ["--live", "--available-now"])):
        out = tmp_path / name
        cli.main(["label-posts", "--input", str(tmp_path / "posts"), "--lexicon", str(tmp_path / "words"), "--out", str(out), *more])
        labels = spark.read.parquet(str(out / "labels")).select("post_id", "sentence", "label").orderBy("post_id").collect()
        assert [tuple(r) for r in labels] == [(1, "A good day!", "POSITIVE"), (2, "bad", "NEGATIVE")]
        assert spark.read.parquet(str(out / "quarantine")).count() == 1


def test_search_log_commands(spark, sf001, tmp_path):
    from searchtrends.operators.suggestions import current
    from searchtrends.streaming.click_through import current_rates
    log = f"{sf001}/search_log.parquet"
    cli.main(["suggestions", "--input", log, "--out", str(tmp_path / "box")])
    assert current(spark, str(tmp_path / "box")).count() > 0
    spark.read.parquet(log).limit(200).write.parquet(str(tmp_path / "feed"))
    cli.main(["click-through", "--source", str(tmp_path / "feed"), "--out", str(tmp_path / "rates"),
              "--checkpoint", str(tmp_path / "ck"), "--available-now"])
    assert current_rates(spark, str(tmp_path / "rates")).count() > 0
