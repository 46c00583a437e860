"""Command-line entry points for the batch jobs and the live trend board.

    python -m searchtrends.cli clickstream --input CLICKS.parquet --out DIR [--sample 0.001]
    python -m searchtrends.cli click-csv   --input EXPORT_DIR --out DIR
    python -m searchtrends.cli click-report --input EXPORT_DIR --out DIR [--archive DIR] [--sample 0.001]
    python -m searchtrends.cli compact-archive --archive DIR --journal DIR
    python -m searchtrends.cli regression  --input LINES --out DIR
    python -m searchtrends.cli tune-regression --input LINES --out DIR [--reg-params 0.1 0.3] [--elastic-nets 0 1]
    python -m searchtrends.cli suggestions --input SEARCH_LOG --out DIR
    python -m searchtrends.cli click-through --source FEED_DIR --out DIR --checkpoint DIR [--available-now]
    python -m searchtrends.cli label-posts --input POSTS --lexicon LEXICON --out DIR [--live --checkpoint DIR]
    python -m searchtrends.cli trends      --source FEED_DIR --sink DIR --checkpoint DIR
                                           [--topic | --event-time | --moods LEXICON] [--available-now]

Paths may be on any file system Spark can reach.  The session is taken from
``spark-submit`` (or created locally when run directly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .operators.tuning import ELASTIC_NETS, REG_PARAMS
from .schemas import SEARCH_CLICKS, SEARCH_LOG, SOCIAL_POSTS, SPEND_LINES


def _session() -> SparkSession:
    from .session import RECOMMENDED_CONF
    b = SparkSession.builder.appName("searchtrends")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.getOrCreate()


def clickstream(spark: SparkSession, args) -> None:
    from .plans.clicks import run_clickstream_job
    clicks = spark.read.schema(SEARCH_CLICKS).parquet(args.input)
    res = run_clickstream_job(spark, clicks, args.out, sample_fraction=args.sample,
                              salt=args.salt, strict=args.strict)
    print(f"valid clicks: {res.clicks}")
    for r in res.report.orderBy(F.col("direction").desc(), "rank").collect():
        print(r["line"])


def click_csv(spark: SparkSession, args) -> None:
    from .plans.click_export import run_click_csv_files_job
    counts = run_click_csv_files_job(spark, args.input, args.out)
    counts.write.mode("overwrite").parquet(f"{args.out}/counts")


def click_report(spark: SparkSession, args) -> None:
    from .plans.click_export import run_export_report
    from .sources.text_lines import numbered_lines
    lines = numbered_lines(spark, args.input, f"{args.out}/input")
    res = run_export_report(spark, lines, args.out, args.archive, args.sample)
    res.preview.show(20, truncate=False)
    print(f"valid clicks: {res.clicks}")
    for r in res.report.orderBy(F.col("direction").desc(), "rank").collect():
        print(r["line"])


def archive_upkeep(spark: SparkSession, args) -> None:
    from .sources.archive import compact_archive
    compact_archive(spark, args.archive, args.journal).agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")).show()


def _spend_lines(spark: SparkSession, args):
    if args.text:
        from .sources.text_lines import numbered_lines
        return numbered_lines(spark, args.input, args.out).select(
            F.xxhash64("file_name", "line_no").alias("line_id"), "line")
    return spark.read.schema(SPEND_LINES).parquet(args.input)


def regression(spark: SparkSession, args) -> None:
    from .plans.spend import run_regression_job
    run_regression_job(spark, _spend_lines(spark, args), args.out, strict=args.strict)


def tune_regression(spark: SparkSession, args) -> None:
    from .plans.spend import run_tuning_job
    run_tuning_job(spark, _spend_lines(spark, args), args.out, args.reg_params, args.elastic_nets).orderBy("rmse").show()
    spark.read.parquet(f"{args.out}/errors").show()


def publish_suggestions(spark: SparkSession, args) -> None:
    from .operators.suggestions import publish, suggestions
    publish(suggestions(spark.read.schema(SEARCH_LOG).parquet(args.input)), args.out)


def _trigger(args) -> dict:
    return {"availableNow": True} if args.available_now else {"processingTime": "1 second"}


def click_through(spark: SparkSession, args) -> None:
    from .streaming.click_through import start_click_through
    from .streaming.replay import read_feed
    start_click_through(read_feed(spark, args.source, SEARCH_LOG), args.out, args.checkpoint, _trigger(args)).awaitTermination()


def label_posts(spark: SparkSession, args) -> None:
    lexicon = spark.read.parquet(args.lexicon)
    if args.live:
        from .operators.sentiment import Lexicon
        from .streaming.posts import start_labelling
        from .streaming.replay import read_feed
        start_labelling(read_feed(spark, args.input, SOCIAL_POSTS), Lexicon(lexicon), f"{args.out}/labels",
                        f"{args.out}/quarantine", args.checkpoint or f"{args.out}/checkpoint", _trigger(args)).awaitTermination()
    else:
        from .plans.posts import run_post_sentiment_job
        run_post_sentiment_job(spark, spark.read.schema(SOCIAL_POSTS).parquet(args.input), lexicon, args.out)


def trends(spark: SparkSession, args) -> None:
    from .streaming import trends as TR
    from .streaming.replay import read_feed
    stream = read_feed(spark, args.source, SOCIAL_POSTS, files_per_batch=args.files_per_batch)
    trigger = _trigger(args)
    if args.moods:
        from .operators.sentiment import Lexicon
        from .streaming.posts import start_mood_board
        q = start_mood_board(stream, Lexicon(spark.read.parquet(args.moods)), args.sink, args.checkpoint, args.k, trigger)
    elif args.event_time:
        q = TR.start_writing_time_board(stream, f"{args.sink}/board", f"{args.sink}/late", args.checkpoint,
                                        TR.ranked(args.k), args.delay or TR.WATERMARK_SECONDS, trigger)
    else:
        q = TR.start_arrival_board(stream, args.sink, args.checkpoint, TR.ranked(args.k), args.topic, args.delay, trigger)
    q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="searchtrends")
    sub = p.add_subparsers(dest="cmd", required=True)
    c = sub.add_parser("clickstream", help="validate, count, rank and archive clicks")
    c.add_argument("--input", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--sample", type=float, default=None)
    c.add_argument("--salt", default="sample")
    c.add_argument("--strict", action="store_true")
    x = sub.add_parser("click-csv", help="parse the ';' export, quarantine, archive, count")
    x.add_argument("--input", required=True)
    x.add_argument("--out", required=True)
    e = sub.add_parser("click-report", help="rank, report and archive the clicks of ';' export files")
    e.add_argument("--input", required=True)
    e.add_argument("--out", required=True)
    e.add_argument("--archive", help="day-partitioned archive to append to (default: below --out)")
    e.add_argument("--sample", type=float, default=None, help="share of clicks to draw, with replacement")
    u = sub.add_parser("compact-archive", help="remove repeated clicks and merge small files")
    u.add_argument("--archive", required=True)
    u.add_argument("--journal", required=True, help="folder for the rows of a run that may break off")
    r = sub.add_parser("regression", help="parse, split, fit and predict spend lines")
    r.add_argument("--input", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--text", action="store_true", help="input is plain text files")
    r.add_argument("--strict", action="store_true")
    n = sub.add_parser("tune-regression", help="choose the spend model's regularisation by cross-validation")
    n.add_argument("--input", required=True)
    n.add_argument("--out", required=True)
    n.add_argument("--text", action="store_true", help="input is plain text files")
    n.add_argument("--reg-params", type=float, nargs="+", default=REG_PARAMS)
    n.add_argument("--elastic-nets", type=float, nargs="+", default=ELASTIC_NETS)
    g = sub.add_parser("suggestions", help="publish the search box's suggestions for every prefix")
    g.add_argument("--input", required=True)
    g.add_argument("--out", required=True)
    k = sub.add_parser("click-through", help="live click-through rate of every query and day")
    k.add_argument("--source", required=True)
    k.add_argument("--out", required=True)
    k.add_argument("--checkpoint", required=True)
    k.add_argument("--available-now", action="store_true")
    b = sub.add_parser("label-posts", help="label posts by the sentiment of their main sentence")
    b.add_argument("--input", required=True)
    b.add_argument("--lexicon", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--live", action="store_true", help="input is a feed folder that posts keep arriving in")
    b.add_argument("--checkpoint", help="with --live (default: below --out)")
    b.add_argument("--available-now", action="store_true")
    t = sub.add_parser("trends", help="live top-k hashtags per sliding arrival window")
    t.add_argument("--source", required=True)
    t.add_argument("--sink", required=True)
    t.add_argument("--checkpoint", required=True)
    t.add_argument("--topic", action="store_true")
    t.add_argument("--event-time", action="store_true",
                   help="windows over writing time with a watermark (default: arrival time)")
    t.add_argument("--moods", help="Parquet table of sentiment terms: also label the posts and count their moods")
    t.add_argument("--k", type=int, default=10)
    t.add_argument("--delay", type=int, default=0)
    t.add_argument("--files-per-batch", type=int, default=100)
    t.add_argument("--available-now", action="store_true")
    args = p.parse_args(argv)
    spark = _session()
    {"clickstream": clickstream, "click-csv": click_csv, "click-report": click_report,
     "compact-archive": archive_upkeep, "regression": regression, "tune-regression": tune_regression,
     "suggestions": publish_suggestions, "click-through": click_through, "label-posts": label_posts,
     "trends": trends}[args.cmd](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
