"""Post queries: words and hashtags, sentences and sentiment, terms, trend windows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from ..functions.text import hashtags, is_topic_hashtag, words
from ..operators import posts as P
from ..operators import sentiment as S
from ..operators import terms as T
from ..operators import windows as W
from ..operators.prefix import prior_max
from ..operators.rankings import top_k_per_group
from ..session import job_dir
from ..sources.tables import read_table
from .clicks import heavy_hitters

TOP_K = 10
WINDOW_SECONDS, SLIDE_SECONDS = 180, 1
WATERMARK_SECONDS = 10


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "social_posts")


def _distinct(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    df = _posts(spark, base_dir)
    if cols:
        df = df.select("post_id", *cols)
    return P.distinct_posts(df)


def _lexicon(spark: SparkSession, base_dir: str) -> S.Lexicon:
    return S.Lexicon(read_table(spark, base_dir, "sentiment_lexicon"))


# --- words and hashtags ----------------------------------------------------------------

def post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """(post_id, received_at, text) of every arriving row."""
    return _posts(spark, base_dir).select("post_id", "received_at", "text")


def word_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per lower-cased, space-separated word of every post, with its position."""
    return P.word_rows(_distinct(spark, base_dir, "text"))


def hashtag_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words of every post that start with '#', with their word positions."""
    return P.hashtag_rows(_distinct(spark, base_dir, "text"))


def topic_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hashtags of every post that mention btc or bitcoin."""
    return P.topic_rows(_distinct(spark, base_dir, "text"))


def text_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each post's text can be scored, and why not ('null', 'empty', 'blank')."""
    return P.text_validation(_distinct(spark, base_dir, "text"))


# --- sentences and sentiment -----------------------------------------------------------

def _usable(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return S.valid_texts(_distinct(spark, base_dir, "text", *cols))


def sentence_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sentence of every usable post, in order."""
    return S.sentence_rows(_usable(spark, base_dir))


def longest_sentence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable post's longest sentence (code points), the first on a tie."""
    return S.longest_sentences(_usable(spark, base_dir))


def sentence_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sentence of every usable post with its 0-4 lexicon score and label."""
    rows = S.sentence_rows(_usable(spark, base_dir))
    return S.scored(rows, _lexicon(spark, base_dir), "sentence", ["post_id", "pos"]) \
        .select("post_id", "pos", "sentence", "score", "label")


def sentiment_label_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unclamped whole-text score per post and its label (null off the 0-4 scale)."""
    posts = _usable(spark, base_dir).select("post_id", "text")
    s = S.scored(posts, _lexicon(spark, base_dir), "text", ["post_id"], clamp=False)
    return s.select("post_id", F.col("score").alias("raw_score"), "label")


def main_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable post labelled by the lexicon score of its longest sentence."""
    return S.main_sentiment(_distinct(spark, base_dir, "text"), _lexicon(spark, base_dir)) \
        .select("post_id", "score", "label")


def sentiment_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many posts carry each main-sentence label."""
    labelled = S.main_sentiment(_distinct(spark, base_dir, "text"), _lexicon(spark, base_dir))
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("posts"))


def human_labels(labels: DataFrame) -> DataFrame:
    """(post_id, label): the label that most annotators gave a post; posts with a tie are left out."""
    votes = (labels.select("post_id", "label", "annotator").distinct()
             .groupBy("post_id", "label").agg(F.count("*").alias("n")))
    best = votes.groupBy("post_id").agg(F.max("n").alias("n"))
    return (votes.join(best, ["post_id", "n"]).groupBy("post_id")
            .agg(F.min("label").alias("label"), F.max("label").alias("_other"))
            .where(F.col("label") == F.col("_other")).select("post_id", "label"))


def main_sentiment_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the computed labels of posts agree with people's: posts for each pair of labels.

    ``share`` is the part of the posts with that human label.  Only labelled
    posts are scored.
    """
    human = human_labels(read_table(spark, base_dir, "sentiment_labels"))
    posts = _distinct(spark, base_dir, "text").join(human.withColumnRenamed("label", "human"), "post_id")
    both = S.main_sentiment(posts, _lexicon(spark, base_dir), keep=("post_id", "human"))
    cells = both.groupBy(F.col("human").alias("label"), F.col("label").alias("predicted")).agg(
        F.count("*").alias("posts"))
    return cells.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("label")))


def hashtag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per (hashtag, label); a hashtag counts once per post."""
    posts = _distinct(spark, base_dir, "text").withColumn(
        "tags", F.array_distinct(hashtags(F.col("text"))))
    labelled = S.main_sentiment(posts, _lexicon(spark, base_dir), keep=("post_id", "tags"))
    tags = labelled.select(F.explode("tags").alias("hashtag"), "label")
    return tags.groupBy("hashtag", "label").agg(F.count(F.lit(1)).alias("posts"))


def label_counts_columns(label_col: str = "label"):
    return [F.count_if(F.col(label_col) == F.lit(v)).alias(v.lower())
            for v in (POSITIVE, NEUTRAL, NEGATIVE)]


def topic_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of writing time: positive, neutral and negative bitcoin posts."""
    posts = _distinct(spark, base_dir, "text", "created_at")
    on_topic = posts.where(F.exists(words(F.col("text")), lambda w: is_topic_hashtag(w)))
    labelled = S.main_sentiment(on_topic, _lexicon(spark, base_dir), keep=("post_id", "created_at"))
    return (labelled.groupBy(W.truncate_ts(F.col("created_at"), 60).alias("minute"))
            .agg(*label_counts_columns()))


def run_post_sentiment_job(spark: SparkSession, posts: DataFrame, lexicon: DataFrame,
                           out_dir: str, strict: bool = False) -> DataFrame:
    """Labels every distinct post by its main sentence.

    Writes ``labels`` (post_id, sentence, score, label) and ``quarantine``
    (unusable texts with a reason) under ``out_dir``; strict mode fails on the
    first unusable text instead.  Returns the labels read back.
    """
    distinct = P.distinct_posts(posts.select("post_id", "text"))
    if not strict:
        S.rejected_texts(distinct).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    usable = S.valid_texts(distinct, strict=strict)
    main = S.longest_sentences(usable)
    labelled = S.scored(main, S.Lexicon(lexicon), "sentence", ["post_id"])
    labelled.select("post_id", "sentence", "score", "label").write.mode("overwrite") \
        .parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")


def post_sentiment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch sentiment job over the post table; returns the labels it wrote."""
    return run_post_sentiment_job(spark, _posts(spark, base_dir),
                                  read_table(spark, base_dir, "sentiment_lexicon"),
                                  job_dir(spark, "post-sentiment"))


# --- terms -----------------------------------------------------------------------------

def term_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """English index terms of every usable post, in text order."""
    return T.post_terms(_distinct(spark, base_dir, "text"), "extract")


def term_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index terms without the ones holding an ASCII digit or a dot."""
    return T.post_terms(_distinct(spark, base_dir, "text"), "filter")


def _filtered_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filtered terms of every usable post, stored because the dictionary and the posts both need them."""
    path = f"{job_dir(spark, 'terms')}/terms"
    term_filter(spark, base_dir).write.parquet(path)
    return spark.read.schema("post_id long, terms array<string>").parquet(path)


def term_stems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Porter stems of the filtered index terms of every usable post."""
    terms = _filtered_terms(spark, base_dir)
    return T.stemmed(terms, T.stem_dictionary(terms))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus vocabulary: occurrences of each stem and the number of posts holding it."""
    terms = _filtered_terms(spark, base_dir)
    return T.term_counts(terms, T.stem_dictionary(terms))


# --- trend windows over writing time ---------------------------------------------------

def _written_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.hashtag_events(_distinct(spark, base_dir, "text", "created_at"), "created_at")


def sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts per 180 s window sliding by 1 s over writing time, each post once."""
    return W.sliding_counts(_written_tags(spark, base_dir), "hashtag", "ts",
                            WINDOW_SECONDS, SLIDE_SECONDS)


def window_top_k(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The k leading hashtags of every writing-time window (180 s, sliding 1 s)."""
    return W.window_top_k(sliding_counts(spark, base_dir), k)


def hashtag_trend_lifetime(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """How long each hashtag trends: the first and last window end (writing time, 180 s
    sliding 1 s) at which it ranks in the top k, how many windows it ranks in, and its
    peak count there."""
    board = W.window_top_k(sliding_counts(spark, base_dir), k)
    return board.groupBy("hashtag").agg(
        F.min("window_end").alias("first_window_end"), F.max("window_end").alias("last_window_end"),
        F.count(F.lit(1)).alias("windows"), F.max("n").alias("peak_n"))


def hashtag_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag occurrences per calendar minute of writing time."""
    return W.tumbling_counts(_written_tags(spark, base_dir), 60, out="minute")


def rising_hashtags(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Per minute of writing time, the hashtags whose count grew most over the minute before.

    n_prev is the hashtag's count in the previous calendar minute (0 if none);
    the previous minute comes from ``lag`` over each hashtag's minutes, one
    shuffle on hashtag of already aggregated rows.
    """
    counts = W.tumbling_counts(_written_tags(spark, base_dir), 60, out="minute")
    w = Window.partitionBy("hashtag").orderBy("minute")
    prev = (counts.withColumn("_pm", F.lag("minute").over(w))
            .withColumn("_pn", F.lag("n").over(w)))
    step = F.unix_micros("minute") - F.unix_micros("_pm")
    grown = prev.select("minute", "hashtag", "n",
                        F.when(step == F.lit(60 * W.MICROS), F.col("_pn")).otherwise(F.lit(0))
                        .cast("long").alias("n_prev"))
    grown = grown.withColumn("growth", F.col("n") - F.col("n_prev"))
    return top_k_per_group(grown, ["minute"], [F.col("growth").desc(), F.col("hashtag").asc()], k) \
        .select("minute", "rank", "hashtag", "n", "n_prev", "growth")


def top_authors_hourly(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per hour of writing time, the k accounts with the most posts and their share.

    A single account flooding the feed distorts every trend board; this is the
    check for it.  Posts count once per post_id.
    """
    posts = _distinct(spark, base_dir, "author_id", "created_at") \
        .withColumn("hour", W.truncate_ts(F.col("created_at"), 3600))
    per_author = posts.groupBy("hour", "author_id").agg(F.count(F.lit(1)).alias("posts"))
    totals = per_author.groupBy("hour").agg(F.sum("posts").alias("_total"))
    ranked = top_k_per_group(per_author, ["hour"], [F.col("posts").desc(), F.col("author_id").asc()], k)
    return ranked.join(totals, "hour").select("hour", "rank", "author_id", "posts",
                         (F.col("posts") / F.col("_total")).alias("share"))


def distinct_hashtags_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hashtags per hour of writing time."""
    tags = _written_tags(spark, base_dir)
    return (tags.groupBy(W.truncate_ts(F.col("ts"), 3600).alias("hour"))
            .agg(F.approx_count_distinct("hashtag", rsd).cast("double").alias("distinct_hashtags")))


def hashtag_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten hashtags of all arriving rows from a bounded frequent-items sketch."""
    tags = P.hashtag_events(_posts(spark, base_dir).select("received_at", "text"), "received_at")
    return heavy_hitters(tags, "hashtag")


def preview_per_second(posts: DataFrame, rows: int = 10) -> DataFrame:
    """(batch_second, rank, post_id, text): the first rows of each arrival second,
    by post_id (copies by received_at), as a one-second micro-batch shows them."""
    stamped = posts.select("post_id", "received_at", "text",
                           W.truncate_ts(F.col("received_at"), 1).alias("batch_second"))
    ranked = top_k_per_group(stamped, ["batch_second"],
                             [F.col("post_id").asc(), F.col("received_at").asc()], rows)
    return ranked.select("batch_second", "rank", "post_id", "text")


def stream_preview(spark: SparkSession, base_dir: str, rows: int = 10) -> DataFrame:
    """Per one-second micro-batch of arrivals: its ten smallest post_ids with texts."""
    return preview_per_second(_posts(spark, base_dir), rows)


# --- event-time trend board, exact replay ----------------------------------------------

def with_arrival_watermark(first: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """Adds ``seen_max``: the greatest created_at among rows received strictly earlier.

    ``arrivals`` - the raw rows, re-deliveries included - gives the per-range
    maxima without recomputing ``first`` (a re-delivery repeats the created_at
    of an earlier arrival, so it changes no maximum).
    """
    return prior_max(first, "received_at", "created_at", "seen_max", source=arrivals)


def _cutoff_second(seen_max, delay: int):
    """Windows ending at or before seen_max - delay are closed for a row."""
    closed = F.unix_micros(seen_max) - F.lit(delay * W.MICROS)
    return F.floor(closed / F.lit(W.MICROS)).cast("long")


def event_time_counts(first: DataFrame, length: int = WINDOW_SECONDS,
                      delay: int = WATERMARK_SECONDS, arrivals: DataFrame | None = None) -> DataFrame:
    """Window counts by writing time, dropping each row's contributions to windows
    already closed by the watermark it met on arrival (slide of one second).

    Rows are pre-aggregated per (second, first open window end, hashtag), so the
    expansion into windows works on pane counts, not on single posts.
    """
    return event_time_counts_marked(with_arrival_watermark(first, arrivals), length, delay)


def event_time_counts_marked(marked: DataFrame, length: int = WINDOW_SECONDS,
                             delay: int = WATERMARK_SECONDS) -> DataFrame:
    """``event_time_counts`` of first arrivals already marked with ``seen_max``."""
    sec = W.epoch_second(F.col("created_at"))
    first_end = F.greatest(sec + F.lit(1),
                           F.coalesce(_cutoff_second(F.col("seen_max"), delay) + F.lit(1), F.lit(0)))
    tags = marked.select(sec.alias("_s"), first_end.alias("_e0"),
                         F.explode(hashtags(F.col("text"))).alias("hashtag"))
    panes = (tags.where(F.col("_e0") <= F.col("_s") + F.lit(length))
             .groupBy("_s", "_e0", "hashtag").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_last", F.col("_s") + F.lit(length)))
    ends = W.expand_by_end_bucket(panes, "hashtag", "_e0", "_last", 1,
                                  max(W.END_BUCKET_SECONDS, length))
    return (ends.groupBy("_bucket", "_end", "hashtag").agg(F.sum("_n").cast("long").alias("n"))
            .select(W.second_to_ts(F.col("_end")).alias("window_end"), "hashtag", "n"))


def trending_hashtags_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten hashtags per writing-time window with a 10 s watermark, as replayed
    arrival by arrival (each post_id at its first arrival)."""
    raw = _posts(spark, base_dir)
    first = P.first_arrivals(raw.select("post_id", "created_at", "received_at", "text"))
    return W.window_top_k(event_time_counts(first, arrivals=raw), TOP_K)


def late_posts(marked: DataFrame, length: int = WINDOW_SECONDS,
               delay: int = WATERMARK_SECONDS) -> DataFrame:
    """Posts (with ``seen_max``) whose every window had closed before they arrived."""
    sec = W.epoch_second(F.col("created_at"))
    last_end_micros = (sec + F.lit(length)) * F.lit(W.MICROS)
    closed_micros = F.unix_micros("seen_max") - F.lit(delay * W.MICROS)
    late = marked.where(F.col("seen_max").isNotNull() & (last_end_micros <= closed_micros))
    return late.select("post_id", "created_at", "received_at",
                       ((F.unix_micros("seen_max") - F.unix_micros("created_at")) / F.lit(1e6))
                       .alias("lateness_seconds"))


def late_post_audit(spark: SparkSession, base_dir: str, length: int = WINDOW_SECONDS,
                    delay: int = WATERMARK_SECONDS) -> DataFrame:
    """Posts whose every window had closed before they arrived, with their lateness."""
    raw = _posts(spark, base_dir)
    first = P.first_arrivals(raw.select("post_id", "created_at", "received_at"))
    return late_posts(with_arrival_watermark(first, raw), length, delay)


def run_event_time_board(spark: SparkSession, posts: DataFrame, out_dir: str,
                         k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """The writing-time trend board with its side output of posts that came too late.

    Marks every first arrival with the watermark it met once (kept for both
    outputs), writes ``board`` (top k per window) and ``late_posts`` under
    ``out_dir`` and returns both read back.
    """
    first = P.first_arrivals(posts.select("post_id", "created_at", "received_at", "text"))
    marked = with_arrival_watermark(first, posts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        W.window_top_k(event_time_counts_marked(marked), k).write.mode("overwrite") \
            .parquet(f"{out_dir}/board")
        late_posts(marked).write.mode("overwrite").parquet(f"{out_dir}/late_posts")
    finally:
        marked.unpersist()
    return spark.read.parquet(f"{out_dir}/board"), spark.read.parquet(f"{out_dir}/late_posts")



# --- the same results as DuckDB statements ---------------------------------------------
# RE2 has no look-ahead and its \s lacks vertical tab, so white space is spelled
# out and the sentence pattern consumes the white space after the end mark.
# Lower-casing adds Unicode's dotted capital I and final sigma to DuckDB's.

WS_CLASS = r"[ \t\n\x0B\f\r]"
NON_WS_CLASS = r"[^ \t\n\x0B\f\r]"
WS_CHARS = "(chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
SENTENCE_RE2 = (rf"(?s)(?:[.!?]+(?:{WS_CLASS}|$)"
                rf"|{NON_WS_CLASS}.*?(?:[.!?]+(?:{WS_CLASS}|$)|$))")
LOWER_TEXT = r"regexp_replace(lower(replace(text, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g')"
LOWER_TOKEN = r"regexp_replace(lower(replace(t, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g')"

DISTINCT_POSTS_SQL = "dp AS (SELECT DISTINCT ON (post_id) * FROM social_posts)"
USABLE_POSTS_SQL = f"""{DISTINCT_POSTS_SQL},
up AS (SELECT * FROM dp WHERE text IS NOT NULL AND regexp_matches(text, '{NON_WS_CLASS}'))"""
WORDS_SQL = f"""{DISTINCT_POSTS_SQL},
wl AS (SELECT post_id, created_at, list_filter(string_split({LOWER_TEXT}, ' '), lambda x: x <> '') AS w
       FROM dp WHERE text IS NOT NULL),
words AS (SELECT post_id, created_at, unnest(w) AS word,
                 CAST(generate_subscripts(w, 1) - 1 AS INT) AS pos FROM wl)"""
SENTENCES_SQL = f"""{USABLE_POSTS_SQL},
sl AS (SELECT post_id, regexp_extract_all(text, '{SENTENCE_RE2}') AS s FROM up),
sentences AS (SELECT post_id, CAST(generate_subscripts(s, 1) - 1 AS INT) AS pos,
                     rtrim(unnest(s), {WS_CHARS}) AS sentence FROM sl)"""
MAIN_SENTENCES_SQL = f"""{SENTENCES_SQL},
main AS (SELECT post_id, pos, sentence, CAST(length(sentence) AS INT) AS length FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY length(sentence) DESC, pos) AS r
  FROM sentences) WHERE r = 1)"""
SCORE_SQL = f"""
scored AS (SELECT x.post_id, x.pos, x.sentence,
  CAST(greatest(0, least(4, 2 + coalesce((
    SELECT sum(l.weight) FROM (SELECT unnest(regexp_extract_all(x.sentence, '\\p{{L}}+')) AS t) tk
    JOIN sentiment_lexicon l ON l.term = {LOWER_TOKEN}), 0))) AS INT) AS score
  FROM src x),
labelled AS (SELECT *, CASE WHEN score <= 1 THEN 'NEGATIVE' WHEN score = 2 THEN 'NEUTRAL'
                            ELSE 'POSITIVE' END AS label FROM scored)"""

WORD_EXPLODE_SQL = f"WITH {WORDS_SQL} SELECT post_id, pos, word FROM words"
HASHTAG_FILTER_SQL = (f"WITH {WORDS_SQL} SELECT post_id, pos, word AS hashtag FROM words "
                      "WHERE starts_with(word, '#')")
TOPIC_FILTER_SQL = (f"WITH {WORDS_SQL} SELECT post_id, pos, word AS hashtag FROM words "
                    "WHERE starts_with(word, '#') AND (contains(word, 'btc') OR contains(word, 'bitcoin'))")
TEXT_VALIDATE_SQL = f"""WITH {DISTINCT_POSTS_SQL}
SELECT post_id, reason IS NULL AS valid, reason FROM (SELECT post_id, CASE
  WHEN text IS NULL THEN 'null' WHEN length(text) = 0 THEN 'empty'
  WHEN NOT regexp_matches(text, '{NON_WS_CLASS}') THEN 'blank' END AS reason FROM dp)"""
SENTENCE_SPLIT_SQL = f"WITH {SENTENCES_SQL} SELECT post_id, pos, sentence FROM sentences"
LONGEST_SENTENCE_SQL = f"WITH {MAIN_SENTENCES_SQL} SELECT post_id, pos, sentence, length FROM main"
SENTENCE_SENTIMENT_SQL = (f"WITH {SENTENCES_SQL}, src AS (SELECT * FROM sentences), {SCORE_SQL} "
                          "SELECT post_id, pos, sentence, score, label FROM labelled")
MAIN_SENTIMENT_SQL = (f"WITH {MAIN_SENTENCES_SQL}, src AS (SELECT * FROM main), {SCORE_SQL} "
                      "SELECT post_id, score, label FROM labelled")
MAIN_SENTIMENT_EVAL_SQL = f"""WITH {MAIN_SENTENCES_SQL}, src AS (SELECT * FROM main), {SCORE_SQL},
votes AS (SELECT post_id, label, count(DISTINCT annotator) AS n FROM sentiment_labels GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY post_id ORDER BY n DESC) AS r FROM votes),
human AS (SELECT post_id, min(label) AS label FROM ranked WHERE r = 1 GROUP BY post_id HAVING count(*) = 1),
cells AS (SELECT h.label, l.label AS predicted, count(*) AS posts
          FROM human h JOIN labelled l USING (post_id) GROUP BY ALL)
SELECT *, posts / sum(posts) OVER (PARTITION BY label) AS share FROM cells"""
SENTIMENT_LABEL_COUNTS_SQL = (f"WITH {MAIN_SENTENCES_SQL}, src AS (SELECT * FROM main), {SCORE_SQL} "
                              "SELECT label, count(*) AS posts FROM labelled GROUP BY label")

HASHTAG_MINUTE_COUNTS_SQL = f"""WITH {WORDS_SQL}
SELECT to_timestamp(floor(epoch(created_at) / 60) * 60) AS minute, word AS hashtag, count(*) AS n
FROM words WHERE starts_with(word, '#') GROUP BY ALL"""

SLIDING_COUNTS_SQL = f"""WITH {WORDS_SQL},
t AS (SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s, word AS hashtag FROM words
      WHERE starts_with(word, '#'))
SELECT to_timestamp(e) AS window_end, hashtag, count(*) AS n
FROM (SELECT unnest(range(s + 1, s + 181)) AS e, hashtag FROM t) GROUP BY ALL"""

WINDOW_TOP_K_SQL = f"""SELECT window_end, rank, hashtag, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, hashtag) AS INT) AS rank
  FROM ({SLIDING_COUNTS_SQL})) WHERE rank <= 10"""

FIRST_ARRIVALS_SQL = """
fa AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS r
                      FROM social_posts) WHERE r = 1),
marked AS (SELECT *, max(epoch_us(created_at)) OVER (ORDER BY epoch_us(received_at)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM fa)"""

TRENDING_HASHTAGS_EVENT_TIME_SQL = f"""WITH {FIRST_ARRIVALS_SQL},
w AS (SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s, m,
             list_filter(string_split({LOWER_TEXT}, ' '), lambda x: starts_with(x, '#')) AS tags
      FROM marked WHERE text IS NOT NULL),
t AS (SELECT s, m, unnest(tags) AS hashtag FROM w),
e AS (SELECT unnest(range(s + 1, s + 181)) AS e, m, hashtag FROM t),
c AS (SELECT to_timestamp(e) AS window_end, hashtag, count(*) AS n FROM e
      WHERE m IS NULL OR e * 1000000 > m - 10000000 GROUP BY ALL)
SELECT window_end, rank, hashtag, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, hashtag) AS INT) AS rank
  FROM c) WHERE rank <= 10"""

LATE_POST_AUDIT_SQL = f"""WITH {FIRST_ARRIVALS_SQL}
SELECT post_id, created_at, received_at, (m - epoch_us(created_at)) / 1e6 AS lateness_seconds
FROM marked
WHERE m IS NOT NULL AND (CAST(floor(epoch(created_at)) AS BIGINT) + 180) * 1000000 <= m - 10000000"""

STREAM_PREVIEW_SQL = """SELECT batch_second, rank, post_id, text FROM (
  SELECT to_timestamp(floor(epoch(received_at))) AS batch_second, post_id, text,
         CAST(row_number() OVER (PARTITION BY floor(epoch(received_at))
                                 ORDER BY post_id, received_at) AS INT) AS rank
  FROM social_posts) WHERE rank <= 10"""

POST_TEXT_SQL = "SELECT post_id, received_at, text FROM social_posts"

ARRIVAL_SLIDING_COUNTS_SQL = f"""WITH
wl AS (SELECT CAST(floor(epoch(received_at)) AS BIGINT) AS s,
              list_filter(string_split({LOWER_TEXT}, ' '), lambda x: starts_with(x, '#')) AS tags
       FROM social_posts WHERE text IS NOT NULL),
t AS (SELECT s, unnest(tags) AS hashtag FROM wl)
SELECT to_timestamp(e) AS window_end, hashtag, count(*) AS n
FROM (SELECT unnest(range(s + 1, s + 181)) AS e, hashtag FROM t) GROUP BY ALL"""

POST_SENTIMENT_JOB_SQL = (f"WITH {MAIN_SENTENCES_SQL}, src AS (SELECT * FROM main), {SCORE_SQL} "
                          "SELECT post_id, sentence, score, label FROM labelled")

SENTIMENT_LABEL_SQL = rf"""WITH {USABLE_POSTS_SQL},
raw AS (SELECT x.post_id, CAST(2 + coalesce((
    SELECT sum(l.weight) FROM (SELECT unnest(regexp_extract_all(x.text, '\p{{L}}+')) AS t) tk
    JOIN sentiment_lexicon l ON l.term = {LOWER_TOKEN}), 0) AS INT) AS raw_score FROM up x)
SELECT post_id, raw_score, CASE WHEN raw_score IN (0, 1) THEN 'NEGATIVE' WHEN raw_score = 2
  THEN 'NEUTRAL' WHEN raw_score IN (3, 4) THEN 'POSITIVE' END AS label FROM raw"""

HASHTAG_SENTIMENT_SQL = f"""WITH {MAIN_SENTENCES_SQL}, src AS (SELECT * FROM main), {SCORE_SQL},
tags AS (SELECT post_id, unnest(list_distinct(list_filter(string_split({LOWER_TEXT}, ' '),
                                                          lambda x: starts_with(x, '#')))) AS hashtag
         FROM up)
SELECT t.hashtag, l.label, count(*) AS posts FROM tags t JOIN labelled l USING (post_id)
GROUP BY t.hashtag, l.label"""

TOPIC_SENTIMENT_TREND_SQL = f"""WITH {MAIN_SENTENCES_SQL}, src AS (SELECT * FROM main), {SCORE_SQL},
topic AS (SELECT post_id, to_timestamp(floor(epoch(created_at) / 60) * 60) AS minute FROM up
          WHERE len(list_filter(string_split({LOWER_TEXT}, ' '), lambda x: starts_with(x, '#')
                AND (contains(x, 'btc') OR contains(x, 'bitcoin')))) > 0)
SELECT minute, count(*) FILTER (WHERE label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE label = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE label = 'NEGATIVE') AS negative
FROM topic JOIN labelled USING (post_id) GROUP BY minute"""

RISING_HASHTAGS_SQL = f"""WITH {WORDS_SQL},
c AS (SELECT CAST(floor(epoch(created_at) / 60) * 60 AS BIGINT) AS m, word AS hashtag, count(*) AS n
      FROM words WHERE starts_with(word, '#') GROUP BY ALL),
g AS (SELECT c.m, c.hashtag, c.n, coalesce(p.n, 0) AS n_prev, c.n - coalesce(p.n, 0) AS growth
      FROM c LEFT JOIN c p ON p.hashtag = c.hashtag AND p.m = c.m - 60)
SELECT to_timestamp(m) AS minute, rank, hashtag, n, n_prev, growth FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY m ORDER BY growth DESC, hashtag) AS INT) AS rank
  FROM g) WHERE rank <= 10"""

TOP_AUTHORS_HOURLY_SQL = """WITH dp AS (SELECT DISTINCT ON (post_id) * FROM social_posts),
a AS (SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour, author_id, count(*) AS posts
      FROM dp GROUP BY ALL),
t AS (SELECT *, sum(posts) OVER (PARTITION BY hour) AS total,
             CAST(row_number() OVER (PARTITION BY hour ORDER BY posts DESC, author_id) AS INT) AS rank
      FROM a)
SELECT hour, rank, author_id, posts, posts / total AS share FROM t WHERE rank <= 5"""

HASHTAG_TREND_LIFETIME_SQL = f"""SELECT hashtag, min(window_end) AS first_window_end,
       max(window_end) AS last_window_end, count(*) AS windows, max(n) AS peak_n
FROM ({WINDOW_TOP_K_SQL}) GROUP BY hashtag"""
