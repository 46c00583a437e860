"""Post-level operators: deduplication, words, hashtags and text validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_hashtag, is_topic_hashtag, text_reject_reason, words


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id.  Re-deliveries carry the same content, so any copy will do."""
    return posts.dropDuplicates(["post_id"])


def first_arrivals(posts: DataFrame) -> DataFrame:
    """One row per post_id at its earliest received_at (copies share all content)."""
    others = [c for c in posts.columns if c not in ("post_id", "received_at")]
    return (posts.groupBy("post_id")
            .agg(F.min("received_at").alias("received_at"),
                 *[F.any_value(c).alias(c) for c in others])
            .select(*posts.columns))


def word_rows(posts: DataFrame, keep=("post_id",)) -> DataFrame:
    """(keep..., pos, word): lower-cased space-separated words, 0-based positions."""
    return posts.select(*keep, F.posexplode(words(F.col("text"))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def hashtag_rows(posts: DataFrame, keep=("post_id",)) -> DataFrame:
    """(keep..., pos, hashtag) for every hashtag occurrence; pos counts all words."""
    return (word_rows(posts, keep).where(is_hashtag(F.col("word")))
            .withColumnRenamed("word", "hashtag"))


def topic_rows(posts: DataFrame, keep=("post_id",)) -> DataFrame:
    """Hashtag occurrences that mention btc or bitcoin."""
    return (word_rows(posts, keep).where(is_topic_hashtag(F.col("word")))
            .withColumnRenamed("word", "hashtag"))


def hashtag_events(posts: DataFrame, time_col: str, topic_only: bool = False) -> DataFrame:
    """(ts, hashtag) per occurrence, without positions: the input of trend counts."""
    tags = F.filter(words(F.col("text")),
                    (lambda w: is_topic_hashtag(w)) if topic_only else is_hashtag)
    return posts.select(F.col(time_col).alias("ts"), F.explode(tags).alias("hashtag"))


def text_validation(posts: DataFrame) -> DataFrame:
    """(post_id, valid, reason) with reason 'null', 'empty', 'blank' or null."""
    return (posts.select("post_id", text_reject_reason(F.col("text")).alias("reason"))
            .select("post_id", F.col("reason").isNull().alias("valid"), "reason"))
