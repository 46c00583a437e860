"""Sentences, lexicon scores and sentiment labels of post texts.

Sentences come from one regular expression per text (``regexp_extract_all``),
and the main sentence is picked inside the row from the array of sentences,
so labelling a post needs no shuffle.  Scores sum the weights of lexicon terms
over the letter tokens of a sentence.  A bounded lexicon is inlined as a map
literal (looked up per token inside the task); a larger one is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import clamp_score, sentiment_label
from ..functions.text import is_blank, letter_tokens, longest_index, sentences, text_reject_reason
from .clicks import fail_on_reject

# Lexicons up to this many terms are broadcast to every task; larger ones are joined
# with a shuffle.  A term and a small weight take well under 100 bytes.
MAX_BROADCAST_TERMS = 2_000_000


class Lexicon:
    """A (term, weight) table prepared for scoring texts.

    Scoring explodes the letter tokens of each row, joins them to the lexicon
    (broadcast when its size allows) and sums the weights back per row key,
    carrying the row's other columns through.  When rows arrive
    hash-partitioned by their first key - distinct posts are, by post_id - the
    re-aggregation reuses that partitioning and adds no shuffle.
    """

    def __init__(self, table: DataFrame, max_broadcast: int = MAX_BROADCAST_TERMS):
        self.table = (table.select(F.lower("term").alias("_term"), F.col("weight").cast("int"))
                      .where(F.col("_term").isNotNull() & F.col("weight").isNotNull()))
        self.broadcast = self.table.count() <= max_broadcast

    def score(self, df: DataFrame, text_col: str, keys: list[str], out: str = "weights") -> DataFrame:
        """Adds ``out`` = sum of lexicon weights over the letter tokens of ``text_col``."""
        carry = [c for c in df.columns if c not in keys]
        lex = F.broadcast(self.table) if self.broadcast else self.table
        toks = df.select("*", F.explode_outer(letter_tokens(F.col(text_col))).alias("_tok"))
        joined = toks.join(lex, toks["_tok"] == lex["_term"], "left")
        # The carried columns depend on the keys, so grouping by them too changes
        # nothing but keeps the aggregate hash-based.
        return (joined.groupBy(*keys, *carry)
                .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("int").alias(out))
                .select(*df.columns, out))


def valid_texts(posts: DataFrame, strict: bool = False) -> DataFrame:
    """Posts whose text is usable: not null, empty or white space only."""
    if strict:
        return fail_on_reject(posts.withColumn("reason", text_reject_reason(F.col("text"))),
                              what="text").drop("reason")
    return posts.where(~is_blank(F.col("text")))


def rejected_texts(posts: DataFrame) -> DataFrame:
    """Quarantine rows: posts with unusable text and the reason."""
    return (posts.withColumn("reason", text_reject_reason(F.col("text")))
            .where(F.col("reason").isNotNull()))


def sentence_rows(posts: DataFrame, keep=("post_id",)) -> DataFrame:
    """(keep..., pos, sentence) for every sentence of every usable text."""
    return (posts.select(*keep, F.posexplode(sentences(F.col("text"))).alias("pos", "sentence"))
            .withColumn("pos", F.col("pos").cast("int")))


def longest_sentences(posts: DataFrame, keep=("post_id",)) -> DataFrame:
    """(keep..., pos, sentence, length): the longest sentence, the first on a tie."""
    s = posts.select(*keep, sentences(F.col("text")).alias("_s"))
    idx = longest_index(F.col("_s"))
    return (s.select(*keep, (idx - 1).alias("pos"), F.element_at("_s", idx).alias("sentence"))
            .withColumn("length", F.length("sentence").cast("int")))


def scored(df: DataFrame, lexicon: Lexicon, text_col: str, keys: list[str],
           clamp: bool = True) -> DataFrame:
    """Adds score = clamp(2 + weights, 0, 4) (or the raw sum) and its label."""
    w = lexicon.score(df, text_col, keys)
    raw = (F.lit(2) + F.col("weights")).cast("int")
    score = clamp_score(raw) if clamp else raw
    return w.withColumn("score", score).withColumn("label", sentiment_label(F.col("score"))) \
        .drop("weights")


def main_sentiment(posts: DataFrame, lexicon: Lexicon, keep=("post_id",)) -> DataFrame:
    """(keep..., pos, sentence, score, label) of each usable post's main sentence."""
    main = longest_sentences(valid_texts(posts), keep)
    return scored(main, lexicon, "sentence", list(keep))
