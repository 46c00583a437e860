"""Turns raw documents into token ids for language-model training.

Each stage takes the documents that the stage before it kept and returns a
table with the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrends.llm import bpe, mixing, near_dedup, quality, toxicity
from searchtrends.llm.queries import SOURCE_WEIGHTS
from searchtrends.llm.stored import stored
from searchtrends.sources.tables import read_table


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apart(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` on ``docs`` with other columns numbered, so that none has a name that the step uses itself."""
    names = {c: c if c in COLUMNS else f"_column_{i}" for i, c in enumerate(docs.columns)}
    return step(docs.toDF(*names.values())).select(*[F.col(n).alias(c) for c, n in names.items()])


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents whose quality scores below 0.3."""
    model = quality.fit_quality(docs, read_table(spark, base, "labels"))
    return apart(docs, lambda d: quality.score_quality(d, model, "_score").where("_score >= 0.3"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, read_table(spark, base, "labels"))
    return apart(docs, lambda d: toxicity.score_toxicity(d, model, "_score").where("_score < 0.5"))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Adds ``_key``, which tells all rows apart: ``doc_id``, or a higher number where that is null or repeated."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id")
    if repeated.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    last = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    marked = docs.join(repeated.where("doc_id IS NOT NULL").withColumn("_again", F.lit(True)), "doc_id", "left")
    own = F.when(F.col("_again").isNull(), F.col("doc_id"))
    # Stored, as generated numbers could differ when the rows are read again.
    return stored(marked.withColumn("_key", F.coalesce(own, F.monotonically_increasing_id() + last + 1))
                  .drop("_again"), "row-keys")


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of every group of near copies: that of least id, if ids are unique."""
    def without_copies(docs: DataFrame) -> DataFrame:
        keyed = with_row_keys(docs)
        gone = near_dedup.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).where("NOT kept")
        return keyed.join(gone.select(F.col("doc_id").alias("_key")), "_key", "left_anti")
    return apart(docs, without_copies)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeats and cuts the sources' documents until the sources stand at their target weights."""
    return apart(docs, lambda d: mixing.mixed_texts(mixing.mix_sources(d, SOURCE_WEIGHTS)))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every text of the mix."""
    return bpe.encode_documents(docs, bpe.rank_file()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near duplicates", drop_copies),
          ("mixing", mix), ("tokens", encode)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables, each stored for the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
