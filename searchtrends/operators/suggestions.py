"""Search suggestions: the most common searches for whatever has been typed so far."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rankings import top_k_per_group

WHITE_SPACE = " \t\n\x0b\f\r"


def _typed(text):
    return F.btrim(F.lower(text), F.lit(WHITE_SPACE))


def suggestions(log: DataFrame, k: int = 10) -> DataFrame:
    """(prefix, rank, query, users): for every beginning of a search, the ``k`` searches most people make.

    Searches differ neither by case nor by white space around them.  Clicks and
    empty searches don't count.  Users are counted before searches are spread
    over their prefixes, and each task keeps only its best ``k`` of a prefix, so
    one that a large share of all searches begins with is no burden.
    """
    asked = log.where(~F.col("is_click")).select(_typed(F.col("query")).alias("query"), "user_id").where("query <> ''")
    users = asked.distinct().groupBy("query").agg(F.count("user_id").alias("users"))
    ends = F.explode(F.sequence(F.lit(1), F.length("query")))
    spread = users.select("query", "users", ends.alias("end")).select(
        F.substring("query", F.lit(1), F.col("end")).alias("prefix"), "query", "users")
    return top_k_per_group(spread, ["prefix"], [F.col("users").desc(), F.col("query").asc()], k).select(
        "prefix", "rank", "query", "users")


def publish(table: DataFrame, path: str) -> None:
    """Makes ``table`` the current suggestions at ``path``.

    Rows are stored in ranges of prefixes, so that a look-up skips all others.
    Each table has a folder of its own and counts only from the moment it is
    listed, when it is whole; readers of the table before are not disturbed.
    """
    name = uuid.uuid4().hex
    table.repartitionByRange("prefix").sortWithinPartitions("prefix", "rank").write.parquet(f"{path}/table={name}")
    (table.sparkSession.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("since"))
     .write.mode("append").parquet(f"{path}/listed"))


def current(spark: SparkSession, path: str) -> DataFrame:
    """The suggestions last published at ``path``."""
    listed = spark.read.schema("name string, since timestamp").parquet(f"{path}/listed")
    name = listed.agg(F.max_by("name", F.struct("since", "name"))).first()[0]
    return spark.read.schema("prefix string, rank int, query string, users long").parquet(f"{path}/table={name}")


def suggest(spark: SparkSession, path: str, typed: str) -> DataFrame:
    """(rank, query, users) for what a person has typed, whatever its case and the white space around it."""
    return current(spark, path).where(F.col("prefix") == _typed(F.lit(typed))).select(
        "rank", "query", "users").orderBy("rank")
