"""Streaming click jobs: the day-partitioned archive and live per-day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clicks as C
from ..schemas import ARCHIVE
from .landing import create_landing, land_new


def start_archive(clicks: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None,
                  counts: str | None = None):
    """Appends each valid, normalised click of the feed once to the day-partitioned archive.

    With ``counts``, every batch also writes how many clicks it added for each
    (query, day) to ``<counts>/batch=<id>``; ``current_counts`` sums them.
    Nothing is kept in memory between batches.
    """
    create_landing(clicks.sparkSession, archive, ARCHIVE, "date_partition")

    def write(batch: DataFrame, batch_id: int) -> None:
        def count(added: DataFrame) -> None:
            C.daily_counts(added).write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")
        land_new(batch, batch_id, archive, f"{checkpoint}/keys", "click_id", "date_partition", C.dedup_clicks,
                 count if counts else None)
    return (C.normalize(clicks.where(C.is_valid_click())).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def rejects_stream(clicks: DataFrame) -> DataFrame:
    """Quarantine rows of the feed: invalid clicks with the first failing reason."""
    checked = clicks.withColumn("reason", C.click_reject_reason())
    return checked.where(F.col("reason").isNotNull())


def _summed(log: DataFrame) -> DataFrame:
    return log.groupBy("query", "date_partition").agg(
        F.sum("n").cast("long").alias("n"), F.max("batch").alias("batch"))


def current_counts(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Clicks for each (query, day): the sum of what every batch added.

    With a ``snapshot`` written by ``compact_counts``, only the update batches
    after it are read (a partition filter on ``batch``).
    """
    log = spark.read.option("basePath", table).parquet(table)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        last = base.agg(F.max("batch")).first()[0]
        if last is not None:
            log = log.where(F.col("batch") > F.lit(last)).unionByName(base.select(*log.columns))
    return _summed(log).drop("batch")


def compact_counts(spark: SparkSession, table: str, snapshot: str) -> None:
    """Writes the current counts, with the last batch they cover, to ``snapshot``."""
    log = spark.read.option("basePath", table).parquet(table)
    _summed(log).select("query", "date_partition", "n", "batch") \
        .write.mode("overwrite").parquet(snapshot)
