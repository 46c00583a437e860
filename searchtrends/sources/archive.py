"""The click archive: Parquet partitioned by ``date_partition`` (text).

* ``append_archive`` appends; running a batch twice stores its rows twice.
* ``overwrite_archive_days`` replaces only the days present in the batch
  (dynamic partition overwrite); other days stay as they were.
* ``read_archive`` reads back with an explicit schema, so date_partition stays
  text, and a day range becomes a partition filter: only those folders are listed.

Writes are laid out by day with a ``REBALANCE`` hint: adaptive execution
splits a heavy day into tasks of the advisory partition size and packs light
days together, so a day gets about (day size / advisory size) files per run,
however skewed the days are.  ``files_per_day`` instead fixes the layout:
rows are hash-partitioned on (date_partition, bucket of click_id), giving each
day at most that many files and tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ARCHIVE

TARGET_FILE_BYTES = 128 * 2**20


def _layout(df: DataFrame, files_per_day: int | None) -> DataFrame:
    cols = [c for c in ARCHIVE.fieldNames() if c in df.columns]
    df = df.select(*cols)
    if files_per_day is None:
        return df.hint("rebalance", "date_partition")
    bucket = (F.pmod(F.xxhash64("click_id"), F.lit(files_per_day)) if "click_id" in df.columns
              else F.pmod(F.xxhash64(*cols), F.lit(files_per_day)))
    return df.repartition("date_partition", bucket)


def append_archive(df: DataFrame, path: str, files_per_day: int | None = None) -> None:
    """Appends normalised clicks to the archive, partitioned by date_partition."""
    (_layout(df, files_per_day).write.mode("append")
     .partitionBy("date_partition").parquet(path))


def overwrite_archive_days(df: DataFrame, path: str, files_per_day: int | None = None,
                           laid_out: bool = False) -> None:
    """Rewrites exactly the date_partition folders present in ``df``.

    Rows that already lie together by day (``laid_out``) are written where they are.
    """
    rows = df if laid_out else _layout(df, files_per_day)
    rows.write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("date_partition").parquet(path)


def read_archive(spark: SparkSession, path: str, first_day: str | None = None,
                 last_day: str | None = None) -> DataFrame:
    """Archived rows, optionally only the days in [first_day, last_day] (text order)."""
    df = spark.read.schema(ARCHIVE).option("basePath", path).parquet(path)
    if first_day is not None:
        df = df.where(F.col("date_partition") >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col("date_partition") <= F.lit(last_day))
    return df


def compact_archive(spark: SparkSession, path: str, journal: str,
                    file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Leaves each click in the archive once, in few files; (date_partition, rows_before, rows_after).

    Only days that hold repeated rows, or more files than their size asks for,
    are rewritten.  Their cleaned rows are first stored in ``journal``, and only
    then do they replace the days.  A run that breaks off in between loses no
    click: the next one puts back what is missing before it begins.  Nothing may
    be appended while a run is under way.
    """
    steps, step = f"{journal}/steps", "run string, done boolean"

    def note(run: str, done: bool) -> None:
        spark.createDataFrame([(run, done)], step).coalesce(1).write.mode("append").parquet(steps)

    spark.createDataFrame([], step).write.mode("append").parquet(steps)
    ended = F.max(F.coalesce("done", F.lit(False)))
    broken = spark.read.schema(step).parquet(steps).groupBy("run").agg(ended.alias("done")).where("NOT done")
    for run in [r.run for r in broken.collect()]:
        kept = spark.read.schema(ARCHIVE).parquet(f"{journal}/run={run}")
        append_archive(kept.join(read_archive(spark, path).select("click_id"), "click_id", "left_anti"), path)
        note(run, True)

    run = uuid.uuid4().hex
    rows = read_archive(spark, path).select("*", F.col("_metadata.file_path").alias("_file"),
                                            F.col("_metadata.file_size").alias("_bytes"))
    files = (rows.groupBy("date_partition", "_file").agg(F.max("_bytes").alias("_bytes"), F.count("*").alias("n"))
             .groupBy("date_partition").agg(F.sum("n").alias("rows_before"), F.count("*").alias("files"),
                                            F.sum("_bytes").alias("bytes")))
    clicks = rows.select("date_partition", "click_id").distinct().groupBy("date_partition").agg(
        F.count("*").alias("rows_after"))
    days = f"{journal}/days={run}"
    files.join(clicks, "date_partition").write.parquet(days)
    found = spark.read.schema("date_partition string, rows_before long, files long, bytes long, rows_after long") \
        .parquet(days)
    todo = found.where((F.col("rows_before") > F.col("rows_after"))
                       | (F.col("files") > 1 + F.ceil(F.col("bytes") / file_bytes)))
    if not todo.isEmpty():
        cleaned = f"{journal}/run={run}"
        (read_archive(spark, path).join(todo.select("date_partition"), "date_partition", "left_semi")
         .select(*ARCHIVE.fieldNames()).distinct().write.parquet(cleaned))
        note(run, False)
        overwrite_archive_days(spark.read.schema(ARCHIVE).parquet(cleaned), path)
        note(run, True)
    return found.select("date_partition", "rows_before", "rows_after")
