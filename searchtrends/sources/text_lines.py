"""Plain text lines: one row per line, nothing parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a single ``value`` column, one row per line (Spark's text source)."""
    return spark.read.text(path)


def line_table(lines: DataFrame) -> DataFrame:
    """(line_id, line) unchanged from a table of lines."""
    return lines.select("line_id", "line")


def numbered_lines(spark: SparkSession, path: str, work: str) -> DataFrame:
    """(file_name, line_no, line) of text files; lines are numbered from 1 within each file.

    Spark reads a large file in blocks, in several tasks.  The lines are stored
    below ``work`` with their place in the task that read them; a running sum
    over one row for each block then turns places into line numbers.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"))
    raw.write.mode("overwrite").parquet(f"{work}/lines")
    lines = spark.read.schema(raw.schema).parquet(f"{work}/lines")
    blocks = lines.groupBy("_path", "_block").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                                               - F.col("_first") + 1).alias("_shift"))
    return lines.join(starts, ["_path", "_block"]).select(
        "file_name", (F.col("_place") + F.col("_shift")).alias("line_no"), "line")
