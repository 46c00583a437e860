"""Queries and the job over the raw ';'-separated click export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import clicks as C
from ..operators.sampling import keyed_poisson_sample
from ..schemas import CLICK_FIELDS
from ..session import job_dir
from ..sources.archive import append_archive
from ..sources.click_csv import export_line_fields, parse_export_lines
from ..sources.tables import read_table
from ..sources.text_lines import numbered_lines
from .clicks import TOP_K, ranked_report


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_export_lines")


def click_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-field data lines of the export as ten verbatim string columns."""
    rows, _ = parse_export_lines(_lines(spark, base_dir))
    return rows


def click_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank data lines whose field count is not ten, with their source."""
    _, rejects = parse_export_lines(_lines(spark, base_dir))
    return rejects


def csv_daily_counts(rows: DataFrame) -> DataFrame:
    """Counts per (query, day) of the valid rows of a parsed export (every line counts)."""
    valid = C.normalize(rows.where(C.is_valid_click()))
    return C.daily_counts(valid)


def run_click_csv_job(spark: SparkSession, rows: DataFrame, rejects: DataFrame,
                      out_dir: str) -> DataFrame:
    """Quarantines malformed lines and invalid rows, archives valid rows by day and
    writes the per-(query, day) counts; returns the counts read back."""
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine_lines")
    checked = rows.withColumn("reason", C.click_reject_reason())
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite") \
        .parquet(f"{out_dir}/quarantine_rows")
    valid = C.normalize(checked.where(F.col("reason").isNull()))
    append_archive(valid.select("query", "click_time", "time_spent", "date_partition"),
                   f"{out_dir}/archive")
    counts_path = f"{out_dir}/counts"
    C.daily_counts(valid).write.mode("overwrite").parquet(counts_path)
    return spark.read.parquet(counts_path)


def run_click_csv_files_job(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The same job reading export files."""
    rows, rejects = parse_export_lines(numbered_lines(spark, csv_path, out_dir))
    return run_click_csv_job(spark, rows, rejects, out_dir)


@dataclass
class ExportReport:
    report: DataFrame
    preview: DataFrame
    clicks: int


def run_export_report(spark: SparkSession, lines: DataFrame, out_dir: str, archive: str | None = None,
                      sample_fraction: float | None = None, k: int = TOP_K) -> ExportReport:
    """The whole batch job from export lines to the ranked report.

    Every line is parsed once, into ``<out_dir>/lines``, and all that follows
    reads one of its three parts: ``status=malformed`` (not ten fields) and
    ``status=invalid`` (with the reason) are the quarantine, both with file name
    and line number; ``status=valid`` is counted, ranked, previewed and appended
    to ``archive`` (default ``<out_dir>/archive``).  ``sample_fraction`` turns on
    a Poisson sample with replacement, decided by file name and line number.
    """
    parsed, path = export_line_fields(lines), f"{out_dir}/lines"
    whole = F.col("n_fields") == len(CLICK_FIELDS)
    fields = parsed.select("file_name", "line_no", "line", "n_fields",
                           *[F.when(whole, F.get("fields", i)).alias(c) for i, c in enumerate(CLICK_FIELDS)])
    (fields.withColumn("reason", F.when(whole, C.click_reject_reason()))
     .withColumn("status", F.when(~whole, "malformed").when(F.col("reason").isNotNull(), "invalid").otherwise("valid"))
     .write.mode("overwrite").partitionBy("status").parquet(path))
    schema = StructType([*fields.schema, StructField("reason", StringType()), StructField("status", StringType())])
    valid = spark.read.schema(schema).parquet(path).where(F.col("status") == "valid")
    if sample_fraction is not None:
        keyed = valid.withColumn("_line", F.concat_ws(":", "file_name", "line_no"))
        valid = keyed_poisson_sample(keyed, "_line", sample_fraction)
    clicks = C.normalize(valid)
    append_archive(clicks, archive or f"{out_dir}/archive")
    C.daily_counts(clicks).write.mode("overwrite").parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    ranked_report(counts, k).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report")
    preview = clicks.orderBy("query", "click_time", "time_spent").limit(20)
    return ExportReport(spark.read.parquet(f"{out_dir}/report"), preview, counts.agg(F.sum("n")).first()[0] or 0)


def click_export_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most and least frequent (query, day) pairs of the raw click export, as report lines."""
    return run_export_report(spark, _lines(spark, base_dir), job_dir(spark, "export-report")).report


def click_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job from raw export lines to per-(query, day) click counts."""
    rows, rejects = parse_export_lines(_lines(spark, base_dir))
    return run_click_csv_job(spark, rows, rejects, job_dir(spark, "click-csv"))


# --- the same results as DuckDB statements ---------------------------------------------

EXPORT_FIELDS_SQL = r"""
l AS (SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS line FROM click_export_lines),
d AS (SELECT * FROM l WHERE line_no > 1 AND regexp_matches(line, '[^ \t\n\x0B\f\r]')),
f AS (SELECT *, regexp_extract_all(';' || line, ';((?:[^;"]+|"[^"]*(?:"|$))*)', 1) AS raw FROM d),
parsed AS (SELECT file_name, line_no, line,
  list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                     THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM f)"""

CLICK_CSV_SCAN_SQL = f"""WITH {EXPORT_FIELDS_SQL}
SELECT file_name, line_no, fields[1] AS "user", fields[2] AS sku, fields[3] AS category,
       fields[4] AS query, fields[5] AS click_time, fields[6] AS query_time, fields[7] AS city,
       fields[8] AS country, fields[9] AS location, fields[10] AS time_spent
FROM parsed WHERE len(fields) = 10"""

CLICK_CSV_REJECTS_SQL = f"""WITH {EXPORT_FIELDS_SQL}
SELECT file_name, line_no, line, CAST(len(fields) AS INT) AS fields FROM parsed WHERE len(fields) <> 10"""

CLICK_CSV_JOB_SQL = rf"""WITH {EXPORT_FIELDS_SQL},
r AS (SELECT fields[4] AS query, fields[5] AS click_time, fields[10] AS time_spent
      FROM parsed WHERE len(fields) = 10)
SELECT regexp_replace(lower(replace(query, 'İ', 'i̇')), '(\p{{L}})σ([^\p{{L}}]|$)', '\1ς\2', 'g') AS query,
       substr(click_time, 1, 10) AS date_partition, count(*) AS n
FROM r WHERE query <> '' AND time_spent <> '' AND length(click_time) >= 10 GROUP BY ALL"""


CLICK_EXPORT_REPORT_SQL = f"""WITH c AS ({CLICK_CSV_JOB_SQL}),
r AS (SELECT 'top' AS direction, row_number() OVER (ORDER BY n DESC, query, date_partition) AS rank, * FROM c
      UNION ALL
      SELECT 'bottom', row_number() OVER (ORDER BY n, query, date_partition), * FROM c)
SELECT direction, CAST(rank AS INT) AS rank, query, date_partition, n,
       'Query: ' || query || ' was run ' || n || ' times on day ' || date_partition AS line
FROM r WHERE rank <= 10"""
