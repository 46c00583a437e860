"""The ';'-separated click export: ten text fields per line, one header line.

Two entry points:

* ``read_click_csv`` reads export *files* with Spark's CSV reader, an explicit
  all-string schema and a corrupt-record column for lines of the wrong shape.
* ``parse_export_lines`` parses export *lines* already held in a table
  (file_name, line_no, line) with JVM regular expressions, no Python.

Field rules: fields split on ';' outside double quotes; a field wrapped in
quotes loses them and '""' inside becomes '"'; an empty field is ''.  Trailing
carriage returns are dropped, blank lines skipped, and line 1 of each file is
the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schemas import CLICK_CSV, CLICK_FIELDS

CORRUPT = "_corrupt_record"

# One field per match: ';' then a run of unquoted text or quoted spans
# (a quote opens a span that runs to the next quote, or to the end of line).
FIELD_PATTERN = r';((?:[^;"]++|"[^"]*+(?:"|\z))*+)'
TRAILING_CR = r"\r+\z"


def read_click_csv(spark: SparkSession, path: str) -> DataFrame:
    """Export files as ten string columns plus ``_corrupt_record`` for bad lines."""
    schema = StructType(list(CLICK_CSV.fields) + [StructField(CORRUPT, StringType(), True)])
    return (spark.read.schema(schema)
            .option("sep", ";").option("header", True).option("quote", '"')
            .option("escape", '"').option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None).option("emptyValue", "")
            .csv(path))


def unquote(field: Column) -> Column:
    """Strips the outer quotes of a quoted field and undoubles inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of the raw fields of a line (quotes not yet removed)."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), 1)


def export_line_fields(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, fields, n_fields) of every non-blank data line."""
    clean = lines.select("file_name", "line_no",
                         F.regexp_replace("line", TRAILING_CR, "").alias("line"))
    data = clean.where((F.col("line_no") > 1) & F.col("line").rlike(r"\S"))
    return (data.withColumn("fields", F.transform(split_fields(F.col("line")), unquote))
            .withColumn("n_fields", F.size("fields").cast("int")))


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): ten-field lines as columns, other lines with their field count."""
    parsed = export_line_fields(lines)
    rows = parsed.where(F.col("n_fields") == 10).select(
        "file_name", "line_no",
        *[F.get("fields", i).alias(c) for i, c in enumerate(CLICK_FIELDS)])
    rejects = parsed.where(F.col("n_fields") != 10).select(
        "file_name", "line_no", "line", F.col("n_fields").alias("fields"))
    return rows, rejects
