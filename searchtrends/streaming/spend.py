"""Scoring observation lines as they stream in with a saved line model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import regression as R


def scored_lines(lines: DataFrame, model: R.LineModel) -> DataFrame:
    """(line_id, feature, prediction) for every parseable arriving line."""
    points = R.labeled_points(lines)
    return points.select("line_id", "feature", model.predict(F.col("feature")).alias("prediction"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    return R.rejected_lines(lines)
