"""Intermediate results as tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the session's checkpoint folder and reads it back.

    What follows starts from the files: a lost executor repeats nothing that
    came before, and plans of iterative jobs don't grow from round to round.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
