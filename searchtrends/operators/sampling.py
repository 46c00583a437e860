"""Sampling with replacement and train/test splits.

The keyed forms draw from ``md5(salt:key)`` so the result is the same however
the input is partitioned; they are plain projections, with no shuffle.  The
random form is Spark's seeded Poisson sampler, repeatable only for the same
input and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keyed import keyed_uniform, poisson_copies


def keyed_poisson_sample(df: DataFrame, key: str, fraction: float, salt: str = "sample",
                         copy_col: str = "copy") -> DataFrame:
    """Each row repeated Poisson(fraction) times, decided by its key alone."""
    copies = poisson_copies(keyed_uniform(F.col(key), salt), fraction)
    drawn = df.withColumn("_copies", copies).where(F.col("_copies") > 0)
    return (drawn.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_copies"))


def keyed_poisson_weights(df: DataFrame, key: str, fraction: float, salt: str = "sample",
                          copies_col: str = "copies") -> DataFrame:
    """The sample as a weight column: rows with zero copies are dropped."""
    copies = poisson_copies(keyed_uniform(F.col(key), salt), fraction)
    return df.withColumn(copies_col, copies).where(F.col(copies_col) > 0)


def random_sample(df: DataFrame, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """Seeded sample with replacement (Spark's Poisson sampler).

    The sampler draws row by row, so the rows of every partition are sorted
    first: the same seed, rows and partitioning then give the same sample.
    """
    return df.sortWithinPartitions(*df.columns).sample(withReplacement=True, fraction=fraction, seed=seed)


def keyed_split(df: DataFrame, key: str, weights: Sequence[float] = (0.5, 0.5),
                names: Sequence[str] = ("train", "test"), salt: str = "split",
                side_col: str = "side") -> DataFrame:
    """Labels every row with a side, cutting the keyed draw at cumulative weights."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = keyed_uniform(F.col(key), salt)
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None
                else expr.when(u < acc, F.lit(name)))
    side = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(side_col, side)
