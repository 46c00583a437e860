"""Choosing the spend model's regularisation by cross-validation.

Both the fit and its error on a fold depend on a few moments of the points, so
one pass over the points serves every setting, however many are tried.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keyed import keyed_uniform
from .regression import best_slope, moments

FOLDS = 5
REG_PARAMS = (0.01, 0.03, 0.1, 0.3, 1.0)
ELASTIC_NETS = (0.0, 0.5, 0.8, 1.0)


def with_fold(points: DataFrame, salt: str = "split") -> DataFrame:
    """Adds ``fold``: 0 to 4 for the training half of the points, null for the others."""
    u = keyed_uniform(F.col("line_id"), salt)
    return points.withColumn("fold", F.when(u < 0.5, F.floor(u * (2 * FOLDS)).cast("int")))


def cross_validated(folded: DataFrame, reg_params: Sequence[float] = REG_PARAMS,
                    elastic_nets: Sequence[float] = ELASTIC_NETS) -> DataFrame:
    """(reg_param, elastic_net, rmse): the mean error of each setting on the folds left out of its fits.

    Folds without points take no part; ``rmse`` is null where no fold can be judged.
    """
    held_out = F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("held_out")
    sides = (folded.where("fold IS NOT NULL").select("label", "feature", "fold", held_out)
             .groupBy("held_out", (F.col("fold") == F.col("held_out")).alias("left_out")).agg(*moments()))
    settings = F.array(*[F.struct(F.lit(float(r)).alias("reg_param"), F.lit(float(e)).alias("elastic_net"))
                         for r, e in product(reg_params, elastic_nets)])
    fits = (sides.where("NOT left_out").withColumn("s", F.explode(settings))
            .withColumn("slope", best_slope(F.col("s.reg_param"), F.col("s.elastic_net")))
            .select("held_out", "s.*", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept")))
    # Mean squared error = variance of the residuals + their squared mean.
    slope = F.col("slope")
    variance = F.col("sy") ** 2 - 2 * slope * F.col("cxy") + slope ** 2 * F.col("sx") ** 2
    mean = F.col("my") - F.col("intercept") - slope * F.col("mx")
    error = F.sqrt(F.greatest(variance, F.lit(0.0)) + mean ** 2)
    return (fits.join(sides.where("left_out"), "held_out", "left").groupBy("reg_param", "elastic_net")
            .agg(F.avg(error).alias("rmse")))
