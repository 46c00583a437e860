"""Spend-versus-page-speed regression: parse lines, split, fit, predict.

Lines are 'label,feature' text.  Parsing is column expressions; the split is
keyed on line_id so it never depends on partitioning; the fit is MLlib's
elastic-net linear regression, whose statistics are aggregated on the
executors in one pass per iteration.  Scoring is a column expression over the
two fitted coefficients, so it runs the same in batch and in a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from .clicks import fail_on_reject
from .sampling import keyed_split

TOO_FEW_FIELDS, BAD_LABEL, BAD_FEATURE = "too_few_fields", "bad_label", "bad_feature"

# The job's fitting settings: elastic net with lambda 0.3 and alpha 0.8.
REG_PARAM, ELASTIC_NET, MAX_ITER, TOL = 0.3, 0.8, 100, 1e-6


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds label, feature and reason (first failing check, null when kept)."""
    fields = F.split(F.col("line"), ",")
    label = parse_decimal(F.get(fields, 0))
    feature = parse_decimal(F.get(fields, 1))
    reason = (F.when(F.size(fields) < 2, F.lit(TOO_FEW_FIELDS))
              .when(label.isNull(), F.lit(BAD_LABEL))
              .when(feature.isNull(), F.lit(BAD_FEATURE)))
    return lines.select("*", label.alias("label"), feature.alias("feature"), reason.alias("reason"))


def labeled_points(lines: DataFrame, strict: bool = False) -> DataFrame:
    """(line_id, label, feature) for every parseable line."""
    parsed = parse_lines(lines)
    if strict:
        parsed = fail_on_reject(parsed, what="line")
    return parsed.where(F.col("reason").isNull()).select("line_id", "label", "feature")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(line_id, line, reason) for every line that cannot be parsed."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def split_points(points: DataFrame, weights=(0.5, 0.5), salt: str = "split") -> DataFrame:
    return keyed_split(points, "line_id", weights, ("train", "test"), salt)


@dataclass(frozen=True)
class LineModel:
    """A fitted line: prediction = intercept + slope * feature."""
    slope: float
    intercept: float
    n_train: int

    def predict(self, feature: Column) -> Column:
        return F.lit(self.intercept) + F.lit(self.slope) * feature

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.n_train, self.slope, self.intercept)],
                              "n_train long, slope double, intercept double") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark, path: str) -> "LineModel":
        r = spark.read.parquet(path).first()
        return LineModel(float(r["slope"]), float(r["intercept"]), int(r["n_train"]))


def fit_mllib(train: DataFrame, reg_param: float = REG_PARAM, elastic_net: float = ELASTIC_NET,
              max_iter: int = MAX_ITER, tol: float = TOL) -> tuple[LinearRegressionModel, int]:
    """MLlib elastic-net fit on (label, feature) with a standardised feature."""
    vec = VectorAssembler(inputCols=["feature"], outputCol="features").transform(
        train.select("label", "feature"))
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                          elasticNetParam=elastic_net, maxIter=max_iter, tol=tol,
                          fitIntercept=True, standardization=True)
    model = lr.fit(vec)
    return model, int(model.summary.totalIterations)


def fit_line(train: DataFrame, reg_param: float = REG_PARAM, elastic_net: float = ELASTIC_NET,
             max_iter: int = MAX_ITER, tol: float = TOL, method: str = "exact") -> LineModel:
    """Fits the elastic-net line of label on feature and returns its coefficients.

    ``exact`` solves the one-feature problem in closed form from moments that
    one aggregation pass collects, so the data is read once instead of once per
    optimiser iteration; ``mllib`` runs MLlib's iterative solver (at most
    ``max_iter`` iterations, tolerance ``tol``).  Both give the same optimum.
    """
    if method == "exact":
        r = closed_form_line(train, reg_param, elastic_net).first()
        if not r["n_train"]:
            return LineModel(0.0, float("nan"), 0)
        slope = float(r["slope"]) if r["slope"] is not None else 0.0
        intercept = float(r["intercept"]) if r["intercept"] is not None else float("nan")
        return LineModel(slope, intercept, int(r["n_train"]))
    n = train.count()
    if n == 0:
        return LineModel(0.0, float("nan"), 0)
    model, _ = fit_mllib(train, reg_param, elastic_net, max_iter, tol)
    return LineModel(float(model.coefficients[0]), float(model.intercept), n)


def moments() -> list[Column]:
    """The population moments the one-feature elastic net depends on, as aggregates."""
    return [F.count(F.lit(1)).alias("n"), F.avg("feature").alias("mx"), F.avg("label").alias("my"),
            F.stddev_pop("feature").alias("sx"), F.stddev_pop("label").alias("sy"),
            F.covar_pop("feature", "label").alias("cxy")]


def best_slope(reg_param: Column, elastic_net: Column) -> Column:
    """The slope of the exact one-feature elastic-net optimum, from ``moments``.

    z = cov(x, y) / sd(x); slope = sign(z) max(|z| - lambda alpha, 0) /
    (sd(x) (1 + lambda (1 - alpha) / sd(y))).
    """
    spread = (F.col("sx") > 0) & (F.col("sy") > 0)
    sx = F.when(spread, F.col("sx"))
    sy = F.when(spread, F.col("sy"))
    z = F.col("cxy") / sx
    shrunk = F.signum(z) * F.greatest(F.abs(z) - reg_param * elastic_net, F.lit(0.0))
    fitted = shrunk / (sx * (F.lit(1.0) + reg_param * (F.lit(1.0) - elastic_net) / sy))
    # A constant feature or label leaves only the intercept, as MLlib does.
    return F.when(spread, fitted).when(F.col("n") > 0, F.lit(0.0))


def closed_form_line(train: DataFrame, reg_param: float = REG_PARAM,
                     elastic_net: float = ELASTIC_NET) -> DataFrame:
    """(n_train, slope, intercept) of the exact optimum; intercept = mean(y) - slope mean(x)."""
    slope = best_slope(F.lit(reg_param), F.lit(elastic_net))
    return train.agg(*moments()).select(F.col("n").alias("n_train"), slope.alias("slope"),
                                        (F.col("my") - slope * F.col("mx")).alias("intercept"))
