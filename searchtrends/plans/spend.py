"""Spend-versus-page-speed queries and the regression job."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import regression as R
from ..operators import tuning as U
from ..session import job_dir
from ..sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spend_lines")


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.split_points(R.labeled_points(_lines(spark, base_dir)))


def text_line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observation line unchanged, blank and repeated ones included."""
    return _lines(spark, base_dir).select("line_id", "line")


def labeled_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed (label, feature) points of every parseable observation line."""
    return R.labeled_points(_lines(spark, base_dir))


def labeled_point_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation lines that cannot be parsed, with the first reason."""
    return R.rejected_lines(_lines(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed train/test side of every point."""
    return _split(spark, base_dir).select("line_id", "side")


def _fit(spark: SparkSession, base_dir: str) -> tuple[DataFrame, R.LineModel]:
    split = _split(spark, base_dir)
    model = R.fit_line(split.where(F.col("side") == "train"))
    return split, model


def regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """(n_train, slope, intercept) of the elastic-net fit on the training half."""
    _, m = _fit(spark, base_dir)
    return spark.createDataFrame([(m.n_train, m.slope, m.intercept)],
                                 "n_train long, slope double, intercept double")


def regression_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the fitted line for the held-out points, beside their labels."""
    split, m = _fit(spark, base_dir)
    test = split.where(F.col("side") == "test")
    return test.select("line_id", m.predict(F.col("feature")).alias("prediction"), "label")


def regression_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """(n_test, rmse) of the fitted line on the held-out half."""
    pred = regression_predict(spark, base_dir)
    return pred.agg(F.count(F.lit(1)).alias("n_test"),
                    F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"))


def run_regression_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                       strict: bool = False) -> DataFrame:
    """Parse, split, fit and predict.

    Writes ``quarantine`` (rejected lines with a reason), ``model`` (the fitted
    coefficients) and ``predictions`` (line_id, label, feature, prediction of
    the held-out points) under ``out_dir``; returns the predictions read back.
    """
    if not strict:
        R.rejected_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    split = R.split_points(R.labeled_points(lines, strict=strict))
    model = R.fit_line(split.where(F.col("side") == "train"))
    model.save(spark, f"{out_dir}/model")
    test = split.where(F.col("side") == "test")
    test.select("line_id", "label", "feature", model.predict(F.col("feature")).alias("prediction")) \
        .write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole regression job over the observation lines; returns its predictions."""
    return run_regression_job(spark, _lines(spark, base_dir), job_dir(spark, "regression"))


def run_tuning_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                   reg_params: Sequence[float] = U.REG_PARAMS,
                   elastic_nets: Sequence[float] = U.ELASTIC_NETS) -> DataFrame:
    """Tries every pair of settings by cross-validation and fits the best one.

    Writes ``quarantine`` (rejected lines with a reason), ``settings`` (the mean
    error of each pair, null if there was nothing to judge it by, and which one is
    ``chosen``; of equal ones the first),
    ``model`` (the chosen settings fitted on all training points) and ``errors``
    (error on the test points beside that of the usual settings) under
    ``out_dir``; returns the settings read back.
    """
    R.rejected_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    folded = U.with_fold(R.labeled_points(lines))
    errors = {(r.reg_param, r.elastic_net): r.rmse for r in U.cross_validated(folded, reg_params, elastic_nets).collect()}
    tried = sorted(((float(r), float(e), errors.get((r, e))) for r, e in product(reg_params, elastic_nets)),
                   key=lambda r: (r[2] is None, r[2], r[:2]))
    spark.createDataFrame([(*r, i == 0) for i, r in enumerate(tried)],
                          "reg_param double, elastic_net double, rmse double, chosen boolean") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/settings")
    train, test = folded.where("fold IS NOT NULL"), folded.where("fold IS NULL")
    model, usual = R.fit_line(train, *tried[0][:2]), R.fit_line(train)
    model.save(spark, f"{out_dir}/model")

    def rmse(line: R.LineModel):
        return F.sqrt(F.avg((line.predict(F.col("feature")) - F.col("label")) ** 2))
    test.agg(F.count("*").alias("n_test"), rmse(model).alias("rmse"), rmse(usual).alias("usual_rmse")) \
        .write.mode("overwrite").parquet(f"{out_dir}/errors")
    return spark.read.parquet(f"{out_dir}/settings")


def regression_tuning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chooses the spend model's regularisation, fits and saves it; returns the error of every setting."""
    return run_tuning_job(spark, _lines(spark, base_dir), job_dir(spark, "regression-tuning"))


# --- the same results as DuckDB statements ---------------------------------------------

WS_CHARS = "(chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
DECIMAL_RE2 = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_LINES_SQL = rf"""
f AS (SELECT line_id, line, string_split(line, ',') AS parts FROM spend_lines),
v AS (SELECT line_id, line, len(parts) AS k,
        CASE WHEN regexp_full_match(trim(parts[1], {WS_CHARS}), '{DECIMAL_RE2}')
             THEN TRY_CAST(trim(parts[1], {WS_CHARS}) AS DOUBLE) END AS l0,
        CASE WHEN len(parts) >= 2 AND regexp_full_match(trim(parts[2], {WS_CHARS}), '{DECIMAL_RE2}')
             THEN TRY_CAST(trim(parts[2], {WS_CHARS}) AS DOUBLE) END AS f0
      FROM f),
parsed AS (SELECT line_id, line,
  CASE WHEN isfinite(l0) THEN l0 END AS label, CASE WHEN isfinite(f0) THEN f0 END AS feature, k
  FROM v),
points AS (SELECT line_id, label, feature,
  CASE WHEN ('0x' || substr(md5('split:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT
            / 4294967296.0 < 0.5 THEN 'train' ELSE 'test' END AS side
  FROM parsed WHERE k >= 2 AND label IS NOT NULL AND feature IS NOT NULL)"""

LABELED_POINTS_SQL = f"WITH {PARSED_LINES_SQL} SELECT line_id, label, feature FROM points"
LABELED_POINT_REJECTS_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT line_id, line, CASE WHEN k < 2 THEN 'too_few_fields' WHEN label IS NULL THEN 'bad_label'
                           ELSE 'bad_feature' END AS reason
FROM parsed WHERE k < 2 OR label IS NULL OR feature IS NULL"""
TRAIN_TEST_SPLIT_SQL = f"WITH {PARSED_LINES_SQL} SELECT line_id, side FROM points"

# The exact one-feature elastic-net optimum (lambda 0.3, alpha 0.8) from population moments.
FIT_SQL = f"""{PARSED_LINES_SQL},
mo AS (SELECT count(*) AS n, avg(feature) AS mx, avg(label) AS my, stddev_pop(feature) AS sx,
              stddev_pop(label) AS sy, covar_pop(feature, label) AS cxy
       FROM points WHERE side = 'train'),
fit AS (SELECT n AS n_train,
  CASE WHEN sx > 0 AND sy > 0
       THEN sign(cxy / sx) * greatest(abs(cxy / sx) - 0.3 * 0.8, 0) / (sx * (1 + 0.3 * (1 - 0.8) / sy))
       WHEN n > 0 THEN 0.0 END AS slope,
  mx, my FROM mo),
model AS (SELECT n_train, slope, my - slope * mx AS intercept FROM fit)"""
REGRESSION_FIT_SQL = f"WITH {FIT_SQL} SELECT n_train, slope, intercept FROM model"
PREDICTION_SQL = "((SELECT intercept FROM model) + (SELECT slope FROM model) * feature)"
REGRESSION_PREDICT_SQL = f"""WITH {FIT_SQL}
SELECT line_id, {PREDICTION_SQL} AS prediction, label FROM points WHERE side = 'test'"""
REGRESSION_EVAL_SQL = f"""WITH {FIT_SQL}
SELECT count(*) AS n_test, sqrt(avg(power({PREDICTION_SQL} - label, 2))) AS rmse
FROM points WHERE side = 'test'"""
REGRESSION_JOB_SQL = f"""WITH {FIT_SQL}
SELECT line_id, label, feature, {PREDICTION_SQL} AS prediction FROM points WHERE side = 'test'"""
REGRESSION_STREAM_SCORE_SQL = f"""WITH {FIT_SQL}
SELECT line_id, feature, {PREDICTION_SQL} AS prediction FROM points"""
TEXT_LINE_SCAN_SQL = "SELECT line_id, line FROM spend_lines"

# Each fold's points are scored one by one with the line fitted on the other four.
REGRESSION_TUNING_JOB_SQL = f"""WITH {PARSED_LINES_SQL},
tr AS (SELECT feature AS x, label AS y, CAST(floor(10 *
         (('0x' || substr(md5('split:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)) AS INT) AS fold
       FROM points WHERE side = 'train'),
mo AS (SELECT f.k AS fold, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy, covar_pop(x, y) AS c
       FROM tr, range(5) f(k) WHERE tr.fold <> f.k GROUP BY f.k),
se AS (SELECT r, e FROM unnest([0.01::DOUBLE, 0.03, 0.1, 0.3, 1]) a(r), unnest([0::DOUBLE, 0.5, 0.8, 1]) b(e)),
li AS (SELECT fold, r, e, my, mx, sign(c / sx) * greatest(abs(c / sx) - r * e, 0) / (sx * (1 + r * (1 - e) / sy)) AS s
       FROM mo, se),
er AS (SELECT r, e, fold, sqrt(avg(power(y - (my - s * mx) - s * x, 2))) AS rmse FROM tr JOIN li USING (fold) GROUP BY ALL),
al AS (SELECT r AS reg_param, e AS elastic_net, avg(rmse) AS rmse FROM er GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY rmse, reg_param, elastic_net) = 1 AS chosen FROM al"""
