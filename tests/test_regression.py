import pytest
from pyspark.sql import functions as F

from searchtrends.operators import regression as R

from .conftest import rows


def test_parse_lines(spark):
    # Observation lines made up for the test, several malformed on purpose.
    lines = spark.createDataFrame(
        [(1, "1.5,2,9"), (2, "1.5"), (3, "x,2"), (4, ""), (5, " -2.48 , 1.73 "), (6, "NaN,1.0"),
         (7, "1;2"), (8, "1,"), (9, "1.732e+00,-1.166e+00")], "line_id long, line string")
    assert rows(R.labeled_points(lines)) == [(1, 1.5, 2.0), (5, -2.48, 1.73), (9, 1.732, -1.166)]
    assert rows(R.rejected_lines(lines), "line_id", "reason") == [
        (2, "too_few_fields"), (3, "bad_label"), (4, "too_few_fields"), (6, "bad_label"),
        (7, "too_few_fields"), (8, "bad_feature")]
    with pytest.raises(Exception, match="rejected line"):
        R.labeled_points(lines, strict=True).collect()


def test_mllib_fit_matches_closed_form(spark):
    pts = spark.range(0, 2000).select(
        F.col("id").alias("line_id"), (F.col("id") % 97 / 10.0).alias("feature"))
    pts = pts.withColumn("label", 3 - 2 * F.col("feature") + F.sin(F.col("line_id")))
    model = R.fit_line(pts, method="mllib")
    exact = R.closed_form_line(pts).first()
    assert R.fit_line(pts) == R.LineModel(exact.slope, exact.intercept, exact.n_train)
    assert model.n_train == exact.n_train == 2000
    assert model.slope == pytest.approx(exact.slope, rel=1e-6)
    assert model.intercept == pytest.approx(exact.intercept, rel=1e-6)


def test_model_round_trip(spark, tmp_path):
    m = R.LineModel(-1.5, 2.25, 10)
    m.save(spark, str(tmp_path / "m"))
    assert R.LineModel.load(spark, str(tmp_path / "m")) == m


def test_constant_columns_leave_the_intercept(spark):
    one = spark.createDataFrame([(1, 2.0, 5.0)], "line_id long, label double, feature double")
    assert R.fit_line(one) == R.LineModel(0.0, 2.0, 1)
    flat = spark.createDataFrame([(1, 2.0, 5.0), (2, 4.0, 5.0)], "line_id long, label double, feature double")
    assert R.fit_line(flat) == R.LineModel(0.0, 3.0, 2)
    assert R.fit_line(flat, method="mllib").slope == 0.0
