import hashlib

import pytest
from pyspark.sql import functions as F

from searchtrends.functions.keyed import keyed_uniform, poisson_copies, poisson_thresholds
from searchtrends.functions.numbers import parse_decimal


def test_keyed_uniform_matches_md5(spark):
    df = spark.range(0, 50).withColumn("u", keyed_uniform(F.col("id"), "split"))
    for r in df.collect():
        h = int(hashlib.md5(f"split:{r.id}".encode()).hexdigest()[:8], 16)
        assert r.u == h / 2 ** 32


def test_poisson_inverse_cdf(spark):
    th = poisson_thresholds(0.5)
    assert th[0] == pytest.approx(0.6065306597, rel=1e-9)
    us = [0.0, 0.6, 0.61, 0.9, 0.99, 0.999]
    df = spark.createDataFrame([(u,) for u in us], "u double")
    got = [r.c for r in df.select(poisson_copies(F.col("u"), 0.5).alias("c")).collect()]
    expected = [sum(1 for t in th if u >= t) for u in us]
    assert got == expected == [0, 0, 1, 1, 3, 4]


@pytest.mark.parametrize("text,value", [
    ("12", 12.0), (" 1.5 ", 1.5), ("-0.25", -0.25), ("1e3", 1000.0), ("+.5", 0.5),
    ("1.732e+00", 1.732), ("N/A", None), ("NaN", None), ("∞", None), ("", None),
    (None, None), ("1,5", None), ("1e400", None), ("1.5d", None), ("１２", None),
])
def test_parse_decimal(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_decimal(F.col("t")).alias("v")).first().v == value
