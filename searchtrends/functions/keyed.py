"""Keyed, repeatable randomness.

A row's uniform draw depends only on a salt and its key, never on how the data
is partitioned, so a sample or a split is the same on every run and every
cluster size:

    u = (first 8 hex digits of md5(salt || ':' || key)) / 2^32
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(key: Column, salt: str) -> Column:
    """Uniform draw in [0, 1) from the key's decimal text and a salt."""
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def poisson_thresholds(mean: float) -> list[float]:
    """CDF values P(X <= c), c = 0, 1, ..., of a Poisson(mean) variable.

    The list stops once the CDF exceeds the largest possible keyed draw
    (1 - 2^-32), so every draw maps to a finite number of copies.
    """
    if mean < 0:
        raise ValueError("fraction must be non-negative")
    if mean > 700:
        raise ValueError("fraction is too large: at most 700 copies a row on average")
    top = 1.0 - 1.0 / TWO_POW_32
    out, term, c = [], math.exp(-mean), 0
    terms = [term]
    while True:
        cdf = math.fsum(terms)
        out.append(cdf)
        if cdf > top or term == 0.0:
            return out
        c += 1
        term = term * mean / c
        terms.append(term)


def poisson_copies(u: Column, mean: float) -> Column:
    """Smallest c >= 0 with P(X <= c) > u for X ~ Poisson(mean) (inverse CDF)."""
    expr = F.lit(0)
    for cdf in poisson_thresholds(mean):
        expr = expr + F.when(u >= F.lit(cdf), 1).otherwise(0)
    return expr.cast("int")
