"""Strict decimal parsing for text fields.

A number is an optional sign, digits with an optional fraction (or a bare
fraction), and an optional exponent, with surrounding white space ignored.
Words such as NaN or Infinity, thousands separators, type suffixes and
non-ASCII digits are not numbers.  Overflow to infinity counts as unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def trim_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """The finite double the text denotes, or null."""
    t = trim_space(c)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
