"""Splitting rows into complete ones and a quarantine of rows with a null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def any_null(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is null (or NaN, for floating columns)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    tests = []
    for c in columns:
        test = F.col(c).isNull()
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            test = test | F.isnan(F.col(c))
        tests.append(test)
    return reduce(lambda a, b: a | b, tests)


def quarantine_split(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): disjoint, and together every row of ``df`` once."""
    bad = any_null(df, columns)
    return df.filter(~bad), df.filter(bad)
