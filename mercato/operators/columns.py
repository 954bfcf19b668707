"""Column operations with the checks Spark leaves out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop named columns; an unknown name is an error (``DataFrame.drop`` ignores it)."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns {unknown}; present: {df.columns}")
    return df.drop(*columns)


def with_group_aggregates(df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]) -> DataFrame:
    """Write each group's aggregates on every row of the group.

    Computed as a keyed aggregate (with its map-side partial step) joined
    back on the keys, not as a window over the keys, so a key holding a large
    share of the rows is reduced per task instead of sorted in one.  Rows
    whose key has a null get null aggregates, as a grouping that drops null
    keys would give them.
    """
    keys = list(keys)
    totals = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    totals = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *aggregates)
    cond = [df[k] == totals[f"_k_{k}"] for k in keys]
    return df.join(totals, cond, "left").drop(*[f"_k_{k}" for k in keys])
