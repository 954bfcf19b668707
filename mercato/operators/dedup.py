"""Deduplication that respects input order.

Spark's ``dropDuplicates`` keeps an arbitrary row; warehouse rules need the
*first* row in file order.  All helpers here are aggregations keyed on the
deduplication key with a map-side partial step, so a hot key (one product on
a tenth of all lines, one person on thousands of orders) is collapsed to one
row per map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.sources.tables import ORD


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None, order_col: str = ORD) -> DataFrame:
    """Rows equal in every column (nulls equal to nulls) count once.

    The surviving row keeps the earliest ``order_col`` of its copies, so later
    first-row rules still see it at its first position.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != order_col]
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    order_col: str = ORD,
) -> DataFrame:
    """First row per key in ``order_col`` order; a null key is one group.

    ``min_by`` keeps the first row's values even where they are null, which
    ``first(ignorenulls=True)`` would skip.
    """
    keys = list(keys)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys and c != order_col]
    if not cols:
        return df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_first")
    return df.groupBy(*keys).agg(first, F.min(order_col).alias(order_col)).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in cols], order_col
    )


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    order_col: str = ORD,
) -> DataFrame:
    """Last row per key in ``order_col`` order (an upsert stream's final state)."""
    keys = list(keys)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys and c != order_col]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_last")
    return df.groupBy(*keys).agg(last, F.max(order_col).alias(order_col)).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in cols], order_col
    )


def rows_with_repeated_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs on two or more rows, all occurrences included.

    Counted with an aggregate and joined back rather than a window over the
    key, so a key carrying a large share of the rows is never gathered into
    one task; the join side is split by adaptive skew handling if needed.
    """
    keys = list(keys)
    repeated = df.groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
    cond = [df[k].eqNullSafe(repeated[k]) for k in keys]
    return df.join(repeated, cond, "left_semi")
