"""Running values in input order without a single-partition window.

A window ordered over the whole input runs in one task.  Here rows are cut
into deterministic buckets by the high bits of ``_ord`` (file rank and row
position), each bucket's own aggregate is computed, the carry-in from all
earlier buckets is a small running window over one row per bucket (broadcast:
one row per 2^20 input rows), and the running value inside a bucket is a
window partitioned by that bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.keys import BUCKET_BITS
from mercato.sources.tables import ORD


def running_max_before(df: DataFrame, value: str, out: str, order_col: str = ORD, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` over all rows strictly earlier in ``order_col``."""
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(order_col), bucket_bits))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(F.broadcast(carry), "_bucket")
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(inside)))
        .drop("_bucket", "_carry")
    )
