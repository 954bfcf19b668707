"""Surrogate keys: dense running ids in input order, and stable hex keys.

``dense_ids`` numbers rows 1..N without gaps and without a global sort into
one partition.  Rows are cut into deterministic buckets by the high bits of
their leading order column (``_ord`` packs file rank and row position, see
``mercato.sources.tables``), rows are counted per bucket, the running
offsets of those counts are broadcast (one row per bucket: at most one row
per 2^20 source rows, plus one per file), and each row adds its number inside
its bucket.  Because the buckets come from the data, not from sampled range
boundaries, recomputing a lost partition gives the same ids.

``hex_key`` is the cheap alternative when ids need not be dense: a hash of
the key columns, identical on every run and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 20


def dense_ids(df: DataFrame, id_col: str, order_cols: Sequence[str], bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``id_col`` = 1..N following ``order_cols`` ascending, nulls last.

    ``order_cols`` must be a total order of the rows and its first column a
    non-null bigint that grows with input position (an ``_ord`` value).  The
    frame is evaluated twice (counts, then numbering); checkpoint it first when
    it is expensive to recompute.
    """
    lead = order_cols[0]
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(lead), bucket_bits))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )


#: Columns that hold ids, in the sources and in the warehouse.
ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "review_id", "seller_id")
_PREFIX = bytes(17)


def pack_ids(df: DataFrame) -> DataFrame:
    """Ids as bytes that take half the room of their text when they are shuffled, sorted or written.

    32 lower-case hex digits become their 16 bytes.  Any other text keeps its bytes
    behind 17 zeros, so it is longer, and packed ids are equal only if their texts are.
    """
    is_hex = lambda c: F.col(c).rlike(r"\A[0-9a-f]{32}\z")
    pack = lambda c: F.when(is_hex(c), F.unhex(c)).otherwise(F.concat(F.lit(_PREFIX), F.col(c).cast("binary")))
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.withColumns({c: pack(c) for c in ID_COLUMNS if c in texts})


def unpack_ids(df: DataFrame) -> DataFrame:
    """The texts of packed ids; all binary columns of ``df`` hold such ids."""
    packed = [f.name for f in df.schema if isinstance(f.dataType, T.BinaryType)]
    text = lambda c: F.when(F.octet_length(c) == 16, F.lower(F.hex(c))).otherwise(F.substring(c, 18, 2**31 - 1).cast("string"))
    return df.withColumns({c: text(c) for c in packed})


def encode_key(*cols: str | Column) -> Column:
    """Unambiguous text encoding of several values: length-prefixed, nulls marked."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        text = col.cast("string")
        parts.append(F.when(text.isNull(), F.lit("N")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws("|", *parts)


def hex_key(*cols: str | Column, length: int = 32) -> Column:
    """A ``length``-character lower-case hex key: the leading part of SHA-256."""
    return F.substring(F.sha2(encode_key(*cols), 256), 1, length)
