"""Reading the six marketplace sources as typed, ordered DataFrames.

Several warehouse rules depend on *file order* ("the first row per id wins",
running ids in input order).  Spark rows have no implicit order, so every
source gets an explicit ``_ord`` column at the scan: a single ``bigint`` that
packs the rank of the file (by path) into the high bits and the row's position
inside its parquet file (``_metadata.row_index``) into the low 40 bits.  A long
is 8 bytes per row through every shuffle, where the path string would be
~100; it sorts exactly like (file path, row position) for up to 2^23 files of
up to 2^40 rows each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.keys import pack_ids
from mercato.schemas import SOURCE_NAMES, SOURCE_SCHEMAS

ORD = "_ord"
ROW_BITS = 40

#: Above this many files the file-rank table is joined with a shuffle instead of
#: being broadcast (its size is one short row per file).
MAX_BROADCAST_FILES = 200_000


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def with_file_order(df: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Add ``_ord``: file rank (by path) in the high bits, row position in the low bits.

    ``df`` must come straight from a parquet scan, where ``_metadata`` is
    available.  With one input file the rank is 0 and no extra work is done;
    with several, the distinct paths are ranked in a small job whose result
    (one row per file) is joined back.
    """
    files = files if files is not None else df.inputFiles()
    row_index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(ORD, row_index)
    path = F.col("_metadata.file_path")
    tagged = df.withColumn("_file", path).withColumn("_row", row_index)
    ranks = (
        tagged.select("_file")
        .distinct()
        .withColumn("_file_rank", F.row_number().over(Window.orderBy("_file")) - 1)
    )
    if len(files) <= MAX_BROADCAST_FILES:
        ranks = F.broadcast(ranks)
    return (
        tagged.join(ranks, "_file")
        .withColumn(ORD, F.shiftleft(F.col("_file_rank").cast("long"), ROW_BITS) + F.col("_row"))
        .drop("_file", "_row", "_file_rank")
    )


def read_source(spark: SparkSession, path: str, name: str, ordered: bool = True) -> DataFrame:
    """Read one source parquet dataset with its declared schema."""
    df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    return with_file_order(df) if ordered else df


@dataclass(frozen=True)
class Sources:
    """The six raw sources, each with its declared columns plus ``_ord``."""

    customers: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(n, self.get(n)) for n in SOURCE_NAMES]


def packed_sources(src: Sources) -> Sources:
    """The sources with packed ids, for builds that shuffle or store them."""
    return Sources(**{name: pack_ids(rows) for name, rows in src.items()})


def load_sources(spark: SparkSession, base: str, ordered: bool = True) -> Sources:
    """Read ``<base>/<name>.parquet`` for each of the six sources."""
    return Sources(**{n: read_source(spark, source_path(base, n), n, ordered) for n in SOURCE_NAMES})


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Wrap already-loaded frames (each must carry ``_ord``)."""
    return Sources(**{n: frames[n] for n in SOURCE_NAMES})


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(ORD)


def ord_col() -> Column:
    return F.col(ORD)
