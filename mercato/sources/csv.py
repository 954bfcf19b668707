"""Reading the six sources from headed CSV exports into typed tables.

Exports are UTF-8 with a header row, fields quoted with ``"`` and quotes
inside text doubled.  A null is an empty *unquoted* field; an empty *quoted*
field is an empty string.  Text is kept byte for byte: no trimming, no case
change, CR/LF inside quotes kept.

Columns are bound by header name, not position: every field is read as text
and cast to the declared type, so a reordered export loads the same and a
missing column fails before any row is read.  Casts run under ANSI rules, so
a value that does not fit its type fails the load instead of becoming null.

Only the reviews export has free text that may span lines; it is read with
``multiLine`` (each file is then one task), the other five stay splittable.
Callers can name other sources whose text spans lines, and words that stand for a
missing value (``MISSING_WORDS`` are those that spreadsheets and data frames write).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.keys import pack_ids, unpack_ids
from mercato.schemas import SOURCE_NAMES, SOURCE_SCHEMAS

#: Sources whose text may contain line breaks inside quotes.
MULTILINE_SOURCES = ("order_reviews",)

#: Fields, quoted or not, that many tools write for a missing value.
MISSING_WORDS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

#: Stands for "never matches": only unquoted empty fields become null.
_NO_NULL_TOKEN = "\u0000"


def csv_options(multiline: bool) -> dict[str, str]:
    return {
        "header": "true",
        "multiLine": "true" if multiline else "false",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "nullValue": _NO_NULL_TOKEN,
        "emptyValue": "",
        "mode": "FAILFAST",
        "inferSchema": "false",
    }


def read_csv_source(
    spark: SparkSession,
    path: str,
    name: str,
    ordered: bool = False,
    missing_words: Sequence[str] = (),
    multiline: Sequence[str] = MULTILINE_SOURCES,
) -> DataFrame:
    """One headed CSV export (file or folder of parts) as a typed DataFrame.

    Spark deals out files by size.  With ``ordered``, partitions and the rows in
    them follow the files by path and the rows by place, at the price of a shuffle.
    A field that is exactly one of ``missing_words`` is null, before it is typed.
    """
    raw = spark.read.options(**csv_options(name in multiline)).csv(path)
    schema = SOURCE_SCHEMAS[name]
    lacking = [f.name for f in schema.fields if f.name not in raw.columns]
    if lacking:
        raise ValueError(f"{path}: header lacks columns {lacking}")
    text = {f.name: F.col(f"`{f.name}`") for f in schema.fields}
    if missing_words:
        text = {name: F.when(~field.isin(*missing_words), field) for name, field in text.items()}
    typed = [text[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    if not ordered:
        return raw.select(*typed)
    # One task reads a block of a file from start to end, so the running number orders its rows.
    place = {"_file": F.col("_metadata.file_path"), "_block": F.col("_metadata.file_block_start"), "_row": F.monotonically_increasing_id()}
    placed = raw.select(*typed, *(column.alias(alias) for alias, column in place.items()))
    return unpack_ids(pack_ids(placed).repartitionByRange(*place).sortWithinPartitions(*place).drop(*place))


def read_csv_sources(spark: SparkSession, folder: str, ordered: bool = False, **options) -> dict[str, DataFrame]:
    """``<folder>/<name>.csv`` for each of the six sources; ``options`` as in ``read_csv_source``."""
    return {name: read_csv_source(spark, f"{folder.rstrip('/')}/{name}.csv", name, ordered, **options) for name in SOURCE_NAMES}


def ingest_csv(spark: SparkSession, folder: str, out: str, **options) -> DataFrame:
    """Load the six exports into typed parquet tables under ``out``; rows read per source.

    The tables keep the exports' row order, so ``load_sources`` on ``out`` gives
    the builders the same first rows and running ids.  ``options`` as in ``read_csv_source``.
    """
    frames = []
    for name, df in read_csv_sources(spark, folder, ordered=True, **options).items():
        path = f"{out.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        frames.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table_name"), "rows_read"
            )
        )
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df
