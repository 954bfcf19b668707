"""Reading the corpus tables, numbering rows and keeping intermediate tables.

Operators that read an intermediate result more than once write it as Parquet
below the session's shared checkpoint folder.  That cuts the lineage, so a lost
executor re-reads files instead of repeating the work, and it gives the planner
real sizes to choose joins by.  The folders are removed when the session ends,
or earlier by ``Scratch.drop``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import scratch_path
from mercato.sources.tables import ROW_BITS

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


class Scratch:
    """Intermediate tables of one operator call."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: dict[int, str] = {}

    def _folder(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the written table."""
        path = scratch_path(self.spark, name)
        df.write.option("compression", "zstd").parquet(path)
        fs, target = self._folder(path)
        fs.deleteOnExit(target)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(saved)] = path
        self._keep = getattr(self, "_keep", []) + [saved]
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``save`` of this object returned and nothing reads any more."""
        for table in tables:
            fs, target = self._folder(self._made.pop(id(table)))
            fs.delete(target, True)


def stored(df: DataFrame, scratch: Scratch) -> DataFrame:
    """``df`` as rows of Parquet files, which ``numbered`` needs: itself if it only selects from such files, else written once."""
    plan = df._jdf.queryExecution().analyzed()
    fixed = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if fixed and plan.nodeName() == "LogicalRelation" and plan.relation().toString().lower() == "parquet":
        return df
    return scratch.save(df, "rows")


def numbered(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a row number that is unique, though not dense, to a table that ``stored`` returned.

    The number is made of the rank of the row's file, by path, and the row's
    place in that file.  So every evaluation gives the same one, however the
    files are split between tasks.
    """
    place = df.metadataColumn("_metadata")
    if len(df.inputFiles()) <= 1:
        return df.withColumn(name, place["row_index"])
    path, file = free_name(df, "path"), free_name(df, "file")
    files = df.select(place["file_path"].alias(path)).agg(F.sort_array(F.collect_set(path)).alias(path)).select(F.posexplode(path).alias(file, path))
    rows = df.select("*", place["row_index"].alias(name), place["file_path"].alias(path))
    number = F.shiftleft(F.col(file).cast("long"), ROW_BITS) + F.col(name)
    return rows.join(F.broadcast(files), path).select(*columns_of(df), number.alias(name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def columns_of(df: DataFrame) -> list:
    """All columns of ``df``, whatever characters their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
