"""Warehouse tables in the Spark catalog, backed by parquet folders.

Every load writes each table into a fresh *version folder*
(``<root>/<table>/run=<run_id>``) and only then points the catalog table at
it with ``ALTER TABLE ... SET LOCATION``.  Readers therefore see a table's
old contents or its new contents, never a half-written mix, and a load that
is refused or interrupted leaves every table as it was.  Earlier version
folders are kept (they are the rollback points) until an operator expires
them.

A small *load log* (``<root>/_load_log``, one parquet file per event)
records which tables of which run have been written and committed; an
interrupted run resumes from it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.keys import unpack_ids
from mercato.schemas import WAREHOUSE, TableContract

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class WarehouseTarget:
    """Where the warehouse lives: a shared folder and a catalog namespace."""

    root: str
    database: str = "mercato_dw"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def version_path(self, name: str, run_id: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/run={run_id}"

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_load_log"


def table_ddl(contract: TableContract) -> str:
    return ", ".join(f"`{c}` {t.simpleString()}" for c, t in contract.columns)


def table_properties(contract: TableContract) -> str:
    props = {"primary_key": ",".join(contract.primary_key)}
    if contract.foreign_keys:
        props["foreign_keys"] = ",".join(f"{fk.column}->{fk.table}.{fk.ref_column}" for fk in contract.foreign_keys)
    if contract.widths:
        props["widths"] = ",".join(f"{c}:{w}" for c, w in contract.widths.items())
    return ", ".join(f"'{k}' = '{v}'" for k, v in props.items())


def create_database(spark: SparkSession, target: WarehouseTarget) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.database} LOCATION '{target.root}'")


def create_table(spark: SparkSession, target: WarehouseTarget, name: str) -> None:
    """Create one warehouse table, empty, if it is missing."""
    contract = WAREHOUSE[name]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target.table(name)} ({table_ddl(contract)}) USING parquet "
        f"LOCATION '{target.root.rstrip('/')}/{name}/empty' TBLPROPERTIES ({table_properties(contract)})"
    )


def create_tables(spark: SparkSession, target: WarehouseTarget) -> None:
    """Create the namespace and the eight tables (declared columns, keys as properties) if missing.

    Parquet catalog tables cannot carry PRIMARY KEY or FOREIGN KEY
    constraints, so keys and widths are recorded as table properties.  The
    validation gate enforces the keys before every load.
    """
    create_database(spark, target)
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(target.log_path)
    for name in WAREHOUSE:
        create_table(spark, target, name)


def store_tables(spark: SparkSession, target: WarehouseTarget, tables: dict[str, DataFrame]) -> None:
    """Write some of the warehouse tables, with their declared columns, in place of their earlier contents."""
    create_database(spark, target)
    run_id = uuid.uuid4().hex
    for name, df in tables.items():
        create_table(spark, target, name)
        path, _ = write_version(df, target, name, run_id)
        commit_version(spark, target, name, path)


def describe_tables(spark: SparkSession, target: WarehouseTarget) -> DataFrame:
    """Declared columns of the eight tables as the catalog reports them."""
    frames = []
    for name, contract in WAREHOUSE.items():
        desc = spark.sql(f"DESCRIBE TABLE {target.table(name)}").filter(~F.col("col_name").startswith("#"))
        frames.append(
            desc.select(
                F.lit(name).alias("table_name"),
                F.col("col_name").alias("column_name"),
                F.col("data_type"),
                F.col("col_name").isin(*contract.primary_key).alias("primary_key"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("column_name") != "")


def write_version(df: DataFrame, target: WarehouseTarget, name: str, run_id: str) -> tuple[str, int]:
    """Write ``df`` with the table's declared column order and types into its version folder.

    Packed ids are written as their texts.
    Returns the folder and the number of rows written, counted while writing
    (an observed metric) rather than by reading the folder back.
    """
    contract = WAREHOUSE[name]
    path = target.version_path(name, run_id)
    rows = Observation(f"rows_{name}")
    conformed = unpack_ids(df).select(*[F.col(c).cast(t) for c, t in contract.columns])
    conformed.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path, int(rows.get["rows"])


def commit_version(spark: SparkSession, target: WarehouseTarget, name: str, path: str) -> None:
    """Point the catalog table at a written version folder (a metadata-only swap)."""
    spark.sql(f"ALTER TABLE {target.table(name)} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {target.table(name)}")


def log_events(
    spark: SparkSession, target: WarehouseTarget, run_id: str, events: list[tuple[str, str, str, int | None]]
) -> None:
    """Append (table_name, event, location, row_count) events of ``run_id`` to the load log in one write."""
    if not events:
        return
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, name, event, location, count, now) for name, event, location, count in events]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(target.log_path)


def log_event(
    spark: SparkSession, target: WarehouseTarget, run_id: str, name: str, event: str, location: str, rows: int | None
) -> None:
    log_events(spark, target, run_id, [(name, event, location, rows)])


def read_log(spark: SparkSession, target: WarehouseTarget) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(target.log_path)
    except Exception as exc:  # no log yet: a first run
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def finished_tables(spark: SparkSession, target: WarehouseTarget, run_id: str, event: str) -> dict[str, tuple[str, int]]:
    """Tables of ``run_id`` with a logged ``event``: name -> (location, row_count). Bounded by eight rows."""
    rows = (
        read_log(spark, target)
        .filter((F.col("run_id") == run_id) & (F.col("event") == event))
        .select("table_name", "location", "row_count")
        .collect()
    )
    return {r["table_name"]: (r["location"], r["row_count"]) for r in rows}
