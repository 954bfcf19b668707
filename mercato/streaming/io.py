"""Stream sources and exactly-once sinks for the warehouse streams.

Sources are parquet files landing in a folder (or a single file matched by a
glob).  A micro-batch takes up to ``FILES_PER_BATCH`` of them, so a backlog is
worked off in few batches of bounded size.

Sinks are *changelogs*: each micro-batch writes its rows to
``<sink>/batch=<id>`` with ``overwrite``.  A batch replayed after a crash
(Spark re-runs the last uncommitted batch id on restart) rewrites the same
folder instead of adding to it, so together with the query checkpoint every
input row is applied exactly once.  The current table is read with
``latest_per_key``: for each key, the row of the newest batch that wrote it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.dedup import keep_last
from mercato.schemas import SOURCE_SCHEMAS


FILES_PER_BATCH = 1000


def source_glob(base: str, name: str) -> str:
    """A glob matching ``<base>/<name>.parquet``, whether a file or a folder of parts."""
    return f"{base.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the source ``name`` from ``base`` with its declared schema, oldest files first."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", base)
        .parquet(source_glob(base, name))
    )


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All batches of a changelog, with the ``batch`` column; empty if nothing was written yet."""
    try:
        return spark.read.parquet(path).withColumn("batch", F.col("batch").cast("long"))
    except Exception as exc:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], f"{schema_ddl}, batch long")
        raise


def latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key across batches (merge on read)."""
    return keep_last(changelog, list(keys), order_col="batch").drop("batch")


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, resuming from ``checkpoint``, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
