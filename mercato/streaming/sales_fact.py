"""The sales fact maintained continuously from four source streams.

Orders, lines, payments and reviews arrive as files, in any order and
however late; customers and products are tables.  One streaming query reads
the union of the four streams.

The query's state holds, per order, the rows received so far, each with its
place (file path, row position in the file): the order that the batch
builders' first-row rules use, whichever file lands first.  A micro-batch gets
from it the whole history of exactly the orders that it touched, and

1. writes that history under the batch id (with overwrite, so a replayed batch
   replaces itself);
2. rebuilds the sales rows of these orders with the same builder as the batch
   fact, and writes them, split into complete rows and quarantine.

The current fact is, per order, the rows written by the newest batch that
touched it (``fact_table``), so an order whose parts arrive in any order ends
with the same rows as the batch build.  Reading, joining and writing follow
the orders that a batch touches, not all that came before.  Customers and
products are reduced to one row each when the query starts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mercato.operators.quarantine import any_null
from mercato.plans import model
from mercato.schemas import SOURCE_SCHEMAS
from mercato.sources.tables import ORD, Sources, read_source, source_path
from mercato.streaming.io import FILES_PER_BATCH, read_changelog, read_stream

#: Columns besides the order that the builder needs.  Lines and payments are kept whole, as exact repeats count once.
NEEDED = {
    "shop_orders": ("customer_id",),
    "order_items": tuple(c for c in SOURCE_SCHEMAS["order_items"].names if c != "order_id"),
    "order_payments": tuple(c for c in SOURCE_SCHEMAS["order_payments"].names if c != "order_id"),
    "order_reviews": ("review_id", "review_score"),
}

FACT_COLUMNS = (
    "order_id",
    "product_id",
    "review_id",
    "customer_id",
    "customer_unique_id",
    "price",
    "freight_value",
    "itens_per_order",
    "price_total",
    "freight_total",
    "paid_value",
    "review_score",
)
QUARANTINE_COLUMNS = FACT_COLUMNS + ("product_category_name",)


def _paths(out: str) -> dict[str, str]:
    root = out.rstrip("/")
    return {
        "touched": f"{root}/touched",
        "fact": f"{root}/fact",
        "quarantine": f"{root}/quarantine",
        "checkpoint": f"{root}/_checkpoint",
    }


def sales_fact_writer(spark: SparkSession, base: str, tables_base: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataStreamWriter:
    """The streaming query; ``base`` holds the four streamed sources, ``tables_base`` customers and products."""
    paths = _paths(out)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(ORD)
    streams = [read_stream(spark, base, name, files_per_batch).select("order_id", F.struct(*columns, place).alias(name)) for name, columns in NEEDED.items()]
    arrived = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    histories = arrived.groupBy("order_id").agg(*[F.collect_list(name).alias(name) for name in NEEDED])
    customers, products = (read_source(spark, source_path(tables_base, name), name) for name in ("customers", "products"))
    people, goods = model.materialize(model.first_people(customers)), model.materialize(model.first_categories(products))

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = f"{paths['touched']}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(touched)
        history = spark.read.schema(batch.schema).parquet(touched)
        streamed = {name: history.select("order_id", F.inline(name)) for name in NEEDED}
        src = Sources(customers=customers, products=products, **streamed)
        rows = model.sales_rows(src, model.conform(src, people, goods)).persist()
        bad = any_null(rows, model.SALES_CHECKED)
        rows.filter(~bad).select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{paths['fact']}/batch={batch_id}")
        rows.filter(bad).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{paths['quarantine']}/batch={batch_id}")
        rows.unpersist()

    return histories.writeStream.outputMode("update").foreachBatch(process)


def run(writer: DataStreamWriter, out: str) -> None:
    query = writer.option("checkpointLocation", _paths(out)["checkpoint"]).trigger(availableNow=True).start()
    query.awaitTermination()


def _current(spark: SparkSession, out: str, which: str, columns: tuple[str, ...], ddl: str) -> DataFrame:
    paths = _paths(out)
    latest = (
        read_changelog(spark, paths["touched"], "order_id string")
        .groupBy("order_id")
        .agg(F.max("batch").alias("_latest"))
    )
    rows = read_changelog(spark, paths[which], ddl)
    joined = rows.join(latest, (rows["order_id"] == latest["order_id"]) & (rows["batch"] == latest["_latest"]))
    return joined.select(*[rows[c] for c in columns])


_FACT_DDL = (
    "order_id string, product_id string, review_id string, customer_id string, customer_unique_id string, "
    "price decimal(10,2), freight_value decimal(10,2), itens_per_order int, price_total decimal(10,2), "
    "freight_total decimal(10,2), paid_value decimal(10,2), review_score int"
)


def fact_table(spark: SparkSession, out: str) -> DataFrame:
    """The current sales fact: complete rows of each order's newest rebuild."""
    return _current(spark, out, "fact", FACT_COLUMNS, _FACT_DDL)


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """The current quarantine: rejected rows of each order's newest rebuild."""
    return _current(spark, out, "quarantine", QUARANTINE_COLUMNS, _FACT_DDL + ", product_category_name string")
