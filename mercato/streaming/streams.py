"""Structured Streaming jobs over arriving source files.

Each job has a ``*_writer`` that declares the streaming query (source,
transformations, exactly-once sink) and a ``*_table`` that reads its current
result.  ``run`` processes all files available now from the query's
checkpoint; calling it again after new files land (or after a crash)
continues where the checkpoint left off.

None of these streams sets a watermark: rows arrive out of order (re-exports
and late files) and every row must count however late it is.  Their state
therefore grows with the number of keys (orders, or order and payment type);
on a cluster, run them with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local
disk with incremental checkpoints instead of in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mercato.functions.parsing import parse_purchase_time
from mercato.streaming.io import changelog_writer, latest_per_key, read_changelog, read_stream, run_to_end

SUM_TYPE = "decimal(20,2)"


def _paths(out: str) -> dict[str, str]:
    root = out.rstrip("/")
    return {
        "result": f"{root}/result",
        "orders": f"{root}/orders",
        "quarantine": f"{root}/quarantine",
        "checkpoint": f"{root}/_checkpoint",
    }


def run(writer: DataStreamWriter, out: str) -> None:
    run_to_end(writer, _paths(out)["checkpoint"])


# ---------------------------------------------------------------------------
# Payment totals per order and payment type


def payments_by_order_type_writer(spark: SparkSession, base: str, out: str) -> DataStreamWriter:
    """Running value and count per (order, payment type), exact repeats counted once.

    A payment is identified by (order_id, payment_sequential): rows equal on
    that pair are copies, so the dedup state holds one short key per payment
    instead of whole rows.
    """
    payments = read_stream(spark, base, "order_payments").dropDuplicates(["order_id", "payment_sequential"])
    totals = (
        payments.filter(F.col("payment_type").isNotNull())
        .groupBy("order_id", "payment_type")
        .agg(
            F.sum("payment_value").cast(SUM_TYPE).alias("value_type_payment"),
            F.count(F.lit(1)).alias("payment_count"),
        )
    )
    return totals.writeStream.outputMode("update").foreachBatch(changelog_writer(_paths(out)["result"]))


def payments_by_order_type_table(spark: SparkSession, out: str) -> DataFrame:
    log = read_changelog(
        spark,
        _paths(out)["result"],
        "order_id string, payment_type string, value_type_payment decimal(20,2), payment_count bigint",
    )
    return latest_per_key(log, ["order_id", "payment_type"]).select(
        "order_id", "payment_type", "value_type_payment", "payment_count"
    )


# ---------------------------------------------------------------------------
# Orders per purchase hour


def hourly_orders_writer(spark: SparkSession, base: str, out: str) -> DataStreamWriter:
    """Distinct orders per one-hour window of purchase time, late rows included."""
    orders = read_stream(spark, base, "shop_orders").select(
        "order_id", parse_purchase_time("order_purchase_timestamp").alias("purchase_time")
    )
    hour = F.window("purchase_time", "1 hour")["start"].alias("window_start")
    distinct = orders.filter(F.col("purchase_time").isNotNull()).select("order_id", hour).dropDuplicates()
    shaped = distinct.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"))
    return shaped.writeStream.outputMode("update").foreachBatch(changelog_writer(_paths(out)["result"]))


def hourly_orders_table(spark: SparkSession, out: str) -> DataFrame:
    log = read_changelog(spark, _paths(out)["result"], "window_start timestamp_ntz, orders bigint")
    return latest_per_key(log, ["window_start"]).select("window_start", "orders")


# ---------------------------------------------------------------------------
# Orders split into clean rows and a quarantine


def quarantine_reason():
    """The first failing test of an order row, in the order status, customer, purchase time."""
    return (
        F.when(F.col("order_status").isNull(), "status")
        .when(F.col("customer_id").isNull(), "customer")
        .when(parse_purchase_time("order_purchase_timestamp").isNull(), "purchase_time")
    )


def order_quarantine_writer(spark: SparkSession, base: str, out: str) -> DataStreamWriter:
    """Clean order rows to an orders sink, bad rows (with their reason) to a quarantine sink."""
    paths = _paths(out)
    write_clean = changelog_writer(paths["orders"])
    write_bad = changelog_writer(paths["quarantine"])
    rows = read_stream(spark, base, "shop_orders").withColumn("reason", quarantine_reason())

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_clean(batch.filter(F.col("reason").isNull()).drop("reason"), batch_id)
        write_bad(
            batch.filter(F.col("reason").isNotNull()).select(
                "order_id", "customer_id", "order_status", "order_purchase_timestamp", "reason"
            ),
            batch_id,
        )
        batch.unpersist()

    return rows.writeStream.foreachBatch(split)


def order_quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    log = read_changelog(
        spark,
        _paths(out)["quarantine"],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, reason string",
    )
    return log.drop("batch")


def clean_orders_table(spark: SparkSession, out: str) -> DataFrame:
    log = read_changelog(
        spark,
        _paths(out)["orders"],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    return log.drop("batch")


# ---------------------------------------------------------------------------
# Review score per survey day


def daily_review_score_writer(spark: SparkSession, base: str, out: str) -> DataStreamWriter:
    """Reviews, scored reviews and mean score per day the survey was sent."""
    reviews = read_stream(spark, base, "order_reviews")
    daily = reviews.groupBy(F.to_date("review_creation_date").alias("review_date")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored"),
        F.avg("review_score").alias("avg_score"),
    )
    return daily.writeStream.outputMode("update").foreachBatch(changelog_writer(_paths(out)["result"]))


def daily_review_score_table(spark: SparkSession, out: str) -> DataFrame:
    log = read_changelog(
        spark, _paths(out)["result"], "review_date date, reviews bigint, scored bigint, avg_score double"
    )
    return latest_per_key(log, ["review_date"]).select("review_date", "reviews", "scored", "avg_score")
