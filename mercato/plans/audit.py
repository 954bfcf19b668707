"""Where every source row went: into a fact, into quarantine, or nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.plans.model import WAREHOUSE_SQL_PRELUDE
from mercato.plans.warehouse import Warehouse
from mercato.sources.tables import ORD

AMOUNT = "decimal(21,2)"


def fates(rows: DataFrame, name: str, orders: DataFrame, fact: DataFrame, key: str, amount: Column) -> DataFrame:
    """(table_name, fate, source_rows, amount) of one source whose rows the fact holds by order and ``key``."""
    columns = [c for c in rows.columns if c != ORD]
    copies = rows.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_amount", amount)
    held = fact.select("order_id", key).distinct().withColumn("_held", F.lit(True))
    found = copies.join(orders, "order_id", "left").join(held, ["order_id", key], "left")
    fate = F.when(F.col("_known").isNull(), "no_order").when(F.col("_held"), "loaded").otherwise("quarantined")
    spared = F.struct(fate.alias("fate"), F.lit(1).cast("long").alias("rows"))
    repeats = F.struct(F.lit("repeated").alias("fate"), (F.col("_copies") - 1).alias("rows"))
    each = found.select("_amount", F.explode(F.array(spared, repeats)).alias("_part")).where("_part.rows > 0")
    sums = each.groupBy("_part.fate").agg(F.sum("_part.rows").alias("source_rows"), F.sum(F.col("_amount") * F.col("_part.rows")).cast(AMOUNT).alias("amount"))
    return sums.select(F.lit(name).alias("table_name"), "fate", "source_rows", "amount")


def source_audit(wh: Warehouse) -> DataFrame:
    """Rows and money of the order lines, payments and reviews by their fate; each source adds up to its whole."""
    src = wh.sources
    orders = src.shop_orders.select("order_id").where("order_id is not null").distinct().withColumn("_known", F.lit(True))
    money = lambda *columns: reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in columns]).cast("decimal(12,2)")
    parts = [
        fates(src.order_items, "order_items", orders, wh.sales, "product_id", money("price", "freight_value")),
        fates(src.order_payments, "order_payments", orders, wh.payments, "payment_type", money("payment_value")),
        fates(src.order_reviews, "order_reviews", orders, wh.sales, "review_id", F.lit(None).cast("decimal(12,2)")),
    ]
    return reduce(DataFrame.union, parts)


def _fates_sql(table: str, fact: str, key: str, amount: str) -> str:
    return f"""
SELECT '{table}' AS table_name, fate, count(*) AS source_rows, CAST(sum({amount}) AS {AMOUNT}) AS amount FROM (
  SELECT r.*, CASE WHEN copy > 1 THEN 'repeated' WHEN r.order_id IS NULL OR r.order_id NOT IN (SELECT order_id FROM o1 WHERE order_id IS NOT NULL) THEN 'no_order'
                   WHEN EXISTS (SELECT 1 FROM {fact} f WHERE f.order_id = r.order_id AND f.{key} = r.{key}) THEN 'loaded' ELSE 'quarantined' END AS fate
  FROM (SELECT *, row_number() OVER (PARTITION BY {table}) AS copy FROM {table}) r)
GROUP BY fate
"""


WAREHOUSE_SOURCE_AUDIT_SQL = WAREHOUSE_SQL_PRELUDE + " UNION ALL ".join(
    [
        _fates_sql("order_items", "fato_sales", "product_id", "coalesce(price, 0) + coalesce(freight_value, 0)"),
        _fates_sql("order_payments", "fato_payments", "payment_type", "coalesce(payment_value, 0)"),
        _fates_sql("order_reviews", "fato_sales", "review_id", "NULL"),
    ]
)
