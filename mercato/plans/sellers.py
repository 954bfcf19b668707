"""Sellers and products rated by what they sell and how it went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.dedup import distinct_rows, keep_last
from mercato.plans.analytics import SUM_TYPE, _product_revenue
from mercato.plans.model import SOURCE_ORDER_SQL, WAREHOUSE_SQL_PRELUDE, materialize
from mercato.plans.warehouse import Warehouse
from mercato.sources.tables import ORD, Sources


def seller_scorecard(src: Sources) -> DataFrame:
    """Sales, late handovers, canceled orders and review scores of every seller.

    Lines are added up per seller and order before reviews and order states are
    looked up, so each review counts once however many lines the order has.
    """
    state = keep_last(src.shop_orders.select("order_id", "order_status", "order_delivered_carrier_date", ORD), ["order_id"]).drop(ORD)
    scores = src.order_reviews.groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))
    lines = distinct_rows(src.order_items).join(state.select("*", F.lit(True).alias("found")), "order_id", "left")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.count("*").alias("units"),
        F.sum("price").alias("revenue"),
        F.count_if(late).alias("late"),
        F.count("order_delivered_carrier_date").alias("handed_over"),
        F.count_if("found").cast("boolean").cast("int").alias("found"),
        F.count_if(F.col("order_status") == "canceled").cast("boolean").cast("int").alias("canceled"),
    )
    share = lambda part, whole: F.try_divide(F.sum(part).cast("double"), F.sum(whole))
    return per_order.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        share("late", "handed_over").alias("late_handover_share"),
        share("canceled", "found").alias("canceled_share"),
        share("score", "scores").alias("avg_score"),
    )


def product_abc_classes(wh: Warehouse) -> DataFrame:
    """All products ranked by revenue: A brings the first 80 % of it, B the next 15 %, C the rest.

    Products are written in order of revenue, in parts.  Ranks and sums run within
    each part and start from the totals of the parts before it.
    """
    order = [F.desc("revenue"), F.asc("product_id")]
    products = _product_revenue(wh).select("product_id", "revenue")
    products = materialize(products.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = products.groupBy("part").agg(F.count("*").alias("rows"), F.sum("revenue").alias("sum")).select(
        "part", F.sum("rows").over(before).alias("rows"), F.sum("sum").over(before).alias("sum"), F.sum("sum").over(everything).alias("total")
    )
    within = Window.partitionBy("part").orderBy(*order)
    ranked = products.join(parts, "part").select(
        "product_id",
        "revenue",
        (F.coalesce("rows", F.lit(0)) + F.row_number().over(within)).alias("rank"),
        (F.coalesce("sum", F.lit(0)) + F.sum("revenue").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))).cast("decimal(30,2)").alias("running"),
        F.col("total").cast("decimal(30,2)").alias("total"),
    )
    better = F.col("running") - F.col("revenue")
    first_class = (F.col("rank") == 1) | (better * 5 < F.col("total") * 4)
    return ranked.select(
        "product_id",
        "revenue",
        "rank",
        F.try_divide(F.col("running").cast("double"), F.col("total").cast("double")).alias("cumulative_share"),
        F.when(first_class, "A").when(better * 20 < F.col("total") * 19, "B").otherwise("C").alias("abc_class"),
    )


SELLER_SCORECARD_SQL = f"""
WITH {SOURCE_ORDER_SQL},
state AS (SELECT * FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1),
lines AS (SELECT i1.seller_id, i1.order_id, i1.price, s.order_id IS NOT NULL AS found, coalesce(s.order_status = 'canceled', false) AS canceled,
                 order_delivered_carrier_date > shipping_limit_date AS late
          FROM i1 LEFT JOIN state s ON s.order_id = i1.order_id),
sold AS (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS units, coalesce(sum(price), 0) AS revenue,
                avg(CAST(late AS INTEGER)) AS late_share FROM lines GROUP BY seller_id),
pairs AS (SELECT DISTINCT seller_id, order_id, found, canceled FROM lines),
gone AS (SELECT seller_id, avg(CAST(canceled AS INTEGER)) FILTER (found) AS canceled_share FROM pairs GROUP BY seller_id),
rated AS (SELECT seller_id, avg(review_score) AS avg_score FROM pairs JOIN order_reviews USING (order_id) GROUP BY seller_id)
SELECT seller_id, orders, units, CAST(revenue AS DECIMAL(20,2)), late_share, canceled_share, avg_score
FROM sold JOIN gone USING (seller_id) LEFT JOIN rated USING (seller_id)
"""

PRODUCT_ABC_CLASSES_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
pair AS (SELECT order_id, product_id, max(price_total) AS pt FROM fato_sales GROUP BY order_id, product_id),
product AS (SELECT product_id, CAST(sum(pt) AS DECIMAL(20,2)) AS revenue FROM pair GROUP BY product_id),
ranked AS (SELECT *, row_number() OVER w AS rank, sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS running, sum(revenue) OVER () AS total
           FROM product WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, rank, CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END,
       CASE WHEN rank = 1 OR (running - revenue) * 5 < total * 4 THEN 'A' WHEN (running - revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END
FROM ranked
"""
)
