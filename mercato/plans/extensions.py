"""Tables of the extended model: calendar, payment and review dimensions, a
customer bridge, an order fact, an order-line fact and alternate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.dedup import distinct_rows, keep_first
from mercato.operators.keys import hex_key
from mercato.plans import model
from mercato.plans.model import WAREHOUSE_SQL_PRELUDE
from mercato.sources.tables import ORD, Sources


def dim_calendar(src: Sources) -> DataFrame:
    """One row per distinct purchase hour: id ``yyyyMMddHH``, date, month, year, hour."""
    bought = F.col("order_purchase_timestamp")
    hours = model.dim_orders(src).select(F.to_date(bought).alias("date"), F.hour(bought).alias("time_hour")).distinct()
    month, year = F.month("date"), F.year("date")
    return hours.select(
        (((year.cast("bigint") * 100 + month) * 100 + F.dayofmonth("date")) * 100 + F.col("time_hour")).alias("id_calendar"),
        "date",
        month.alias("month"),
        year.alias("year"),
        "time_hour",
    )


def dim_payments(src: Sources) -> DataFrame:
    """Total value and number of payments per (order, payment type); null types left out."""
    payments = distinct_rows(src.order_payments).filter(F.col("payment_type").isNotNull())
    return payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").cast("decimal(20,2)").alias("value_type_payment"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def dim_review(src: Sources) -> DataFrame:
    """One score per review id, from its first row in file order."""
    return keep_first(src.order_reviews.select("review_id", "review_score", ORD), ["review_id"]).drop(ORD)


def dim_customer_bridge(src: Sources) -> DataFrame:
    """One row per (customer record, person) with the pair's first address; nulls kept."""
    return keep_first(
        src.customers,
        ["customer_id", "customer_unique_id"],
        ["customer_zip_code_prefix", "customer_city", "customer_state"],
    ).drop(ORD)


def order_item_quantities(src: Sources) -> DataFrame:
    """Units of each product in each order (distinct lines; null products left out)."""
    items = distinct_rows(src.order_items).filter(F.col("product_id").isNotNull())
    return items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).cast("int").alias("itens_per_order"))


def order_totals(src: Sources) -> DataFrame:
    """Price and freight per order from its distinct lines; paid_value is their sum."""
    items = distinct_rows(src.order_items)
    totals = items.groupBy("order_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("price"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("decimal(20,2)").alias("freight_value"),
    )
    return totals.withColumn("paid_value", (F.col("price") + F.col("freight_value")).cast("decimal(21,2)"))


def fato_orders(src: Sources) -> DataFrame:
    """Sales-fact rows with the order's greatest number of installments."""
    c = model.conform(src)
    installments = src.order_payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("payment_installments")
    )
    return (
        model.sales_clean(src, c)
        .join(installments, "order_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "review_id",
            "product_id",
            "price_total",
            "freight_total",
            "paid_value",
            "payment_installments",
        )
    )


def fato_itens_orders(src: Sources) -> DataFrame:
    """One row per (order, product) of the sales fact with the product's mean score.

    The mean runs over every sales-fact row of the product.  It is computed
    with an aggregate and joined back, not a window over the product, so a
    best seller's rows are reduced map-side instead of meeting in one task.  The
    means are written before the join, which adaptive execution can then split.
    """
    sales = model.materialize(model.sales_clean(src))
    pairs = sales.groupBy("order_id", "product_id").agg(
        F.max("price").alias("price"),
        F.max("freight_value").alias("freight_value"),
        F.max("itens_per_order").alias("itens_per_order"),
        F.max("price_total").alias("price_total"),
        F.max("freight_total").alias("freight_total"),
    )
    means = model.materialize(sales.groupBy("product_id").agg(F.avg("review_score").alias("product_mean_score")))
    return pairs.join(means, "product_id", "left").select(
        "order_id",
        "product_id",
        "price",
        "freight_value",
        "itens_per_order",
        "price_total",
        "freight_total",
        "product_mean_score",
    )


def hex_surrogate_keys(src: Sources) -> DataFrame:
    """A stable 32-character hex key per sales-fact row, a function of its three ids."""
    return model.sales_clean(src).select(
        "order_id", "product_id", "review_id", hex_key("order_id", "product_id", "review_id").alias("sales_key")
    )


#: Column types and text widths of the sales fact in the relational target.
TEXT_COMPAT_COLUMNS = (
    "sales_id varchar(33), order_id varchar(33), review_id varchar(33), customer_id varchar(33), "
    "customer_unique_id varchar(33), product_id varchar(33), price decimal(10,2), freight_value decimal(10,2), "
    "itens_per_order int, price_total decimal(10,2), freight_total decimal(10,2), paid_value decimal(10,2), "
    "review_score varchar(10)"
)


def to_text_compat(fato_sales: DataFrame) -> DataFrame:
    """The sales fact in the relational target's declared types: ids and scores as text."""
    return fato_sales.select(
        F.col("sales_id").cast("string").alias("sales_id"),
        "order_id",
        "review_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "price",
        "freight_value",
        "itens_per_order",
        "price_total",
        "freight_total",
        "paid_value",
        F.col("review_score").cast("string").alias("review_score"),
    )


def fato_sales_text_compat(src: Sources) -> DataFrame:
    return to_text_compat(model.fato_sales(src))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

DIM_CALENDAR_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
h AS (SELECT DISTINCT date_trunc('hour', order_purchase_timestamp) AS h FROM dim_orders)
SELECT CAST(strftime(h, '%Y%m%d%H') AS BIGINT) AS id_calendar, CAST(h AS DATE) AS date,
       CAST(month(h) AS INTEGER) AS month, CAST(year(h) AS INTEGER) AS year, CAST(hour(h) AS INTEGER) AS time_hour
FROM h
"""
)

DIM_PAYMENTS_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """
SELECT order_id, payment_type, CAST(sum(payment_value) AS DECIMAL(20,2)) AS value_type_payment,
       CAST(count(*) AS BIGINT) AS payment_count
FROM pay1 WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type
"""
)

DIM_REVIEW_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """
SELECT review_id, review_score FROM r_raw QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _ord) = 1
"""
)

DIM_CUSTOMER_BRIDGE_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM c_raw
QUALIFY row_number() OVER (PARTITION BY customer_id, customer_unique_id ORDER BY _ord) = 1
"""
)

ORDER_ITEM_QUANTITIES_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """
SELECT order_id, product_id, CAST(count(*) AS INTEGER) AS itens_per_order FROM i1
WHERE product_id IS NOT NULL GROUP BY order_id, product_id
"""
)

ORDER_TOTALS_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
t AS (SELECT order_id, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS price,
             CAST(coalesce(sum(freight_value), 0) AS DECIMAL(20,2)) AS freight_value FROM i1 GROUP BY order_id)
SELECT order_id, price, freight_value, CAST(price + freight_value AS DECIMAL(21,2)) AS paid_value FROM t
"""
)

FATO_ORDERS_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
inst AS (SELECT order_id, max(payment_installments) AS payment_installments FROM order_payments GROUP BY order_id)
SELECT f.order_id, f.customer_unique_id, f.review_id, f.product_id, f.price_total, f.freight_total, f.paid_value,
       inst.payment_installments
FROM fato_sales f LEFT JOIN inst ON inst.order_id = f.order_id
"""
)

FATO_ITENS_ORDERS_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
means AS (SELECT product_id, avg(review_score) AS product_mean_score FROM fato_sales GROUP BY product_id),
pairs AS (SELECT order_id, product_id, max(price) AS price, max(freight_value) AS freight_value,
                 max(itens_per_order) AS itens_per_order, max(price_total) AS price_total,
                 max(freight_total) AS freight_total FROM fato_sales GROUP BY order_id, product_id)
SELECT p.*, m.product_mean_score FROM pairs p LEFT JOIN means m ON m.product_id = p.product_id
"""
)

FATO_SALES_TEXT_COMPAT_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """
SELECT CAST(sales_id AS VARCHAR) AS sales_id, order_id, review_id, customer_id, customer_unique_id, product_id,
       price, freight_value, itens_per_order, price_total, freight_total, paid_value,
       CAST(review_score AS VARCHAR) AS review_score
FROM fato_sales
"""
)
