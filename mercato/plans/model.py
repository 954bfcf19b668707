"""The star schema: three dimensions, two facts and three quarantine tables.

Every builder takes the six ``Sources`` (each with ``_ord``, its file order)
and returns a lazy DataFrame.  Grain and null rules:

* Exact repeats of a source row count once; orders, customers and products
  use their first row per id.
* ``fato_sales`` is one row per (order, product of its lines, review of the
  order).  ``paid_value`` is the order's payment total, 0 without payments.
  Line totals are per (order, product); lines with a null product form one
  group per order whose totals and count are null.
* ``fato_payments`` is one row per (order, payment type, distinct product of
  the order's lines).  A null payment type is one group per order with null
  value and count.
* A row with a null in any of the fact's columns goes to the quarantine
  table instead; both sides are numbered 1..N in input order.

Plan shape: every source is first reduced to its grain with map-side partial
aggregation (payments to per-order totals and per-type groups, lines to
per-(order, product) groups), lookups are joined before the fan-out while
frames are narrow (customers onto orders, categories onto line groups), and
the fan-out joins (orders x lines x reviews, payment groups x products) all
run on ``order_id`` so they share one hash partitioning.  No side is forced
into a broadcast: orders, customers and products all grow with the data, and
adaptive execution converts a join to broadcast only after measuring it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.parsing import parse_purchase_time
from mercato.operators.columns import drop_columns
from mercato.operators.dedup import distinct_rows, keep_first
from mercato.operators.keys import dense_ids
from mercato.operators.quarantine import any_null, quarantine_split
from mercato.session import delete_on_exit, scratch_path
from mercato.sources.tables import ORD, Sources

MONEY = "decimal(10,2)"
UNKNOWN_CATEGORY = "Desconhecido"

#: The thirteen columns of a sales row whose nulls send it to quarantine.
SALES_CHECKED = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "price",
    "freight_value",
    "itens_per_order",
    "price_total",
    "freight_total",
    "paid_value",
    "review_id",
    "review_score",
    "product_category_name",
)

#: The nine columns of a payments row whose nulls send it to quarantine.
PAYMENTS_CHECKED = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "payment_type",
    "value_type_payment",
    "payment_installments",
    "payment_sequential_per_type",
    "product_category_name",
)

SALES_ORDER = ("_order_ord", "_line_ord", "_review_ord")
PAYMENTS_ORDER = ("_pay_ord", "_line_ord")

FATO_SALES_COLUMNS = (
    "sales_id",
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
    "review_score",
)
SALES_NULL_COLUMNS = (
    "sales_null_id",
    "order_id",
    "review_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "price",
    "freight_value",
    "price_total",
    "freight_total",
    "itens_per_order",
    "paid_value",
    "review_score",
    "product_category_name",
)
FATO_PAYMENTS_COLUMNS = (
    "payments_id",
    "order_id",
    "customer_unique_id",
    "customer_id",
    "product_id",
    "payment_type",
    "value_type_payment",
    "payment_installments",
    "payment_sequential_per_type",
)
PAYMENTS_NULL_COLUMNS = (
    "payments_null_id",
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "payment_installments",
    "payment_type",
    "value_type_payment",
    "product_category_name",
    "payment_sequential_per_type",
)


# ---------------------------------------------------------------------------
# Conformed inputs shared by the builders


@dataclass(frozen=True)
class Conformed:
    """Sources reduced to one row per natural key (or per distinct row).

    Lines and payments are hash-partitioned by ``order_id`` once, before
    their deduplication: the distinct step, the per-order and per-(order,
    product) aggregates and every fan-out join on ``order_id`` then reuse
    that one partitioning instead of shuffling again at each step.
    """

    orders: DataFrame  # order_id, customer_id, customer_unique_id of its first row; _ord
    customers: DataFrame  # customer_id, customer_unique_id
    products: DataFrame  # product_id, product_category_name
    items: DataFrame  # distinct order_items rows, _ord = first copy; partitioned by order_id
    payments: DataFrame  # distinct order_payments rows, _ord = first copy; partitioned by order_id
    reviews: DataFrame  # order_reviews rows as they are


def first_people(customers: DataFrame) -> DataFrame:
    """(customer_id, customer_unique_id) of each record's first row."""
    return keep_first(customers.select("customer_id", "customer_unique_id", ORD), ["customer_id"]).drop(ORD)


def first_categories(products: DataFrame) -> DataFrame:
    """(product_id, product_category_name) of each product's first row."""
    return keep_first(products.select("product_id", "product_category_name", ORD), ["product_id"]).drop(ORD)


def conform(src: Sources, customers: DataFrame | None = None, products: DataFrame | None = None) -> Conformed:
    """The conformed inputs; jobs that build again and again pass the first customers and products, written once."""
    customers = first_people(src.customers) if customers is None else customers
    # The person is looked up on every order row before the first row per
    # order is kept: the same result as looking it up afterwards, but the
    # first-row step then leaves the orders partitioned by order_id, ready
    # for the fan-out joins, instead of needing a shuffle back.
    with_people = src.shop_orders.select("order_id", "customer_id", ORD).join(customers, "customer_id", "left")
    return Conformed(
        orders=keep_first(with_people, ["order_id"]),
        customers=customers,
        # Written, because adaptive execution splits a best seller's lines
        # only if both sides of the join are plain shuffled rows.
        products=materialize(first_categories(src.products)) if products is None else products,
        items=distinct_rows(src.order_items.repartition("order_id")),
        payments=distinct_rows(src.order_payments.repartition("order_id")),
        reviews=src.order_reviews,
    )


# ---------------------------------------------------------------------------
# Dimensions


def dim_products(src: Sources) -> DataFrame:
    """First row per product; products whose id or category is null are left out."""
    return first_categories(src.products).na.drop("any", subset=["product_id", "product_category_name"])


def dim_orders(src: Sources) -> DataFrame:
    """First row per order with its customer record and parsed purchase time."""
    first = keep_first(src.shop_orders.select("order_id", "customer_id", "order_purchase_timestamp", ORD), ["order_id"])
    return first.select(
        "customer_id", parse_purchase_time("order_purchase_timestamp").alias("order_purchase_timestamp")
    ).na.drop("any")


def dim_customers(src: Sources) -> DataFrame:
    """Complete customer rows only, then the first one per person."""
    cols = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    complete = src.customers.na.drop("any", subset=cols)
    first = keep_first(
        complete,
        ["customer_unique_id"],
        ["customer_zip_code_prefix", "customer_city", "customer_state"],
    )
    return first.drop(ORD)


def products_null(src: Sources) -> DataFrame:
    """Product rows (repeats kept) with a null in any column; unknown category filled."""
    raw = src.products
    cols = [c for c in raw.columns if c != ORD]
    bad = raw.filter(any_null(raw, cols)).select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN_CATEGORY)).alias("product_category_name"),
        ORD,
    )
    return dense_ids(bad, "products_null_id", [ORD]).select("products_null_id", "product_id", "product_category_name")


# ---------------------------------------------------------------------------
# Sales fact


def order_lines(c: Conformed) -> DataFrame:
    """Line groups per (order, product): totals, unit count and the first line's values."""
    null_key = F.col("product_id").isNull()
    g = c.items.groupBy("order_id", "product_id").agg(
        F.min_by(F.struct("price", "freight_value"), F.col(ORD)).alias("_first"),
        F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"),
        F.count(F.lit(1)).alias("_n"),
        F.min(ORD).alias("_line_ord"),
    )
    return g.select(
        "order_id",
        "product_id",
        F.col("_first.price").alias("price"),
        F.col("_first.freight_value").alias("freight_value"),
        F.when(~null_key, F.col("_n")).cast("int").alias("itens_per_order"),
        F.when(~null_key, F.coalesce("_price", F.lit(0))).cast(MONEY).alias("price_total"),
        F.when(~null_key, F.coalesce("_freight", F.lit(0))).cast(MONEY).alias("freight_total"),
        "_line_ord",
    )


def sales_rows(src: Sources, c: Conformed | None = None) -> DataFrame:
    """All built sales rows before the quarantine split (13 columns, category, order keys).

    Orders, payment totals, line groups and reviews all join on
    ``order_id`` over one shared partitioning; the category lookup comes
    last, after the fan-out, so the rows cross the network by product once.
    """
    c = c or conform(src)
    paid = c.payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    orders = (
        c.orders.select("order_id", "customer_id", "customer_unique_id", F.col(ORD).alias("_order_ord"))
        .join(paid, "order_id", "left")
        .withColumn("paid_value", F.coalesce("_paid", F.lit(0)).cast(MONEY))
        .drop("_paid")
    )
    reviews = c.reviews.select("order_id", "review_id", "review_score", F.col(ORD).alias("_review_ord"))
    rows = (
        orders.join(order_lines(c), "order_id", "left")
        .join(reviews, "order_id", "left")
        .join(c.products, "product_id", "left")
    )
    return rows.select(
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
        "review_score",
        "product_category_name",
        *SALES_ORDER,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a parquet table in the shared checkpoint folder; read it back.

    The unsplit fact rows feed two tables and each table's running ids read
    them twice (counts, then numbering); without this the six-source build
    would run four times.  The written table cuts the lineage, so a lost
    executor re-reads these rows instead of recomputing every join, and being
    columnar it lets each reader scan only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.option("compression", "zstd").parquet(path)
    delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def split_sales(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fato_sales, sales_null), each numbered 1..N in input order."""
    clean, bad = quarantine_split(rows, SALES_CHECKED)
    fact = dense_ids(clean, "sales_id", SALES_ORDER).select(*FATO_SALES_COLUMNS)
    rejected = dense_ids(bad, "sales_null_id", SALES_ORDER).select(*SALES_NULL_COLUMNS)
    return fact, rejected


def sales_clean(src: Sources, c: Conformed | None = None) -> DataFrame:
    """The complete sales rows without running ids: what analytics aggregate."""
    rows = sales_rows(src, c)
    return drop_columns(rows.filter(~any_null(rows, SALES_CHECKED)), *SALES_ORDER, "product_category_name")


def fato_sales(src: Sources) -> DataFrame:
    return split_sales(materialize(sales_rows(src)))[0]


def sales_null(src: Sources) -> DataFrame:
    return split_sales(materialize(sales_rows(src)))[1]


# ---------------------------------------------------------------------------
# Payments fact


def payment_groups(c: Conformed) -> DataFrame:
    """Payments per (order, type): value, count and the first payment's installments."""
    null_type = F.col("payment_type").isNull()
    g = c.payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("_value"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by("payment_installments", F.col(ORD)).alias("payment_installments"),
        F.min(ORD).alias("_pay_ord"),
    )
    return g.select(
        "order_id",
        "payment_type",
        F.when(~null_type, F.coalesce("_value", F.lit(0))).cast(MONEY).alias("value_type_payment"),
        "payment_installments",
        F.when(~null_type, F.col("_n")).cast("int").alias("payment_sequential_per_type"),
        "_pay_ord",
    )


def payments_rows(src: Sources, c: Conformed | None = None) -> DataFrame:
    """All built payments rows before the quarantine split."""
    c = c or conform(src)
    order_people = c.orders.select("order_id", "customer_id", "customer_unique_id")
    # Repeated lines need no care here, as a first copy is the earliest.
    lines = src.order_items.select("order_id", "product_id", ORD).repartition("order_id")
    order_products = lines.groupBy("order_id", "product_id").agg(F.min(ORD).alias("_line_ord"))
    rows = (
        payment_groups(c)
        .join(order_people, "order_id", "left")
        .join(order_products, "order_id", "left")
        .join(c.products, "product_id", "left")
    )
    return rows.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "payment_installments",
        "payment_type",
        "value_type_payment",
        "product_category_name",
        "payment_sequential_per_type",
        *PAYMENTS_ORDER,
    )


def split_payments(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fato_payments, payments_null), each numbered 1..N in input order."""
    clean, bad = quarantine_split(rows, PAYMENTS_CHECKED)
    fact = dense_ids(clean, "payments_id", PAYMENTS_ORDER).select(*FATO_PAYMENTS_COLUMNS)
    rejected = dense_ids(bad, "payments_null_id", PAYMENTS_ORDER).select(*PAYMENTS_NULL_COLUMNS)
    return fact, rejected


def payments_clean(src: Sources, c: Conformed | None = None) -> DataFrame:
    rows = payments_rows(src, c)
    return drop_columns(rows.filter(~any_null(rows, PAYMENTS_CHECKED)), *PAYMENTS_ORDER, "product_category_name")


def fato_payments(src: Sources) -> DataFrame:
    return split_payments(materialize(payments_rows(src)))[0]


def payments_null(src: Sources) -> DataFrame:
    return split_payments(materialize(payments_rows(src)))[1]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the model, used by the tests.  Source views carry
# no position column, so file order is taken as scan order: row_number() over ().

SOURCE_ORDER_SQL = """
o_raw AS (SELECT *, row_number() OVER () AS _ord FROM shop_orders),
c_raw AS (SELECT *, row_number() OVER () AS _ord FROM customers),
p_raw AS (SELECT *, row_number() OVER () AS _ord FROM products),
i_raw AS (SELECT *, row_number() OVER () AS _ord FROM order_items),
pay_raw AS (SELECT *, row_number() OVER () AS _ord FROM order_payments),
r_raw AS (SELECT *, row_number() OVER () AS _ord FROM order_reviews),
o1 AS (SELECT * FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord) = 1),
c1 AS (SELECT * FROM c_raw QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ord) = 1),
p1 AS (SELECT * FROM p_raw QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord) = 1),
i1 AS (SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
              min(_ord) AS _ord FROM i_raw GROUP BY ALL),
pay1 AS (SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
                min(_ord) AS _ord FROM pay_raw GROUP BY ALL)
"""

DIM_PRODUCTS_SQL = """
WITH p_raw AS (SELECT *, row_number() OVER () AS _ord FROM products)
SELECT product_id, product_category_name FROM p_raw
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord) = 1
   AND product_id IS NOT NULL AND product_category_name IS NOT NULL
"""

DIM_ORDERS_SQL = """
WITH o_raw AS (SELECT *, row_number() OVER () AS _ord FROM shop_orders),
o1 AS (SELECT * FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord) = 1),
parsed AS (
  SELECT customer_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp
  FROM o1)
SELECT customer_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp FROM parsed
WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
"""

DIM_CUSTOMERS_SQL = """
WITH c_raw AS (SELECT *, row_number() OVER () AS _ord FROM customers)
SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM c_raw
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
  AND customer_city IS NOT NULL AND customer_state IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY _ord) = 1
"""

PRODUCTS_NULL_SQL = """
WITH p_raw AS (SELECT *, row_number() OVER () AS _ord FROM products)
SELECT row_number() OVER (ORDER BY _ord) AS products_null_id, product_id,
       coalesce(product_category_name, 'Desconhecido') AS product_category_name
FROM p_raw
WHERE product_id IS NULL OR product_category_name IS NULL OR product_name_lenght IS NULL
   OR product_description_lenght IS NULL OR product_photos_qty IS NULL OR product_weight_g IS NULL
   OR product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL
"""

SALES_CTES = """
paid AS (SELECT order_id, sum(payment_value) AS paid FROM pay1 GROUP BY order_id),
first_line AS (SELECT * FROM i1 QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _ord) = 1),
line_groups AS (
  SELECT order_id, product_id,
         CASE WHEN product_id IS NOT NULL THEN coalesce(sum(price), 0) END AS price_total,
         CASE WHEN product_id IS NOT NULL THEN coalesce(sum(freight_value), 0) END AS freight_total,
         CASE WHEN product_id IS NOT NULL THEN count(*) END AS itens_per_order,
         min(_ord) AS line_ord
  FROM i1 GROUP BY order_id, product_id),
lines AS (
  SELECT g.*, f.price, f.freight_value FROM line_groups g
  JOIN first_line f ON f.order_id = g.order_id AND f.product_id IS NOT DISTINCT FROM g.product_id),
sales_rows AS (
  SELECT o1.order_id, r.review_id, o1.customer_id, c1.customer_unique_id, l.product_id,
         l.price, l.freight_value, CAST(l.itens_per_order AS INTEGER) AS itens_per_order,
         CAST(l.price_total AS DECIMAL(10,2)) AS price_total, CAST(l.freight_total AS DECIMAL(10,2)) AS freight_total,
         CAST(coalesce(paid.paid, 0) AS DECIMAL(10,2)) AS paid_value, r.review_score, p1.product_category_name,
         o1._ord AS k1, l.line_ord AS k2, r._ord AS k3
  FROM o1
  LEFT JOIN c1 ON c1.customer_id = o1.customer_id
  LEFT JOIN paid ON paid.order_id = o1.order_id
  LEFT JOIN lines l ON l.order_id = o1.order_id
  LEFT JOIN r_raw r ON r.order_id = o1.order_id
  LEFT JOIN p1 ON p1.product_id = l.product_id),
sales_flagged AS (
  SELECT *, (order_id IS NULL OR customer_id IS NULL OR customer_unique_id IS NULL OR product_id IS NULL
             OR price IS NULL OR freight_value IS NULL OR itens_per_order IS NULL OR price_total IS NULL
             OR freight_total IS NULL OR paid_value IS NULL OR review_id IS NULL OR review_score IS NULL
             OR product_category_name IS NULL) AS bad
  FROM sales_rows),
fato_sales AS (
  SELECT row_number() OVER (ORDER BY k1, k2 NULLS LAST, k3 NULLS LAST) AS sales_id, order_id, review_id,
         customer_id, customer_unique_id, product_id, price, freight_value, itens_per_order, price_total,
         freight_total, paid_value, review_score
  FROM sales_flagged WHERE NOT bad),
sales_null AS (
  SELECT row_number() OVER (ORDER BY k1, k2 NULLS LAST, k3 NULLS LAST) AS sales_null_id, order_id, review_id,
         customer_id, customer_unique_id, product_id, price, freight_value, price_total, freight_total,
         itens_per_order, paid_value, review_score, product_category_name
  FROM sales_flagged WHERE bad)
"""

PAYMENTS_CTES = """
pay_groups AS (
  SELECT order_id, payment_type,
         CASE WHEN payment_type IS NOT NULL THEN CAST(coalesce(sum(payment_value), 0) AS DECIMAL(10,2)) END
           AS value_type_payment,
         CASE WHEN payment_type IS NOT NULL THEN CAST(count(*) AS INTEGER) END AS payment_sequential_per_type,
         min(_ord) AS pay_ord
  FROM pay1 GROUP BY order_id, payment_type),
first_pay AS (SELECT * FROM pay1 QUALIFY row_number() OVER (PARTITION BY order_id, payment_type ORDER BY _ord) = 1),
order_products AS (SELECT order_id, product_id, min(_ord) AS line_ord FROM i1 GROUP BY order_id, product_id),
payments_rows AS (
  SELECT g.order_id, o1.customer_id, c1.customer_unique_id, op.product_id, f.payment_installments,
         g.payment_type, g.value_type_payment, p1.product_category_name, g.payment_sequential_per_type,
         g.pay_ord AS k1, op.line_ord AS k2
  FROM pay_groups g
  JOIN first_pay f ON f.order_id = g.order_id AND f.payment_type IS NOT DISTINCT FROM g.payment_type
  LEFT JOIN o1 ON o1.order_id = g.order_id
  LEFT JOIN c1 ON c1.customer_id = o1.customer_id
  LEFT JOIN order_products op ON op.order_id = g.order_id
  LEFT JOIN p1 ON p1.product_id = op.product_id),
payments_flagged AS (
  SELECT *, (order_id IS NULL OR customer_id IS NULL OR customer_unique_id IS NULL OR product_id IS NULL
             OR payment_type IS NULL OR value_type_payment IS NULL OR payment_installments IS NULL
             OR payment_sequential_per_type IS NULL OR product_category_name IS NULL) AS bad
  FROM payments_rows),
fato_payments AS (
  SELECT row_number() OVER (ORDER BY k1, k2 NULLS LAST) AS payments_id, order_id, customer_unique_id, customer_id,
         product_id, payment_type, value_type_payment, payment_installments, payment_sequential_per_type
  FROM payments_flagged WHERE NOT bad),
payments_null AS (
  SELECT row_number() OVER (ORDER BY k1, k2 NULLS LAST) AS payments_null_id, order_id, customer_id,
         customer_unique_id, product_id, payment_installments, payment_type, value_type_payment,
         product_category_name, payment_sequential_per_type
  FROM payments_flagged WHERE bad)
"""

DIMENSION_CTES = """
dim_products AS (
  SELECT product_id, product_category_name FROM p1
  WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL),
dim_orders AS (
  SELECT customer_id, order_purchase_timestamp FROM (
    SELECT customer_id,
           CAST(CASE WHEN regexp_full_match(order_purchase_timestamp,
                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP)
             AS order_purchase_timestamp
    FROM o1)
  WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
dim_customers AS (
  SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM c_raw
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
    AND customer_city IS NOT NULL AND customer_state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY _ord) = 1),
products_null AS (
  SELECT row_number() OVER (ORDER BY _ord) AS products_null_id, product_id,
         coalesce(product_category_name, 'Desconhecido') AS product_category_name
  FROM p_raw
  WHERE product_id IS NULL OR product_category_name IS NULL OR product_name_lenght IS NULL
     OR product_description_lenght IS NULL OR product_photos_qty IS NULL OR product_weight_g IS NULL
     OR product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL)
"""

#: All eight warehouse tables (and the unsplit fact rows) as DuckDB CTEs.
WAREHOUSE_SQL_PRELUDE = "WITH " + SOURCE_ORDER_SQL + "," + SALES_CTES + "," + PAYMENTS_CTES + "," + DIMENSION_CTES

FATO_SALES_SQL = WAREHOUSE_SQL_PRELUDE + "SELECT * FROM fato_sales"
SALES_NULL_SQL = WAREHOUSE_SQL_PRELUDE + "SELECT * FROM sales_null"
FATO_PAYMENTS_SQL = WAREHOUSE_SQL_PRELUDE + "SELECT * FROM fato_payments"
PAYMENTS_NULL_SQL = WAREHOUSE_SQL_PRELUDE + "SELECT * FROM payments_null"
