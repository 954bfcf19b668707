"""Sales analytics over the star schema, without double counting.

Both facts repeat their measures: ``fato_sales`` repeats an order's paid
value on every (product, review) row and a line group's totals on every
review row; ``fato_payments`` repeats a payment group on every product of the
order.  A plain ``SUM`` over either is wrong, so every metric is counted once
per its own grain inside each output group:

=========================  ==============  ======================  =========
metric                     fact            once per                aggregate
=========================  ==============  ======================  =========
units, price, freight      fato_sales      (order, product)        sum
orders, paid_value         fato_sales      order                   count/sum
avg_score                  fato_sales      (order, review)         mean
avg_installments           fato_payments   (order, payment type)   mean
=========================  ==============  ======================  =========

Each grain is reached with a chain of aggregations (group key + order +
product, then group key + order, then group key).  Every step has a map-side
partial aggregate, and the order id stays in the key until the last step, so
a perspective value holding a large share of the rows (one state has ~40% of
customers) is never gathered into one task before it has been reduced to
one row per order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.model import WAREHOUSE_SQL_PRELUDE
from mercato.plans.warehouse import Warehouse

SUM_TYPE = "decimal(20,2)"

#: The brief's seven perspectives, as output column names.
PERSPECTIVES = (
    "customer_unique_id",
    "product_id",
    "product_category_name",
    "customer_state",
    "purchase_date",
    "purchase_month",
    "purchase_hour",
    "payment_type",
)
TIME_PERSPECTIVES = ("purchase_date", "purchase_month", "purchase_hour")

SALES_METRICS = ("orders", "units", "price_total", "freight_total", "paid_value", "avg_score")
PAYMENT_METRICS = ("avg_installments",)
ALL_METRICS = ("orders", "units", "price_total", "freight_total", "paid_value", "avg_installments", "avg_score")

_PRODUCT_GRAIN = ("orders", "units", "price_total", "freight_total", "paid_value")


def _time_column(name: str) -> Column:
    ts = F.col("order_purchase_timestamp")
    if name == "purchase_date":
        return F.to_date(ts)
    if name == "purchase_month":
        return F.trunc(F.to_date(ts), "month")
    return F.hour(ts)


def with_perspectives(fact: DataFrame, wh: Warehouse, by: Sequence[str], payments_fact: bool = False) -> DataFrame:
    """Attach the requested perspective columns to fact rows by dimension lookups.

    Lookups are left joins, so a fact row without a dimension match lands in a
    null group instead of disappearing.  ``payment_type`` reaches the sales
    fact through the distinct (order, type) pairs of the payments fact: an
    order paid two ways counts under both types.
    """
    df = fact
    if "product_category_name" in by:
        # Dealt out by order next, as every metric needs; grouped where the join leaves
        # them, the lines of a best seller would have to stay in one task.
        df = df.join(wh.dim_products, "product_id", "left").repartition("order_id")
    if "customer_state" in by:
        df = df.join(wh.dim_customers.select("customer_unique_id", "customer_state"), "customer_unique_id", "left")
    times = [t for t in TIME_PERSPECTIVES if t in by]
    if times:
        df = df.join(wh.dim_orders, "customer_id", "left")
        df = df.select("*", *[_time_column(t).alias(t) for t in times]).drop("order_purchase_timestamp")
    if "payment_type" in by and not payments_fact:
        types = wh.payments.select("order_id", "payment_type").distinct()
        df = df.join(types, "order_id", "left")
    return df


def _keys(*groups: Sequence[str]) -> list[str]:
    out: list[str] = []
    for g in groups:
        for c in g:
            if c not in out:
                out.append(c)
    return out


def _outer_join(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Full outer join on ``by`` where null keys match null keys."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in by]
    joined = left.join(renamed, cond, "full")
    rest = [c for c in joined.columns if c not in by and not c.startswith("_r_")]
    return joined.select(*[F.coalesce(left[c], renamed[f"_r_{c}"]).alias(c) for c in by], *rest)


def sales_part(rows: DataFrame, by: Sequence[str], metrics: Sequence[str]) -> DataFrame | None:
    """Sales-fact metrics per ``by`` group, each once per its grain."""
    out = None
    if any(m in metrics for m in _PRODUCT_GRAIN):
        per_product = rows.groupBy(*_keys(by, ["order_id", "product_id"])).agg(
            F.max("itens_per_order").alias("_u"),
            F.max("price_total").alias("_p"),
            F.max("freight_total").alias("_f"),
            F.max("paid_value").alias("_paid"),
        )
        per_order = per_product.groupBy(*_keys(by, ["order_id"])).agg(
            F.sum("_u").alias("_u"), F.sum("_p").alias("_p"), F.sum("_f").alias("_f"), F.max("_paid").alias("_paid")
        )
        out = per_order.groupBy(*by).agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_u").cast("bigint").alias("units"),
            F.sum("_p").cast(SUM_TYPE).alias("price_total"),
            F.sum("_f").cast(SUM_TYPE).alias("freight_total"),
            F.sum("_paid").cast(SUM_TYPE).alias("paid_value"),
        )
    if "avg_score" in metrics:
        per_review = rows.groupBy(*_keys(by, ["order_id", "review_id"])).agg(F.max("review_score").alias("_s"))
        score = per_review.groupBy(*by).agg(F.avg("_s").alias("avg_score"))
        out = score if out is None else _outer_join(out, score, by)
    return out


def payments_part(rows: DataFrame, by: Sequence[str], metrics: Sequence[str] = ("avg_installments",)) -> DataFrame:
    """Mean installments and paid value per ``by`` group, once per (order, payment type)."""
    per_type = rows.groupBy(*_keys(by, ["order_id", "payment_type"])).agg(
        F.max("payment_installments").alias("_i"), F.max("value_type_payment").alias("_v")
    )
    made = {"avg_installments": F.avg("_i"), "paid_value": F.sum("_v").cast(SUM_TYPE)}
    return per_type.groupBy(*by).agg(*[made[m].alias(m) for m in metrics])


def sales_metrics(wh: Warehouse, by: Sequence[str], metrics: Sequence[str] = ALL_METRICS) -> DataFrame:
    """Any of the metrics by any mix of the perspectives.

    One row per group present in either fact; metrics of a fact with no rows
    in the group are null.  Groups of different values are not additive: an
    order spanning two categories counts in both.
    """
    by = list(by)
    unknown = [b for b in by if b not in PERSPECTIVES]
    if unknown:
        raise ValueError(f"unknown perspectives {unknown}; choose from {PERSPECTIVES}")
    bad = [m for m in metrics if m not in ALL_METRICS]
    if bad:
        raise ValueError(f"unknown metrics {bad}; choose from {ALL_METRICS}")
    keys = by or ["_all"]
    sales = with_perspectives(wh.sales, wh, by)
    payments = with_perspectives(wh.payments, wh, by, payments_fact=True)
    if not by:
        sales = sales.withColumn("_all", F.lit(0))
        payments = payments.withColumn("_all", F.lit(0))
    # An order's paid value covers all its payments; by payment type, each payment counts under its own.
    of_payments = [m for m in metrics if m == "avg_installments" or (m == "paid_value" and "payment_type" in by)]
    result = sales_part(sales, keys, [m for m in metrics if m not in of_payments])
    if of_payments:
        paid = payments_part(payments, keys, of_payments)
        result = paid if result is None else _outer_join(result.drop(*of_payments), paid, keys)
    ordered = [m for m in ALL_METRICS if m in metrics]
    return result.select(*by, *ordered)


# ---------------------------------------------------------------------------
# The brief's questions, one per perspective


def sales_by(wh: Warehouse, perspective: str) -> DataFrame:
    return sales_metrics(wh, [perspective], ALL_METRICS)


def category_orders_units_revenue(wh: Warehouse) -> DataFrame:
    """Orders, units, revenue and freight per category, once per (order, product)."""
    rows = with_perspectives(wh.sales, wh, ["product_category_name"])
    return sales_part(rows, ["product_category_name"], ["orders", "units", "price_total", "freight_total"]).select(
        "product_category_name", "orders", "units", "price_total", "freight_total"
    )


def sales_by_payment_type(wh: Warehouse) -> DataFrame:
    """Orders, payments, paid value and mean installments per payment type."""
    per = wh.payments.groupBy("payment_type", "order_id").agg(
        F.max("payment_sequential_per_type").alias("_n"),
        F.max("value_type_payment").alias("_v"),
        F.max("payment_installments").alias("_i"),
    )
    return per.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_n").cast("bigint").alias("payments"),
        F.sum("_v").cast(SUM_TYPE).alias("paid_value"),
        F.avg("_i").alias("avg_installments"),
    )


def sales_state_category_rollup(wh: Warehouse) -> DataFrame:
    """State x category rows, state subtotals and a grand total, each counted once per grain.

    The per-(state, category, order, product) grain is reduced once; one
    ``groupingSets`` pass then yields per-order sums at all three levels,
    so an order spanning two categories counts once in its state subtotal.
    """
    rows = with_perspectives(wh.sales, wh, ["customer_state", "product_category_name"])
    base = rows.groupBy("customer_state", "product_category_name", "order_id", "product_id").agg(
        F.max("itens_per_order").alias("_u"),
        F.max("price_total").alias("_p"),
        F.max("freight_total").alias("_f"),
        F.max("paid_value").alias("_paid"),
    )
    sets = [
        ["customer_state", "product_category_name", "order_id"],
        ["customer_state", "order_id"],
        ["order_id"],
    ]
    per_order = base.groupingSets(sets, "customer_state", "product_category_name", "order_id").agg(
        F.sum("_u").alias("_u"),
        F.sum("_p").alias("_p"),
        F.sum("_f").alias("_f"),
        F.max("_paid").alias("_paid"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "state_category").when(F.col("_gid") == 2, "state").otherwise("all")
    return (
        per_order.groupBy("_gid", "customer_state", "product_category_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_u").cast("bigint").alias("units"),
            F.sum("_p").cast(SUM_TYPE).alias("price_total"),
            F.sum("_f").cast(SUM_TYPE).alias("freight_total"),
            F.sum("_paid").cast(SUM_TYPE).alias("paid_value"),
        )
        .select(
            level.alias("level"),
            "customer_state",
            "product_category_name",
            "orders",
            "units",
            "price_total",
            "freight_total",
            "paid_value",
        )
    )


def fact_paid_value_check(wh: Warehouse) -> DataFrame:
    """Paid value once per order against the plain sum over the sales fact's rows."""
    per_order = wh.sales.groupBy("order_id").agg(
        F.max("paid_value").alias("_once"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("paid_value").alias("_plain"),
    )
    return per_order.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_once").cast(SUM_TYPE).alias("paid_value_once"),
        F.sum("_plain").cast(SUM_TYPE).alias("paid_value_plain"),
    )


# ---------------------------------------------------------------------------
# Rankings and trends over the sales fact


def _product_revenue(wh: Warehouse) -> DataFrame:
    per_pair = wh.sales.groupBy("order_id", "product_id").agg(
        F.max("price_total").alias("_p"), F.max("itens_per_order").alias("_u")
    )
    return per_pair.groupBy("product_id").agg(
        F.sum("_p").cast(SUM_TYPE).alias("revenue"), F.sum("_u").cast("bigint").alias("units")
    )


def top_products_by_category(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue in each category (ties: lower product id).

    ``row_number() <= k`` plans as a window group limit with a partial step
    before the shuffle, so each map task sends at most ``k`` rows per category
    and a category holding a large share of products never lands whole in
    one task.
    """
    per_product = _product_revenue(wh).join(wh.dim_products, "product_id", "left")
    w = Window.partitionBy("product_category_name").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("product_category_name", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "units")
    )


def top_customers_by_paid_value(wh: Warehouse, k: int = 100) -> DataFrame:
    """The ``k`` people who paid most, each order counted once."""
    per_order = wh.sales.groupBy("customer_unique_id", "order_id").agg(F.max("paid_value").alias("_paid"))
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.sum("_paid").cast(SUM_TYPE).alias("paid_value"), F.count(F.lit(1)).alias("orders")
    )
    order = [F.col("paid_value").desc(), F.col("customer_unique_id").asc()]
    top = per_person.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_unique_id",
        "paid_value",
        "orders",
    )


def _orders_with_time(wh: Warehouse) -> DataFrame:
    """(order_id, customer_id, paid_value) once per order, with the purchase time (inner)."""
    per_order = wh.sales.groupBy("order_id", "customer_id").agg(F.max("paid_value").alias("paid_value"))
    return per_order.join(wh.dim_orders, "customer_id", "inner")


def daily_paid_running_total(wh: Warehouse) -> DataFrame:
    """Paid value per purchase date and its running total since the first date.

    The running sum is a window over one row per date, a table bounded by the
    calendar span of the data, not by its volume.
    """
    dated = _orders_with_time(wh).withColumn("purchase_date", F.to_date("order_purchase_timestamp"))
    per_date_order = dated.groupBy("purchase_date", "order_id").agg(F.max("paid_value").alias("_paid"))
    daily = per_date_order.groupBy("purchase_date").agg(F.sum("_paid").cast(SUM_TYPE).alias("paid_value"))
    running = Window.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "purchase_date", "paid_value", F.sum("paid_value").over(running).cast(SUM_TYPE).alias("running_paid_value")
    )


def category_month_growth(wh: Warehouse) -> DataFrame:
    """Monthly revenue per category, the previous calendar month's, and the growth."""
    rows = wh.sales.join(wh.dim_products, "product_id", "left").join(wh.dim_orders, "customer_id", "inner")
    rows = rows.withColumn("purchase_month", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
    per_pair = rows.groupBy("product_category_name", "purchase_month", "order_id", "product_id").agg(
        F.max("price_total").alias("_p")
    )
    monthly = per_pair.groupBy("product_category_name", "purchase_month").agg(
        F.sum("_p").cast(SUM_TYPE).alias("revenue")
    )
    prev = monthly.select(
        F.col("product_category_name").alias("_cat"),
        F.add_months("purchase_month", 1).alias("_month"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = monthly.join(
        prev,
        monthly["product_category_name"].eqNullSafe(prev["_cat"]) & (monthly["purchase_month"] == prev["_month"]),
        "left",
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1,
    )
    return joined.select("product_category_name", "purchase_month", "revenue", "prev_revenue", growth.alias("growth"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.  Built on the warehouse CTEs.

#: DuckDB lookup and expression per perspective: (join clause, group expression).
_PERSPECTIVE_SQL = {
    "customer_unique_id": ("", "f.customer_unique_id"),
    "product_id": ("", "f.product_id"),
    "product_category_name": (
        "LEFT JOIN dim_products d ON d.product_id = f.product_id",
        "d.product_category_name",
    ),
    "customer_state": (
        "LEFT JOIN dim_customers d ON d.customer_unique_id = f.customer_unique_id",
        "d.customer_state",
    ),
    "purchase_date": (
        "LEFT JOIN dim_orders d ON d.customer_id = f.customer_id",
        "CAST(d.order_purchase_timestamp AS DATE)",
    ),
    "purchase_month": (
        "LEFT JOIN dim_orders d ON d.customer_id = f.customer_id",
        "CAST(date_trunc('month', d.order_purchase_timestamp) AS DATE)",
    ),
    "purchase_hour": (
        "LEFT JOIN dim_orders d ON d.customer_id = f.customer_id",
        "CAST(hour(d.order_purchase_timestamp) AS INTEGER)",
    ),
}


def _sales_by_sql(perspective: str) -> str:
    join, expr = _PERSPECTIVE_SQL[perspective]
    return (
        WAREHOUSE_SQL_PRELUDE
        + f""",
s AS (SELECT f.*, {expr} AS g FROM fato_sales f {join}),
p AS (SELECT f.*, {expr} AS g FROM fato_payments f {join}),
pp AS (SELECT g, order_id, product_id, max(itens_per_order) AS u, max(price_total) AS pt,
              max(freight_total) AS ft, max(paid_value) AS paid FROM s GROUP BY g, order_id, product_id),
po AS (SELECT g, order_id, sum(u) AS u, sum(pt) AS pt, sum(ft) AS ft, max(paid) AS paid FROM pp GROUP BY g, order_id),
a AS (SELECT g, count(*) AS orders, sum(u) AS units, sum(pt) AS price_total, sum(ft) AS freight_total,
             sum(paid) AS paid_value FROM po GROUP BY g),
sc AS (SELECT g, avg(score) AS avg_score FROM
        (SELECT g, order_id, review_id, max(review_score) AS score FROM s GROUP BY g, order_id, review_id) GROUP BY g),
ins AS (SELECT g, avg(i) AS avg_installments FROM
        (SELECT g, order_id, payment_type, max(payment_installments) AS i FROM p GROUP BY g, order_id, payment_type)
        GROUP BY g),
sa AS (SELECT a.*, sc.avg_score FROM a JOIN sc ON a.g IS NOT DISTINCT FROM sc.g)
SELECT coalesce(sa.g, ins.g) AS {perspective}, CAST(orders AS BIGINT) AS orders, CAST(units AS BIGINT) AS units,
       CAST(price_total AS DECIMAL(20,2)) AS price_total, CAST(freight_total AS DECIMAL(20,2)) AS freight_total,
       CAST(paid_value AS DECIMAL(20,2)) AS paid_value, avg_installments, avg_score
FROM sa FULL JOIN ins ON sa.g IS NOT DISTINCT FROM ins.g
"""
    )


SALES_BY_CUSTOMER_SQL = _sales_by_sql("customer_unique_id")
SALES_BY_PRODUCT_SQL = _sales_by_sql("product_id")
SALES_BY_CATEGORY_SQL = _sales_by_sql("product_category_name")
SALES_BY_STATE_SQL = _sales_by_sql("customer_state")
SALES_BY_PURCHASE_DATE_SQL = _sales_by_sql("purchase_date")
SALES_BY_PURCHASE_MONTH_SQL = _sales_by_sql("purchase_month")
SALES_BY_PURCHASE_HOUR_SQL = _sales_by_sql("purchase_hour")

CATEGORY_ORDERS_UNITS_REVENUE_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
pp AS (SELECT d.product_category_name AS g, f.order_id, f.product_id, max(itens_per_order) AS u,
              max(price_total) AS pt, max(freight_total) AS ft
       FROM fato_sales f LEFT JOIN dim_products d ON d.product_id = f.product_id
       GROUP BY d.product_category_name, f.order_id, f.product_id)
SELECT g AS product_category_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(u) AS BIGINT) AS units,
       CAST(sum(pt) AS DECIMAL(20,2)) AS price_total, CAST(sum(ft) AS DECIMAL(20,2)) AS freight_total
FROM pp GROUP BY g
"""
)

SALES_BY_PAYMENT_TYPE_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
per AS (SELECT payment_type, order_id, max(payment_sequential_per_type) AS n, max(value_type_payment) AS v,
               max(payment_installments) AS i FROM fato_payments GROUP BY payment_type, order_id)
SELECT payment_type, CAST(count(*) AS BIGINT) AS orders, CAST(sum(n) AS BIGINT) AS payments,
       CAST(sum(v) AS DECIMAL(20,2)) AS paid_value, avg(i) AS avg_installments
FROM per GROUP BY payment_type
"""
)

SALES_STATE_CATEGORY_ROLLUP_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
s AS (SELECT dc.customer_state, dp.product_category_name, f.* FROM fato_sales f
      LEFT JOIN dim_products dp ON dp.product_id = f.product_id
      LEFT JOIN dim_customers dc ON dc.customer_unique_id = f.customer_unique_id),
pp AS (SELECT customer_state, product_category_name, order_id, product_id, max(itens_per_order) AS u,
              max(price_total) AS pt, max(freight_total) AS ft, max(paid_value) AS paid
       FROM s GROUP BY ALL),
lvl AS (
  SELECT 'state_category' AS level, customer_state, product_category_name, order_id, sum(u) u, sum(pt) pt,
         sum(ft) ft, max(paid) paid FROM pp GROUP BY customer_state, product_category_name, order_id
  UNION ALL
  SELECT 'state', customer_state, NULL, order_id, sum(u), sum(pt), sum(ft), max(paid) FROM pp
  GROUP BY customer_state, order_id
  UNION ALL
  SELECT 'all', NULL, NULL, order_id, sum(u), sum(pt), sum(ft), max(paid) FROM pp GROUP BY order_id)
SELECT level, customer_state, product_category_name, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(u) AS BIGINT) AS units, CAST(sum(pt) AS DECIMAL(20,2)) AS price_total,
       CAST(sum(ft) AS DECIMAL(20,2)) AS freight_total, CAST(sum(paid) AS DECIMAL(20,2)) AS paid_value
FROM lvl GROUP BY level, customer_state, product_category_name
"""
)

FACT_PAID_VALUE_CHECK_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
per AS (SELECT order_id, max(paid_value) AS once, count(*) AS n, sum(paid_value) AS plain
        FROM fato_sales GROUP BY order_id)
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(once) AS DECIMAL(20,2)) AS paid_value_once, CAST(sum(plain) AS DECIMAL(20,2)) AS paid_value_plain
FROM per
"""
)

TOP_PRODUCTS_BY_CATEGORY_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
pair AS (SELECT order_id, product_id, max(price_total) AS pt, max(itens_per_order) AS u
         FROM fato_sales GROUP BY order_id, product_id),
prod AS (SELECT product_id, CAST(sum(pt) AS DECIMAL(20,2)) AS revenue, CAST(sum(u) AS BIGINT) AS units
         FROM pair GROUP BY product_id),
ranked AS (SELECT d.product_category_name, CAST(row_number() OVER (PARTITION BY d.product_category_name
                  ORDER BY revenue DESC, p.product_id) AS INTEGER) AS rank, p.product_id, revenue, units
           FROM prod p LEFT JOIN dim_products d ON d.product_id = p.product_id)
SELECT * FROM ranked WHERE rank <= 10
"""
)

TOP_CUSTOMERS_BY_PAID_VALUE_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
per_order AS (SELECT customer_unique_id, order_id, max(paid_value) AS paid FROM fato_sales
              GROUP BY customer_unique_id, order_id),
person AS (SELECT customer_unique_id, CAST(sum(paid) AS DECIMAL(20,2)) AS paid_value,
                  CAST(count(*) AS BIGINT) AS orders FROM per_order GROUP BY customer_unique_id)
SELECT CAST(row_number() OVER (ORDER BY paid_value DESC, customer_unique_id) AS INTEGER) AS rank,
       customer_unique_id, paid_value, orders
FROM person ORDER BY paid_value DESC, customer_unique_id LIMIT 100
"""
)

DAILY_PAID_RUNNING_TOTAL_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
per_order AS (SELECT order_id, customer_id, max(paid_value) AS paid FROM fato_sales GROUP BY order_id, customer_id),
dated AS (SELECT CAST(d.order_purchase_timestamp AS DATE) AS purchase_date, p.order_id, max(p.paid) AS paid
          FROM per_order p JOIN dim_orders d ON d.customer_id = p.customer_id GROUP BY 1, 2),
daily AS (SELECT purchase_date, CAST(sum(paid) AS DECIMAL(20,2)) AS paid_value FROM dated GROUP BY purchase_date)
SELECT purchase_date, paid_value,
       CAST(sum(paid_value) OVER (ORDER BY purchase_date) AS DECIMAL(20,2)) AS running_paid_value
FROM daily
"""
)

CATEGORY_MONTH_GROWTH_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
rows AS (SELECT dp.product_category_name, CAST(date_trunc('month', d.order_purchase_timestamp) AS DATE) AS m,
                f.order_id, f.product_id, max(f.price_total) AS pt
         FROM fato_sales f LEFT JOIN dim_products dp ON dp.product_id = f.product_id
         JOIN dim_orders d ON d.customer_id = f.customer_id GROUP BY 1, 2, 3, 4),
monthly AS (SELECT product_category_name, m, CAST(sum(pt) AS DECIMAL(20,2)) AS revenue FROM rows GROUP BY 1, 2)
SELECT a.product_category_name, a.m AS purchase_month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM monthly a LEFT JOIN monthly b
  ON b.product_category_name IS NOT DISTINCT FROM a.product_category_name
 AND b.m = CAST(a.m - INTERVAL 1 MONTH AS DATE)
"""
)

SALES_METRICS_STATE_BY_PAYMENT_TYPE_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
types AS (SELECT DISTINCT order_id, payment_type FROM fato_payments),
s AS (SELECT f.*, d.customer_state AS g1, t.payment_type AS g2 FROM fato_sales f
      LEFT JOIN dim_customers d ON d.customer_unique_id = f.customer_unique_id
      LEFT JOIN types t ON t.order_id = f.order_id),
p AS (SELECT f.*, d.customer_state AS g1, f.payment_type AS g2 FROM fato_payments f
      LEFT JOIN dim_customers d ON d.customer_unique_id = f.customer_unique_id),
pp AS (SELECT g1, g2, order_id, product_id, max(itens_per_order) AS u, max(price_total) AS pt,
              max(freight_total) AS ft, max(paid_value) AS paid FROM s GROUP BY g1, g2, order_id, product_id),
po AS (SELECT g1, g2, order_id, sum(u) AS u, sum(pt) AS pt, sum(ft) AS ft, max(paid) AS paid
       FROM pp GROUP BY g1, g2, order_id),
a AS (SELECT g1, g2, count(*) AS orders, sum(u) AS units, sum(pt) AS price_total, sum(ft) AS freight_total,
             sum(paid) AS order_paid FROM po GROUP BY g1, g2),
sc AS (SELECT g1, g2, avg(score) AS avg_score FROM
        (SELECT g1, g2, order_id, review_id, max(review_score) AS score FROM s GROUP BY g1, g2, order_id, review_id)
       GROUP BY g1, g2),
ins AS (SELECT g1, g2, avg(i) AS avg_installments, sum(v) AS paid_value FROM
         (SELECT g1, g2, order_id, max(payment_installments) AS i, max(value_type_payment) AS v FROM p GROUP BY g1, g2, order_id)
        GROUP BY g1, g2),
sa AS (SELECT a.*, sc.avg_score FROM a JOIN sc ON a.g1 IS NOT DISTINCT FROM sc.g1 AND a.g2 IS NOT DISTINCT FROM sc.g2)
SELECT coalesce(sa.g1, ins.g1) AS customer_state, coalesce(sa.g2, ins.g2) AS payment_type,
       CAST(orders AS BIGINT) AS orders, CAST(units AS BIGINT) AS units,
       CAST(price_total AS DECIMAL(20,2)) AS price_total, CAST(freight_total AS DECIMAL(20,2)) AS freight_total,
       CAST(paid_value AS DECIMAL(20,2)) AS paid_value, avg_installments, avg_score
FROM sa FULL JOIN ins ON sa.g1 IS NOT DISTINCT FROM ins.g1 AND sa.g2 IS NOT DISTINCT FROM ins.g2
"""
)
