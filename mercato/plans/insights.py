"""Customer, payment, delivery and basket insights straight from the sources."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.parsing import parse_purchase_time
from mercato.operators.dedup import distinct_rows, keep_first
from mercato.plans import model
from mercato.plans.model import WAREHOUSE_SQL_PRELUDE
from mercato.plans.models import fit_for_scoring
from mercato.plans.orders import current_orders
from mercato.sources.tables import ORD, Sources

SUM_TYPE = "decimal(20,2)"


def _seconds_between(start: str, end: str):
    return F.expr(f"timestampdiff(SECOND, {start}, {end})")


def installments_distribution(src: Sources) -> DataFrame:
    """Payments, orders and value per (payment type, installments); nulls are groups.

    Distinct orders are counted by first reducing to one row per
    (type, installments, order), so no distinct-aggregate expansion is needed.
    """
    payments = distinct_rows(src.order_payments)
    per_order = payments.groupBy("payment_type", "payment_installments", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("payment_value").alias("_v")
    )
    return per_order.groupBy("payment_type", "payment_installments").agg(
        F.sum("_n").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_v").cast(SUM_TYPE).alias("paid_value"),
    )


def orders_with_purchase_time(src: Sources) -> DataFrame:
    """First row per order with its purchase text parsed (null when it does not parse)."""
    first = keep_first(src.shop_orders.select("order_id", "customer_id", "order_purchase_timestamp", ORD), ["order_id"])
    return first.select("order_id", "customer_id", parse_purchase_time("order_purchase_timestamp").alias("purchase_time"))


def payment_type_mix_by_month(src: Sources) -> DataFrame:
    """Share of paid value per payment type within each purchase month."""
    payments = distinct_rows(src.order_payments)
    times = orders_with_purchase_time(src).filter(F.col("purchase_time").isNotNull())
    dated = payments.join(times.select("order_id", "purchase_time"), "order_id", "inner")
    monthly = dated.groupBy(F.trunc(F.to_date("purchase_time"), "month").alias("purchase_month"), "payment_type").agg(
        F.sum("payment_value").cast(SUM_TYPE).alias("paid_value")
    )
    month_total = F.sum("paid_value").over(Window.partitionBy("purchase_month"))
    share = F.when(month_total != 0, F.col("paid_value").cast("double") / month_total.cast("double"))
    return monthly.select("purchase_month", "payment_type", "paid_value", share.alias("share"))


def orders_of_people(src: Sources) -> DataFrame:
    """Orders (first row per id, parsed time) with the person of their customer record (inner)."""
    people = keep_first(src.customers.select("customer_id", "customer_unique_id", ORD), ["customer_id"]).drop(ORD)
    return orders_with_purchase_time(src).join(people, "customer_id", "inner")


def repeat_customers(src: Sources) -> DataFrame:
    """People with at least two orders, their order count and first and last purchase."""
    per_person = orders_of_people(src).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchase_time").alias("first_purchase"),
        F.max("purchase_time").alias("last_purchase"),
    )
    return per_person.filter(F.col("orders") >= 2)


def customer_cohort_retention(src: Sources) -> DataFrame:
    """Monthly cohorts by first purchase and the share active in each later month."""
    orders = (
        orders_of_people(src)
        .filter(F.col("purchase_time").isNotNull() & F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", F.trunc(F.to_date("purchase_time"), "month").alias("month"))
    )
    active = orders.distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_unique_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("persons"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "persons",
        "cohort_size",
        (F.col("persons") / F.col("cohort_size")).alias("retention"),
    )


#: Products per order above which an order's pair enumeration is split into blocks.
PAIR_BLOCK = 256


def basket_product_pairs(src: Sources, min_orders: int = 2, block: int = PAIR_BLOCK) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Pruning first: a pair can only reach ``min_orders`` if both products
    do, so products in fewer orders are dropped before any pair is formed,
    and orders left with one product form none.  Pairs are then formed per
    (order, block pair): an order with k products is cut into ceil(k/block)
    hash chunks and each row is copied to the blocks that involve its chunk,
    so no task ever enumerates more than (2*block)^2 candidates of one order,
    however large that order is.  An order of ordinary size is one block and
    the plan is a plain self-join on the order.
    """
    baskets = src.order_items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= 2)
    chunks = F.ceil(F.col("_k") / F.lit(block)).cast("int")
    rows = (
        kept.join(sizes, "order_id")
        .withColumn("_chunks", chunks)
        .withColumn("_chunk", F.pmod(F.xxhash64("product_id"), F.col("_chunks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .select(
            "order_id",
            "product_id",
            "_chunk",
            F.least("_chunk", "_other").alias("_lo"),
            F.greatest("_chunk", "_other").alias("_hi"),
        )
    )
    a = rows.alias("a")
    b = rows.alias("b")
    cond = (
        (F.col("a.order_id") == F.col("b.order_id"))
        & (F.col("a._lo") == F.col("b._lo"))
        & (F.col("a._hi") == F.col("b._hi"))
        & (F.col("a.product_id") < F.col("b.product_id"))
        & ((F.col("a._lo") == F.col("a._hi")) | (F.col("a._chunk") != F.col("b._chunk")))
    )
    pairs = a.join(b, cond).select(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).filter(
        F.col("orders") >= min_orders
    )


def review_score_by_delivery_delay(src: Sources) -> DataFrame:
    """Review scores by days delivered after (positive) or before the promised date."""
    current = current_orders(src, "order_delivered_customer_date", "order_estimated_delivery_date").filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    delays = current.select(
        "order_id",
        F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")).alias(
            "delay_days"
        ),
    )
    reviews = src.order_reviews.filter(F.col("review_score").isNotNull()).select("order_id", "review_score")
    return (
        reviews.join(delays, "order_id", "inner")
        .groupBy("delay_days")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
        )
    )


def delivery_time_by_state(src: Sources) -> DataFrame:
    """Delivered orders, mean days to deliver and late share per customer state."""
    columns = ("customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    current = current_orders(src, *columns).select(
        "order_id",
        "customer_id",
        parse_purchase_time("order_purchase_timestamp").alias("purchase_time"),
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    delivered = current.filter(F.col("order_delivered_customer_date").isNotNull() & F.col("purchase_time").isNotNull())
    states = keep_first(src.customers.select("customer_id", "customer_state", ORD), ["customer_id"]).drop(ORD)
    rows = delivered.join(states, "customer_id", "left")
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(_seconds_between("purchase_time", "order_delivered_customer_date") / 86400.0).alias(
            "avg_delivery_days"
        ),
        F.avg(F.when(late, 1.0).otherwise(0.0)).alias("late_share"),
    )


def review_answer_time_by_month(src: Sources) -> DataFrame:
    """Survey answer speed and comment share per month the survey was sent."""
    commented = F.coalesce(F.col("review_comment_message").rlike(r"(?U)\S"), F.lit(False)).alias("commented")
    narrow = src.order_reviews.select("review_id", "review_creation_date", "review_answer_timestamp", commented, ORD)
    first, commented = keep_first(narrow, ["review_id"]), F.col("commented")
    return first.groupBy(F.trunc(F.to_date("review_creation_date"), "month").alias("creation_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(_seconds_between("review_creation_date", "review_answer_timestamp") / 3600.0).alias("avg_answer_hours"),
        F.avg(F.when(commented, 1.0).otherwise(0.0)).alias("commented_share"),
    )


def moved_customers(src: Sources) -> DataFrame:
    """People whose records carry two or more distinct addresses (nulls count as values)."""
    customers = src.customers
    records = (
        customers.groupBy("customer_unique_id", "customer_id")
        .count()
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    addresses = (
        customers.groupBy("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
        .count()
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("addresses"))
        .filter(F.col("addresses") >= 2)
    )
    return addresses.join(records, "customer_unique_id").select("customer_unique_id", "records", "addresses")


def customer_rfm_segments(src: Sources, k: int = 4, seed: int = 7) -> DataFrame:
    """Recency, frequency and monetary value per person, scored in quintiles and clustered.

    Quintile cut points come from ``approxQuantile`` (a bounded sketch, four
    numbers per measure) and the clusters from distributed k-means over the
    three scores, so no step gathers the people in one place.
    """

    sales = model.sales_clean(src)
    per_order = sales.groupBy("customer_unique_id", "order_id", "customer_id").agg(F.max("paid_value").alias("_paid"))
    times = orders_with_purchase_time(src).select("order_id", "purchase_time")
    rows = model.materialize(per_order.join(times, "order_id", "left"))
    latest = rows.agg(F.max("purchase_time")).first()[0]
    people = rows.groupBy("customer_unique_id").agg(
        F.max("purchase_time").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_paid").cast(SUM_TYPE).alias("monetary"),
    )
    people = people.withColumn("recency_days", F.datediff(F.to_date(F.lit(latest)), F.to_date("_last"))).drop("_last")
    scored = people = model.materialize(people)
    measures = {"recency_days": False, "frequency": True, "monetary": True}
    quintiles = people.approxQuantile(list(measures), [0.2, 0.4, 0.6, 0.8], 0.01)
    for (measure, higher_is_better), cuts in zip(measures.items(), quintiles, strict=True):
        score = F.lit(1)
        for cut in cuts:
            score = score + F.when(F.col(measure).cast("double") > F.lit(float(cut)), 1).otherwise(0)
        if not higher_is_better:
            score = F.lit(6) - score
        scored = scored.withColumn(measure[0] + "_score", score.cast("int"))
    scored = scored.fillna({"r_score": 1})
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r_score", "f_score", "m_score"], outputCol="_features"),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
        ]
    )
    return fit_for_scoring(pipeline, scored).transform(scored).select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.col("segment").cast("int").alias("segment"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_PARSED = """CAST(CASE WHEN regexp_full_match(order_purchase_timestamp,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP)"""

INSTALLMENTS_DISTRIBUTION_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """
SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid_value
FROM pay1 GROUP BY payment_type, payment_installments
"""
)

PAYMENT_TYPE_MIX_BY_MONTH_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + f""",
t AS (SELECT order_id, {_PARSED} AS ts FROM o1),
m AS (SELECT CAST(date_trunc('month', t.ts) AS DATE) AS purchase_month, p.payment_type,
             CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS paid_value
      FROM pay1 p JOIN t ON t.order_id = p.order_id WHERE t.ts IS NOT NULL GROUP BY 1, 2)
SELECT purchase_month, payment_type, paid_value,
       CASE WHEN sum(paid_value) OVER (PARTITION BY purchase_month) <> 0
            THEN CAST(paid_value AS DOUBLE) / CAST(sum(paid_value) OVER (PARTITION BY purchase_month) AS DOUBLE)
       END AS share
FROM m
"""
)

_ORDERS_OF_PEOPLE = f""",
op AS (SELECT o1.order_id, c1.customer_unique_id, {_PARSED} AS ts FROM o1 JOIN c1 ON c1.customer_id = o1.customer_id)"""

REPEAT_CUSTOMERS_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + _ORDERS_OF_PEOPLE
    + """
SELECT customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, min(ts) AS first_purchase,
       max(ts) AS last_purchase
FROM op GROUP BY customer_unique_id HAVING count(DISTINCT order_id) >= 2
"""
)

CUSTOMER_COHORT_RETENTION_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + _ORDERS_OF_PEOPLE
    + """,
act AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', ts) AS DATE) AS m FROM op
        WHERE ts IS NOT NULL AND customer_unique_id IS NOT NULL),
coh AS (SELECT customer_unique_id, min(m) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
cnt AS (SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, act.m) AS INTEGER) AS month_offset,
               count(*) AS persons
        FROM act JOIN coh USING (customer_unique_id) GROUP BY 1, 2)
SELECT cnt.cohort_month, month_offset, CAST(persons AS BIGINT) AS persons, CAST(cohort_size AS BIGINT) AS cohort_size,
       persons / cohort_size AS retention
FROM cnt JOIN sizes USING (cohort_month)
"""
)

BASKET_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = """
WITH o_raw AS (SELECT *, row_number() OVER () AS _ord FROM shop_orders),
cur AS (SELECT * FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1),
d AS (SELECT order_id, CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                     CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days
      FROM cur WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT delay_days, CAST(count(*) AS BIGINT) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM order_reviews r JOIN d ON d.order_id = r.order_id WHERE r.review_score IS NOT NULL GROUP BY delay_days
"""

DELIVERY_TIME_BY_STATE_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + f""",
cur AS (SELECT * FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1),
dl AS (SELECT cur.order_id, c1.customer_state, {_PARSED} AS ts, order_delivered_customer_date AS dd,
              order_estimated_delivery_date AS ed
       FROM cur LEFT JOIN c1 ON c1.customer_id = cur.customer_id)
SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
       avg(date_diff('second', ts, dd) / 86400.0) AS avg_delivery_days,
       avg(CASE WHEN CAST(dd AS DATE) > CAST(ed AS DATE) THEN 1.0 ELSE 0.0 END) AS late_share
FROM dl WHERE dd IS NOT NULL AND ts IS NOT NULL GROUP BY customer_state
"""
)

REVIEW_ANSWER_TIME_BY_MONTH_SQL = """
WITH r_raw AS (SELECT *, row_number() OVER () AS _ord FROM order_reviews),
r1 AS (SELECT * FROM r_raw QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _ord) = 1)
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS creation_month, CAST(count(*) AS BIGINT) AS reviews,
       avg(date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0) AS avg_answer_hours,
       avg(CASE WHEN regexp_matches(review_comment_message, '[^\\s]') THEN 1.0 ELSE 0.0 END) AS commented_share
FROM r1 GROUP BY 1
"""

MOVED_CUSTOMERS_SQL = """
WITH a AS (SELECT customer_unique_id, count(*) AS addresses FROM
           (SELECT DISTINCT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customers)
           GROUP BY 1),
r AS (SELECT customer_unique_id, count(DISTINCT customer_id) AS records FROM customers GROUP BY 1)
SELECT a.customer_unique_id, CAST(r.records AS BIGINT) AS records, CAST(a.addresses AS BIGINT) AS addresses
FROM a JOIN r ON r.customer_unique_id IS NOT DISTINCT FROM a.customer_unique_id WHERE a.addresses >= 2
"""
