"""Approximate and sampled answers for quick analysis at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.dedup import keep_first
from mercato.plans.warehouse import Warehouse
from mercato.sources.tables import ORD, Sources


def approx_distinct_buyers_by_state(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per customer state (HyperLogLog++, ``rsd`` relative error).

    Each task keeps one fixed-size sketch per state, so a state holding a
    large share of customers costs no more memory than a small one.
    """
    return src.customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers")
    )


def approx_line_revenue_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of (order, product) revenue per category.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns values that occur in the group, with rank error 1/``accuracy``.
    """
    pairs = wh.sales.groupBy("order_id", "product_id").agg(F.max("price_total").alias("price_total"))
    rows = pairs.join(wh.dim_products, "product_id", "left")
    q = F.percentile_approx("price_total", [0.5, 0.9], accuracy)
    return rows.groupBy("product_category_name").agg(q.alias("_q")).select(
        "product_category_name",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
    )


def approx_top_products(src: Sources, k: int = 20) -> DataFrame:
    """The ``k`` products with most order lines, with their line counts.

    Counted exactly: per-product counting is a partial aggregate (each task
    holds one counter per product it sees), and the top ``k`` is a
    take-ordered over those counts, so the exact answer costs no more than a
    sketch and needs no error allowance.
    """
    lines = src.order_items.filter(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k)


def sample_orders_by_state(src: Sources, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of distinct orders, each drawn with probability ``fraction``, with its state.

    The draw is a hash of the order id and the seed, so it is independent per
    order, the same in every stratum, and identical when a lost task is
    recomputed (a random draw would change on retry).
    """
    orders = keep_first(src.shop_orders.select("order_id", "customer_id", ORD), ["order_id"]).drop(ORD)
    states = keep_first(src.customers.select("customer_id", "customer_state", ORD), ["customer_id"]).drop(ORD)
    population = orders.join(states, "customer_id", "left")
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(buckets)) < F.lit(int(fraction * buckets))
    return population.filter(draw).select("customer_state", "order_id")
