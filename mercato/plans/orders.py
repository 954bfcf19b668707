"""Order-level queries: current state, conformance, status subsets, lookups."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.parsing import is_unparseable, parse_purchase_time
from mercato.operators.dedup import keep_last
from mercato.operators.ordered_scan import running_max_before
from mercato.schemas import SOURCE_SCHEMAS
from mercato.sources.catalog import WarehouseTarget, commit_version, create_database
from mercato.sources.tables import ORD, Sources

#: The four statuses the order-subset split stores separately.
SPLIT_STATUSES = ("canceled", "shipped", "unavailable", "invoiced")

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def merge_latest(current: DataFrame | None, updates: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Upsert ``updates`` (with ``_ord``) into ``current`` (with ``_ord``): a later row replaces the whole earlier row.

    Rows of ``updates`` are later than every row of ``current``; inside
    ``updates`` their ``_ord`` decides.  Merging the same rows again changes
    nothing.  Runs as one aggregation keyed on the merge key.
    """
    incoming = updates.select(*ORDER_COLUMNS, F.struct(F.lit(1), F.col(ORD)).alias("_v"))
    if current is not None:
        base = current.select(*ORDER_COLUMNS, F.struct(F.lit(0), F.col(ORD)).alias("_v"))
        incoming = base.unionByName(incoming)
    merged = keep_last(incoming, list(keys), [c for c in ORDER_COLUMNS if c not in keys], order_col="_v")
    return merged.select(*ORDER_COLUMNS, F.col("_v").getField(ORD).alias(ORD))


def upsert_orders(src: Sources, target: WarehouseTarget) -> DataFrame:
    """Merge the order rows into the ``orders`` table of a warehouse; return its rows, one per order.

    The merged rows are written as a new version before the table points at
    them.  Merging the same rows again leaves the table's contents as they were.
    """
    spark, name = src.shop_orders.sparkSession, target.table("orders")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS["shop_orders"].fields)
    create_database(spark, target)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {ORD} long) USING parquet LOCATION '{target.version_path('orders', 'none')}'")
    path = target.version_path("orders", uuid.uuid4().hex)
    merge_latest(spark.table(name), src.shop_orders).write.parquet(path)
    commit_version(spark, target, "orders", path)
    return spark.table(name).select(*ORDER_COLUMNS)


def current_orders(src: Sources, *columns: str) -> DataFrame:
    """``columns`` of each order's last row in file order (with ``order_id`` and ``_ord``); the scan reads no others."""
    return keep_last(src.shop_orders, ["order_id"], columns)


def conform_orders(src: Sources) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine): purchase text parsed strictly; bad text set aside with the original."""
    orders = src.shop_orders
    typed = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_purchase_time("order_purchase_timestamp").alias("purchase_time"),
        is_unparseable("order_purchase_timestamp").alias("bad"),
    )
    quarantine = orders.filter(is_unparseable("order_purchase_timestamp")).drop(ORD)
    return typed, quarantine


def products_without_category(src: Sources) -> DataFrame:
    """Product rows (repeats kept) whose category is null; blank text is not null."""
    return src.products.filter(F.col("product_category_name").isNull()).drop(ORD)


def orders_by_status(src: Sources) -> DataFrame:
    """Order rows whose status is exactly one of the four split statuses."""
    return src.shop_orders.filter(F.col("order_status").isin(*SPLIT_STATUSES)).select(
        "order_id", "customer_id", "order_status"
    )


def write_orders_by_status(src: Sources, path: str) -> None:
    """Store the status subsets under ``path``, one folder per status value."""
    orders_by_status(src).write.mode("overwrite").partitionBy("order_status").parquet(path)


def open_orders(src: Sources) -> DataFrame:
    """Order rows outside the four split statuses; a null status is kept."""
    status = F.col("order_status")
    return src.shop_orders.filter(status.isNull() | ~status.isin(*SPLIT_STATUSES)).select(
        "order_id", "customer_id", "order_status"
    )


def order_lookup(src: Sources, order_id: str) -> DataFrame:
    """All lines of one order (exact id), repeats kept; the filter reaches the parquet scan."""
    return src.order_items.filter(F.col("order_id") == F.lit(order_id)).drop(ORD)


def reviewed_orders(src: Sources) -> DataFrame:
    """Order rows whose order has at least one review (semi-join: never multiplied)."""
    return src.shop_orders.join(src.order_reviews.select("order_id"), "order_id", "left_semi").select(
        "order_id", "customer_id", "order_status"
    )


def orders_without_items(src: Sources) -> DataFrame:
    """Orders with no lines, with the status of their last row (anti-join)."""
    current = current_orders(src, "order_status").select("order_id", "order_status")
    return current.join(src.order_items.select("order_id"), "order_id", "left_anti")


def order_status_counts(src: Sources) -> DataFrame:
    """Orders per current status; null is one group."""
    return current_orders(src, "order_status").groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def late_order_arrivals(src: Sources, allowance_hours: float = 24.0) -> DataFrame:
    """Rows whose purchase time is more than ``allowance_hours`` behind the latest seen before them."""
    parsed = src.shop_orders.select(
        "order_id", parse_purchase_time("order_purchase_timestamp").alias("purchase_time"), ORD
    ).filter(F.col("purchase_time").isNotNull())
    seen = running_max_before(parsed, "purchase_time", "max_seen")
    lateness = F.expr("timestampdiff(SECOND, purchase_time, max_seen)") / 3600.0
    return (
        seen.withColumn("lateness_hours", lateness)
        .filter(F.col("lateness_hours") > allowance_hours)
        .select("order_id", "purchase_time", "max_seen", "lateness_hours")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_ORDERS_IN_ORDER = "WITH o_raw AS (SELECT *, row_number() OVER () AS _ord FROM shop_orders)"

_PARSED_SQL = """CAST(CASE WHEN regexp_full_match(order_purchase_timestamp,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP)"""

ORDERS_UPSERT_LATEST_SQL = (
    _ORDERS_IN_ORDER
    + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1
"""
)

PARSE_PURCHASE_TIME_SQL = f"""
SELECT order_id, customer_id, order_status, {_PARSED_SQL} AS purchase_time,
       order_purchase_timestamp IS NOT NULL AND {_PARSED_SQL} IS NULL AS bad
FROM shop_orders
"""

PRODUCTS_WITHOUT_CATEGORY_SQL = "SELECT * FROM products WHERE product_category_name IS NULL"

ORDERS_BY_STATUS_SQL = """
SELECT order_id, customer_id, order_status FROM shop_orders
WHERE order_status IN ('canceled', 'shipped', 'unavailable', 'invoiced')
"""

OPEN_ORDERS_SQL = """
SELECT order_id, customer_id, order_status FROM shop_orders
WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'shipped', 'unavailable', 'invoiced')
"""

ORDER_LOOKUP_SQL = """
WITH i_raw AS (SELECT *, row_number() OVER () AS _ord FROM order_items),
target AS (SELECT order_id FROM i_raw ORDER BY _ord LIMIT 1)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM order_items WHERE order_id = (SELECT order_id FROM target)
"""

REVIEWED_ORDERS_SQL = """
SELECT order_id, customer_id, order_status FROM shop_orders o
WHERE EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id)
"""

ORDERS_WITHOUT_ITEMS_SQL = (
    _ORDERS_IN_ORDER
    + """,
cur AS (SELECT * FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1)
SELECT order_id, order_status FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = c.order_id)
"""
)

ORDER_STATUS_COUNTS_SQL = (
    _ORDERS_IN_ORDER
    + """,
cur AS (SELECT * FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1)
SELECT order_status, CAST(count(*) AS BIGINT) AS orders FROM cur GROUP BY order_status
"""
)

LATE_ORDER_ARRIVALS_SQL = (
    _ORDERS_IN_ORDER
    + f""",
parsed AS (SELECT order_id, {_PARSED_SQL} AS purchase_time, _ord FROM o_raw),
seen AS (SELECT order_id, purchase_time,
                max(purchase_time) OVER (ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
         FROM parsed WHERE purchase_time IS NOT NULL)
SELECT order_id, purchase_time, max_seen, date_diff('second', purchase_time, max_seen) / 3600.0 AS lateness_hours
FROM seen WHERE date_diff('second', purchase_time, max_seen) > 24 * 3600
"""
)
