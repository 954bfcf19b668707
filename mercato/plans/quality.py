"""Data-quality queries over the sources and the built warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.parsing import is_unparseable
from mercato.operators.checks import (
    count_pk_violations,
    count_rows,
    domain_violations,
    foreign_key_misses,
    outside_range,
    repeated_or_null_keys,
    text_too_long,
)
from mercato.operators.dedup import distinct_rows, rows_with_repeated_key
from mercato.plans import model
from mercato.plans.model import WAREHOUSE_SQL_PRELUDE
from mercato.schemas import CITY_WIDTH, ID_WIDTH, LOAD_ORDER, SOURCE_NAMES, STATE_WIDTH, WAREHOUSE
from mercato.sources.tables import ORD, Sources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Source checks


def check_primary_key_reviews(src: Sources) -> DataFrame:
    """Review ids that are null or occur on more than one reviews row."""
    return repeated_or_null_keys(src.order_reviews, ["review_id"]).select(
        "review_id", F.col("rows").cast("bigint").alias("rows")
    )


def find_duplicate_review_ids(src: Sources) -> DataFrame:
    """Every reviews row whose id also appears on another row, first occurrence included."""
    return rows_with_repeated_key(src.order_reviews, ["review_id"]).select(
        "review_id", "order_id", "review_score", "review_creation_date"
    )


def check_foreign_key_items_products(src: Sources) -> DataFrame:
    """Order lines (repeats kept) whose non-null product is missing from the products source."""
    return foreign_key_misses(src.order_items, "product_id", src.products, "product_id").select(
        "order_id", "order_item_id", "product_id"
    )


#: Declared limits of the customers columns in the warehouse.
CUSTOMER_DOMAIN = {
    "customer_id": ("width", ID_WIDTH),
    "customer_unique_id": ("width", ID_WIDTH),
    "customer_zip_code_prefix": ("range", (0, 99999)),
    "customer_city": ("width", CITY_WIDTH),
    "customer_state": ("width", STATE_WIDTH),
}


def check_column_domain_customers(src: Sources) -> DataFrame:
    """Customer values that do not fit the declared widths and ranges (nulls never fail)."""
    tests = {}
    for column, (kind, limit) in CUSTOMER_DOMAIN.items():
        tests[column] = text_too_long(column, limit) if kind == "width" else outside_range(column, *limit)
    return domain_violations(src.customers, "customer_id", tests)


def check_dim_orders_key(src: Sources) -> DataFrame:
    """customer_id values used by more than one row of the order dimension."""
    counted = model.dim_orders(src).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter(F.col("rows") > 1)


def purchase_time_unparseable(src: Sources) -> DataFrame:
    """Order rows (repeats kept) whose purchase text is present but not a valid time."""
    return src.shop_orders.filter(is_unparseable("order_purchase_timestamp")).select(
        "order_id", "order_purchase_timestamp"
    )


def source_duplicate_rows(src: Sources) -> DataFrame:
    """Rows, distinct ids, exact repeats and repeated ids of each source.

    Each source is reduced twice with partial aggregation: to distinct rows,
    and to distinct first-column values.  Neither needs the row order.
    """
    frames = []
    for name in SOURCE_NAMES:
        df = src.get(name).drop(ORD)
        first = df.columns[0]
        ids = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
        id_stats = ids.agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.col(first)).cast("bigint").alias("distinct_ids"),
            F.count(F.lit(1)).cast("bigint").alias("_distinct_values"),
            F.lit(None).cast("bigint").alias("_distinct_rows"),
        )
        distinct = (
            df.groupBy(*df.columns)
            .count()
            .agg(
                F.lit(None).cast("bigint").alias("rows"),
                F.lit(None).cast("bigint").alias("distinct_ids"),
                F.lit(None).cast("bigint").alias("_distinct_values"),
                F.count(F.lit(1)).cast("bigint").alias("_distinct_rows"),
            )
        )
        stats = id_stats.unionByName(distinct).agg(*[F.max(c).alias(c) for c in id_stats.columns])
        frames.append(
            stats.select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).alias("rows"),
                "distinct_ids",
                (F.coalesce("rows", F.lit(0)) - F.col("_distinct_rows")).alias("repeated_rows"),
                (F.coalesce("rows", F.lit(0)) - F.col("_distinct_values")).alias("repeated_ids"),
            )
        )
    return _union(frames)


#: Child column, parent table and parent column of each referential check.
ORPHAN_CHECKS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
)


def orphan_source_rows(src: Sources) -> DataFrame:
    """Child rows whose parent order, customer record or product is missing."""
    frames = []
    for child, column, parent, parent_column in ORPHAN_CHECKS:
        misses = foreign_key_misses(src.get(child), column, src.get(parent), parent_column)
        per_value = misses.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_value.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
            ).select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "orphan_rows", "orphan_values")
        )
    return _union(frames)


def paid_vs_billed_mismatch(src: Sources) -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight."""
    items = distinct_rows(src.order_items)
    payments = distinct_rows(src.order_payments)
    billed = items.groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0)))
        .cast("decimal(21,2)")
        .alias("billed")
    )
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(20,2)").alias("paid"))
    joined = billed.join(paid, "order_id", "inner")
    return joined.filter(F.col("paid") != F.col("billed")).select(
        "order_id", "billed", "paid", (F.col("paid") - F.col("billed")).cast("decimal(22,2)").alias("difference")
    )


# ---------------------------------------------------------------------------
# Warehouse checks

#: The foreign keys both facts carry, checked against the three dimensions.
FACT_FOREIGN_KEYS = (
    ("customer_unique_id", "dim_customers", "fk_customer_unique_id"),
    ("customer_id", "dim_orders", "fk_customer_id"),
    ("product_id", "dim_products", "fk_product_id"),
)
_FACT_ROW_ID = {"fato_payments": "payments_id", "fato_sales": "sales_id"}


def check_fact_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Each fact row and column whose non-null value is absent from its dimension."""
    frames = []
    for fact in ("fato_payments", "fato_sales"):
        for column, dim, _ in FACT_FOREIGN_KEYS:
            misses = foreign_key_misses(tables[fact], column, tables[dim], column)
            frames.append(
                misses.select(
                    F.lit(fact).alias("table_name"),
                    F.col(_FACT_ROW_ID[fact]).cast("bigint").alias("row_id"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"),
                )
            )
    return _union(frames)


def validation_gate(tables: dict[str, DataFrame]) -> DataFrame:
    """Fourteen checks: each table's primary key and each fact's three foreign keys.

    ``violations`` counts rows whose key has a null or repeats (``pk``), or
    whose non-null foreign key has no dimension row (``fk_*``).
    """
    frames = []
    for name in LOAD_ORDER:
        pk = WAREHOUSE[name].primary_key
        frames.append(
            count_pk_violations(tables[name], pk).select(
                F.lit(name).alias("table_name"), F.lit("pk").alias("check_name"), "violations"
            )
        )
    for fact in ("fato_payments", "fato_sales"):
        for column, dim, check in FACT_FOREIGN_KEYS:
            misses = foreign_key_misses(tables[fact], column, tables[dim], column)
            frames.append(
                count_rows(misses).select(F.lit(fact).alias("table_name"), F.lit(check).alias("check_name"), "violations")
            )
    return _union(frames)


def build_tables(src: Sources) -> dict[str, DataFrame]:
    """The eight warehouse tables; the shared fact rows are materialized once.

    The three dimensions and ``products_null`` are single-source and cheap to
    rebuild; each fact pair reads its own checkpointed rows.
    """
    c = model.conform(src)
    fato_sales, sales_null = model.split_sales(model.materialize(model.sales_rows(src, c)))
    fato_payments, payments_null = model.split_payments(model.materialize(model.payments_rows(src, c)))
    return {
        "dim_customers": model.dim_customers(src),
        "dim_orders": model.dim_orders(src),
        "dim_products": model.dim_products(src),
        "fato_payments": fato_payments,
        "fato_sales": fato_sales,
        "products_null": model.products_null(src),
        "sales_null": sales_null,
        "payments_null": payments_null,
    }


def quarantine_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """For each quarantine table and column (running ids aside), how many rows are null there."""
    frames = []
    for name in ("products_null", "sales_null", "payments_null"):
        df = tables[name]
        cols = [c for c in df.columns if not c.endswith("_null_id")]
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).cast("bigint").alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
            ).alias("_s")
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "_s.column_name", "_s.null_rows"))
    return _union(frames)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

CHECK_PRIMARY_KEY_REVIEWS_SQL = """
SELECT review_id, CAST(count(*) AS BIGINT) AS rows FROM order_reviews
GROUP BY review_id HAVING review_id IS NULL OR count(*) > 1
"""

FIND_DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, order_id, review_score, review_creation_date FROM order_reviews
QUALIFY count(*) OVER (PARTITION BY review_id) > 1
"""

CHECK_FOREIGN_KEY_ITEMS_PRODUCTS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id FROM order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

CHECK_COLUMN_DOMAIN_CUSTOMERS_SQL = """
SELECT customer_id, 'customer_id' AS column_name, customer_id AS value FROM customers WHERE length(customer_id) > 33
UNION ALL
SELECT customer_id, 'customer_unique_id', customer_unique_id FROM customers WHERE length(customer_unique_id) > 33
UNION ALL
SELECT customer_id, 'customer_zip_code_prefix', CAST(customer_zip_code_prefix AS VARCHAR) FROM customers
WHERE customer_zip_code_prefix < 0 OR customer_zip_code_prefix > 99999
UNION ALL
SELECT customer_id, 'customer_city', customer_city FROM customers WHERE length(customer_city) > 50
UNION ALL
SELECT customer_id, 'customer_state', customer_state FROM customers WHERE length(customer_state) > 5
"""

CHECK_DIM_ORDERS_KEY_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows FROM dim_orders GROUP BY customer_id HAVING count(*) > 1
"""
)

PURCHASE_TIME_UNPARSEABLE_SQL = """
SELECT order_id, order_purchase_timestamp FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL AND NOT coalesce(
  regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
"""


def _profile_sql(table: str, first: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT {first}) AS BIGINT) AS distinct_ids,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {first} FROM {table})) AS BIGINT) AS repeated_ids
FROM {table}"""


SOURCE_DUPLICATE_ROWS_SQL = "\nUNION ALL".join(
    _profile_sql(t, f)
    for t, f in (
        ("customers", "customer_id"),
        ("shop_orders", "order_id"),
        ("order_items", "order_id"),
        ("order_payments", "order_id"),
        ("order_reviews", "review_id"),
        ("products", "product_id"),
    )
)


def _orphan_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{child}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.{column}) AS BIGINT) AS orphan_values
FROM {child} c WHERE c.{column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})"""


ORPHAN_SOURCE_ROWS_SQL = "\nUNION ALL".join(_orphan_sql(*check) for check in ORPHAN_CHECKS)

PAID_VS_BILLED_MISMATCH_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
billed AS (SELECT order_id, CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS DECIMAL(21,2)) AS billed
           FROM i1 GROUP BY order_id),
paid_t AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid FROM pay1 GROUP BY order_id)
SELECT b.order_id, b.billed, p.paid, CAST(p.paid - b.billed AS DECIMAL(22,2)) AS difference
FROM billed b JOIN paid_t p ON p.order_id = b.order_id WHERE p.paid <> b.billed
"""
)

_FK_SQL = """
SELECT '{fact}' AS table_name, CAST({row_id} AS BIGINT) AS row_id, '{column}' AS column_name,
       CAST(f.{column} AS VARCHAR) AS value
FROM {fact} f WHERE f.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{column} = f.{column})"""

CHECK_FACT_FOREIGN_KEYS_SQL = WAREHOUSE_SQL_PRELUDE + "\nUNION ALL".join(
    _FK_SQL.format(fact=fact, row_id=_FACT_ROW_ID[fact], column=column, dim=dim)
    for fact in ("fato_payments", "fato_sales")
    for column, dim, _ in FACT_FOREIGN_KEYS
)

_PK_COUNT_SQL = """
SELECT '{table}' AS table_name, 'pk' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM
  (SELECT count(*) AS n FROM {table} GROUP BY {keys} HAVING count(*) > 1 OR {null_test})"""

_FK_COUNT_SQL = """
SELECT '{fact}' AS table_name, '{check}' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM {fact} f WHERE f.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{column} = f.{column})"""

WAREHOUSE_VALIDATION_GATE_SQL = WAREHOUSE_SQL_PRELUDE + "\nUNION ALL".join(
    [
        _PK_COUNT_SQL.format(
            table=name,
            keys=", ".join(WAREHOUSE[name].primary_key),
            null_test=" OR ".join(f"{k} IS NULL" for k in WAREHOUSE[name].primary_key),
        )
        for name in LOAD_ORDER
    ]
    + [
        _FK_COUNT_SQL.format(fact=fact, check=check, column=column, dim=dim)
        for fact in ("fato_payments", "fato_sales")
        for column, dim, check in FACT_FOREIGN_KEYS
    ]
)

_NULL_PROFILE_COLUMNS = {
    "products_null": ("product_id", "product_category_name"),
    "sales_null": (
        "order_id", "review_id", "customer_id", "customer_unique_id", "product_id", "price", "freight_value",
        "price_total", "freight_total", "itens_per_order", "paid_value", "review_score", "product_category_name",
    ),
    "payments_null": (
        "order_id", "customer_id", "customer_unique_id", "product_id", "payment_installments", "payment_type",
        "value_type_payment", "product_category_name", "payment_sequential_per_type",
    ),
}

QUARANTINE_NULL_PROFILE_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + "\nUNION ALL".join(
        f"\nSELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
        f"AS null_rows FROM {t}"
        for t, cols in _NULL_PROFILE_COLUMNS.items()
        for c in cols
    )
)
