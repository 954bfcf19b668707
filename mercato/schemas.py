"""Declared schemas of the six marketplace sources and the eight warehouse tables.

Sources are read with these schemas (never inferred), so a drifted export
fails loudly at the scan instead of silently changing a type downstream.
Warehouse tables carry their declared primary keys, foreign keys and column
widths; the quality checks and the JDBC publisher read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    "shop_orders": _schema(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", STR),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

#: Text layout of the purchase time in ``shop_orders``.
PURCHASE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    table: str
    ref_column: str


@dataclass(frozen=True)
class TableContract:
    """A warehouse table: ordered columns with types, keys and text widths."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return _schema(*self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


# Declared text widths of the warehouse columns (VARCHAR(n) in the relational target).
ID_WIDTH = 33
CATEGORY_WIDTH = 50
CITY_WIDTH = 50
STATE_WIDTH = 5
SCORE_WIDTH = 10
RUNNING_ID_WIDTH = 33
PAYMENTS_ID_WIDTH = 10

_FK_PERSON = ForeignKey("customer_unique_id", "dim_customers", "customer_unique_id")
_FK_ORDER = ForeignKey("customer_id", "dim_orders", "customer_id")
_FK_PRODUCT = ForeignKey("product_id", "dim_products", "product_id")

WAREHOUSE: dict[str, TableContract] = {
    "dim_customers": TableContract(
        "dim_customers",
        (
            ("customer_unique_id", STR),
            ("customer_zip_code_prefix", INT),
            ("customer_city", STR),
            ("customer_state", STR),
        ),
        ("customer_unique_id",),
        widths={"customer_unique_id": ID_WIDTH, "customer_city": CITY_WIDTH, "customer_state": STATE_WIDTH},
    ),
    "dim_orders": TableContract(
        "dim_orders",
        (("customer_id", STR), ("order_purchase_timestamp", TS)),
        ("customer_id",),
        widths={"customer_id": ID_WIDTH},
    ),
    "dim_products": TableContract(
        "dim_products",
        (("product_id", STR), ("product_category_name", STR)),
        ("product_id",),
        widths={"product_id": ID_WIDTH, "product_category_name": CATEGORY_WIDTH},
    ),
    "fato_payments": TableContract(
        "fato_payments",
        (
            ("payments_id", LONG),
            ("order_id", STR),
            ("customer_unique_id", STR),
            ("customer_id", STR),
            ("product_id", STR),
            ("payment_type", STR),
            ("value_type_payment", MONEY),
            ("payment_installments", INT),
            ("payment_sequential_per_type", INT),
        ),
        ("payments_id", "order_id"),
        (_FK_PERSON, _FK_ORDER, _FK_PRODUCT),
        widths={
            "order_id": ID_WIDTH,
            "customer_unique_id": ID_WIDTH,
            "customer_id": ID_WIDTH,
            "product_id": ID_WIDTH,
            "payment_type": CATEGORY_WIDTH,
        },
    ),
    "fato_sales": TableContract(
        "fato_sales",
        (
            ("sales_id", LONG),
            ("order_id", STR),
            ("review_id", STR),
            ("customer_id", STR),
            ("customer_unique_id", STR),
            ("product_id", STR),
            ("price", MONEY),
            ("freight_value", MONEY),
            ("itens_per_order", INT),
            ("price_total", MONEY),
            ("freight_total", MONEY),
            ("paid_value", MONEY),
            ("review_score", INT),
        ),
        ("sales_id", "order_id", "review_id"),
        (_FK_ORDER, _FK_PERSON, _FK_PRODUCT),
        widths={
            "order_id": ID_WIDTH,
            "review_id": ID_WIDTH,
            "customer_id": ID_WIDTH,
            "customer_unique_id": ID_WIDTH,
            "product_id": ID_WIDTH,
        },
    ),
    "products_null": TableContract(
        "products_null",
        (("products_null_id", LONG), ("product_id", STR), ("product_category_name", STR)),
        ("products_null_id",),
        widths={"product_id": ID_WIDTH, "product_category_name": CATEGORY_WIDTH},
    ),
    "sales_null": TableContract(
        "sales_null",
        (
            ("sales_null_id", LONG),
            ("order_id", STR),
            ("review_id", STR),
            ("customer_id", STR),
            ("customer_unique_id", STR),
            ("product_id", STR),
            ("price", MONEY),
            ("freight_value", MONEY),
            ("price_total", MONEY),
            ("freight_total", MONEY),
            ("itens_per_order", INT),
            ("paid_value", MONEY),
            ("review_score", INT),
            ("product_category_name", STR),
        ),
        ("sales_null_id",),
        widths={
            "order_id": ID_WIDTH,
            "review_id": ID_WIDTH,
            "customer_id": ID_WIDTH,
            "customer_unique_id": ID_WIDTH,
            "product_id": ID_WIDTH,
            "product_category_name": CATEGORY_WIDTH,
        },
    ),
    "payments_null": TableContract(
        "payments_null",
        (
            ("payments_null_id", LONG),
            ("order_id", STR),
            ("customer_id", STR),
            ("customer_unique_id", STR),
            ("product_id", STR),
            ("payment_installments", INT),
            ("payment_type", STR),
            ("value_type_payment", MONEY),
            ("product_category_name", STR),
            ("payment_sequential_per_type", INT),
        ),
        ("payments_null_id",),
        widths={
            "order_id": ID_WIDTH,
            "customer_id": ID_WIDTH,
            "customer_unique_id": ID_WIDTH,
            "product_id": ID_WIDTH,
            "payment_type": ID_WIDTH,
            "product_category_name": CATEGORY_WIDTH,
        },
    ),
}

#: Load order: dimensions first, so that facts never reference a missing row,
#: then facts, then the quarantine tables.
LOAD_ORDER: tuple[str, ...] = (
    "dim_customers",
    "dim_orders",
    "dim_products",
    "fato_payments",
    "fato_sales",
    "products_null",
    "sales_null",
    "payments_null",
)
