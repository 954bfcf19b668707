"""The six-order fixture: every warehouse table, row by row, in order."""

from decimal import Decimal as D

import pytest

from mercato.plans import analytics, model
from mercato.plans.warehouse import Warehouse
from tests import fixtures


@pytest.fixture(scope="module")
def src(spark):
    return fixtures.six_orders(spark)


def rows(df, order_by):
    return [tuple(r) for r in df.orderBy(order_by).collect()]


def test_dim_customers(src):
    assert rows(model.dim_customers(src), "customer_unique_id") == [
        ("u1", 1037, "sao paulo", "SP"),
        ("u2", 30120, "belo horizonte", "MG"),
        ("u3", 80010, "curitiba", "PR"),
        ("u4", 40020, "salvador", "BA"),
    ]


def test_dim_products_and_products_null(src):
    assert rows(model.dim_products(src), "product_id") == [("p1", "toys"), ("p2", "books")]
    assert rows(model.products_null(src), "products_null_id") == [(1, "p2", "books"), (2, "p3", "Desconhecido")]


def test_dim_orders(src):
    assert model.dim_orders(src).count() == 6


def test_fato_sales(src):
    assert rows(model.fato_sales(src), "sales_id") == [
        (1, "o1", "r1", "c1", "u1", "p1", D("10.00"), D("1.00"), 2, D("22.00"), D("2.50"), D("46.50"), 5),
        (2, "o1", "r1", "c1", "u1", "p2", D("20.00"), D("2.00"), 1, D("20.00"), D("2.00"), D("46.50"), 5),
        (3, "o2", "r2", "c2", "u1", "p1", D("10.00"), D("1.00"), 1, D("10.00"), D("1.00"), D("11.00"), 4),
        (4, "o2", "r3", "c2", "u1", "p1", D("10.00"), D("1.00"), 1, D("10.00"), D("1.00"), D("11.00"), 2),
        (5, "o4", "r5", "c4", "u2", "p2", D("20.00"), D("2.00"), 1, D("20.00"), D("2.00"), D("0.00"), 3),
    ]


def test_sales_null(src):
    assert rows(model.sales_null(src), "sales_null_id") == [
        (1, "o3", "r4", "c3", "u2", None, None, None, None, None, None, D("7.00"), 1, None),
        (2, "o5", None, "c5", "u3", "p1", D("10.00"), D("1.00"), D("10.00"), D("1.00"), 1, D("11.00"), None, "toys"),
        (3, "o6", "r5", "c6", "u4", "p3", D("5.00"), D("0.50"), D("5.00"), D("0.50"), 1, D("5.50"), 3, None),
    ]


def test_fato_payments(src):
    assert rows(model.fato_payments(src), "payments_id") == [
        (1, "o1", "u1", "c1", "p1", "credit_card", D("36.50"), 3, 2),
        (2, "o1", "u1", "c1", "p2", "credit_card", D("36.50"), 3, 2),
        (3, "o1", "u1", "c1", "p1", "voucher", D("10.00"), 1, 1),
        (4, "o1", "u1", "c1", "p2", "voucher", D("10.00"), 1, 1),
        (5, "o2", "u1", "c2", "p1", "boleto", D("11.00"), 1, 1),
        (6, "o5", "u3", "c5", "p1", "credit_card", D("11.00"), 2, 1),
    ]


def test_payments_null(src):
    assert rows(model.payments_null(src), "payments_null_id") == [
        (1, "o3", "c3", "u2", None, 1, "voucher", D("7.00"), None, 1),
        (2, "o6", "c6", "u4", "p3", 1, "boleto", D("5.50"), None, 1),
    ]


def test_paid_value_once_per_order(src):
    check = analytics.fact_paid_value_check(Warehouse(src)).collect()[0]
    assert check["paid_value_once"] == D("57.50")
    assert check["paid_value_plain"] == D("115.00")


def test_repeated_order_row_changes_nothing(spark, src):
    base = fixtures.orders(spark)
    doubled = base.unionByName(base.filter("order_id = 'o2'").withColumn("_ord", base["_ord"] + 100))
    mutated = fixtures.six_orders(spark, shop_orders=doubled)
    assert rows(model.fato_sales(mutated), "sales_id") == rows(model.fato_sales(src), "sales_id")


def test_first_value_kept_even_when_null(spark):
    # the first row of u9 has a null city: dim_customers skips it, the bridge keeps it
    from mercato.plans import extensions

    people = fixtures.build(
        spark, "customers", [("c8", "u9", 1, None, "SP"), ("c9", "u9", 2, "x", "SP"), ("c8", "u9", 3, "y", "RJ")]
    )
    src = fixtures.six_orders(spark, customers=people)
    assert rows(model.dim_customers(src), "customer_unique_id") == [("u9", 2, "x", "SP")]
    bridge = rows(extensions.dim_customer_bridge(src), "customer_id")
    assert bridge == [("c8", "u9", 1, None, "SP"), ("c9", "u9", 2, "x", "SP")]
