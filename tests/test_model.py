import pytest

from mercato.plans import model
from mercato.sources.tables import load_sources
from tests.compare import assert_same

CASES = [
    ("dim_products", model.dim_products, model.DIM_PRODUCTS_SQL),
    ("dim_orders", model.dim_orders, model.DIM_ORDERS_SQL),
    ("dim_customers", model.dim_customers, model.DIM_CUSTOMERS_SQL),
    ("products_null", model.products_null, model.PRODUCTS_NULL_SQL),
    ("fato_sales", model.fato_sales, model.FATO_SALES_SQL),
    ("sales_null", model.sales_null, model.SALES_NULL_SQL),
    ("fato_payments", model.fato_payments, model.FATO_PAYMENTS_SQL),
    ("payments_null", model.payments_null, model.PAYMENTS_NULL_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, sf001, duck_sf001, name, build, sql):
    assert_same(build(load_sources(spark, sf001)), duck_sf001, sql)


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_model_on_odd_rows(spark, odd, duck_odd, name, build, sql):
    assert_same(build(load_sources(spark, odd)), duck_odd, sql)
