import pytest

from mercato.plans import analytics as A
from mercato.plans.warehouse import Warehouse
from tests.compare import assert_same

CASES = [
    ("category_orders_units_revenue", A.category_orders_units_revenue, A.CATEGORY_ORDERS_UNITS_REVENUE_SQL),
    ("sales_by_customer", lambda wh: A.sales_by(wh, "customer_unique_id"), A.SALES_BY_CUSTOMER_SQL),
    ("sales_by_product", lambda wh: A.sales_by(wh, "product_id"), A.SALES_BY_PRODUCT_SQL),
    ("sales_by_category", lambda wh: A.sales_by(wh, "product_category_name"), A.SALES_BY_CATEGORY_SQL),
    ("sales_by_state", lambda wh: A.sales_by(wh, "customer_state"), A.SALES_BY_STATE_SQL),
    ("sales_by_purchase_date", lambda wh: A.sales_by(wh, "purchase_date"), A.SALES_BY_PURCHASE_DATE_SQL),
    ("sales_by_purchase_month", lambda wh: A.sales_by(wh, "purchase_month"), A.SALES_BY_PURCHASE_MONTH_SQL),
    ("sales_by_purchase_hour", lambda wh: A.sales_by(wh, "purchase_hour"), A.SALES_BY_PURCHASE_HOUR_SQL),
    ("sales_by_payment_type", A.sales_by_payment_type, A.SALES_BY_PAYMENT_TYPE_SQL),
    ("sales_state_category_rollup", A.sales_state_category_rollup, A.SALES_STATE_CATEGORY_ROLLUP_SQL),
    ("fact_paid_value_check", A.fact_paid_value_check, A.FACT_PAID_VALUE_CHECK_SQL),
    ("top_products_by_category", A.top_products_by_category, A.TOP_PRODUCTS_BY_CATEGORY_SQL),
    ("top_customers_by_paid_value", A.top_customers_by_paid_value, A.TOP_CUSTOMERS_BY_PAID_VALUE_SQL),
    ("daily_paid_running_total", A.daily_paid_running_total, A.DAILY_PAID_RUNNING_TOTAL_SQL),
    ("category_month_growth", A.category_month_growth, A.CATEGORY_MONTH_GROWTH_SQL),
    (
        "sales_metrics_state_by_payment_type",
        lambda wh: A.sales_metrics(wh, ["customer_state", "payment_type"]),
        A.SALES_METRICS_STATE_BY_PAYMENT_TYPE_SQL,
    ),
]


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse.load(spark, sf001)


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_analytics_match_reference_sql(wh, duck_sf001, name, build, sql):
    assert_same(build(wh), duck_sf001, sql)


def test_state_paid_value_adds_up(wh):
    by_state = A.sales_by(wh, "customer_state").agg({"paid_value": "sum"}).collect()[0][0]
    check = A.fact_paid_value_check(wh).collect()[0]
    assert by_state == check["paid_value_once"]
    assert check["paid_value_plain"] >= check["paid_value_once"]


def test_metrics_any_mix(wh):
    df = A.sales_metrics(wh, ["customer_state", "payment_type"], ["orders", "avg_installments"])
    assert df.columns == ["customer_state", "payment_type", "orders", "avg_installments"]
    assert df.count() > 0
    total = A.sales_metrics(wh, [], A.ALL_METRICS).collect()
    assert len(total) == 1


def test_unknown_perspective_rejected(wh):
    with pytest.raises(ValueError):
        A.sales_metrics(wh, ["weekday"])
