"""A product on most order lines is spread over several tasks where lines look products up."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from mercato.plans import analytics, approx, extensions, model, models
from mercato.plans.warehouse import Warehouse
from mercato.sources.tables import load_sources

#: Small limits, so that small tables count as skewed, and no broadcasts.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def src(spark, sf001):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    sources = load_sources(spark, sf001)
    hot = sources.products.where("product_category_name is not null").first().product_id
    most = F.when(F.pmod(F.hash("order_id"), F.lit(5)) > 0, F.lit(hot)).otherwise(F.col("product_id"))
    yield replace(sources, order_items=sources.order_items.withColumn("product_id", most))
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def final_plan(df):
    """The plan that adaptive execution arrived at for the rows themselves."""
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [model.sales_rows, model.payments_rows])
def test_fact_builds_split_a_hot_product(src, build):
    assert "skew=true" in final_plan(build(src))[1]


#: Reports and features that look up what they need to know of the products on the lines.
LOOKUPS = {
    "sales by category": lambda src: analytics.sales_by(Warehouse(src), "product_category_name"),
    "category rollup": lambda src: analytics.sales_state_category_rollup(Warehouse(src)),
    "category growth": lambda src: analytics.category_month_growth(Warehouse(src)),
    "revenue quantiles": lambda src: approx.approx_line_revenue_quantiles(Warehouse(src)),
    "order lines with product scores": extensions.fato_itens_orders,
    "order features": models.order_features,
}


@pytest.mark.parametrize("name", LOOKUPS)
def test_lookups_split_a_hot_product(src, name):
    assert "skew=true" in final_plan(LOOKUPS[name](src))[1]
