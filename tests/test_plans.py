"""Plan shape: no Python evaluation, no cartesian products, scans read only what they need."""

import re

import pytest

from mercato import jobs
from mercato.plans import model
from mercato.sources.tables import load_sources


def fato_sales(spark, base):
    return model.fato_sales(load_sources(spark, base))


def fato_payments(spark, base):
    return model.fato_payments(load_sources(spark, base))


def dim_customers(spark, base):
    return model.dim_customers(load_sources(spark, base))


JOBS = [
    fato_sales,
    fato_payments,
    dim_customers,
    jobs.sales_by_state,
    jobs.sales_state_category_rollup,
    jobs.top_products_by_category,
    jobs.basket_product_pairs,
    jobs.late_order_arrivals,
    jobs.warehouse_validation_gate,
]


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_lookup_filter_reaches_the_scan(spark, sf001):
    plan = jobs.order_lookup(spark, sf001, "no-such-order")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[IsNotNull\(order_id\), EqualTo\(order_id,no-such-order\)\]", plan)


def test_dimension_scan_reads_two_columns(spark, sf001):
    plan = model.dim_products(load_sources(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<product_id:string,product_category_name:string,_tmp_metadata_row_index:bigint>"]


def test_status_counts_read_two_columns(spark, sf001):
    plan = jobs.order_status_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<order_id:string,order_status:string,_tmp_metadata_row_index:bigint>"]


def test_broadcasts_are_bounded_tables(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(fato_sales(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    # the only broadcast left is the running-id offset table (one row per bucket of input rows)
    assert plan.count("BroadcastExchange") == 1
    assert "_bucket" in plan
