"""Loading the warehouse: counts, refusal, append, resume and JDBC publishing."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from mercato.plans import load
from mercato.plans.quality import build_tables
from mercato.schemas import LOAD_ORDER
from mercato.sources.catalog import WarehouseTarget, finished_tables
from mercato.sources.tables import sources_from_frames
from tests import fixtures

EXPECTED = {
    "dim_customers": 4,
    "dim_orders": 6,
    "dim_products": 2,
    "fato_payments": 6,
    "fato_sales": 5,
    "products_null": 2,
    "sales_null": 3,
    "payments_null": 2,
}


def target():
    return WarehouseTarget(tempfile.mkdtemp(prefix="wh-"), database=f"t_{uuid.uuid4().hex[:10]}")


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_load_counts_and_rerun(spark):
    src = fixtures.six_orders(spark)
    t = target()
    assert counts(load.load_warehouse(spark, src, t)) == EXPECTED
    assert counts(load.load_warehouse(spark, src, t)) == EXPECTED
    ids = sorted(r[0] for r in spark.table(t.table("fato_sales")).select("sales_id").collect())
    assert ids == [1, 2, 3, 4, 5]


def test_refused_load_replaces_nothing(spark):
    src = fixtures.six_orders(spark)
    t = target()
    load.load_warehouse(spark, src, t)
    # a second order reusing customer record c1 breaks the order dimension's key
    orders = fixtures.orders(spark).withColumn(
        "customer_id", F.when(F.col("order_id") == "o2", F.lit("c1")).otherwise(F.col("customer_id"))
    )
    bad = fixtures.six_orders(spark, shop_orders=orders)
    with pytest.raises(load.LoadRefused) as err:
        load.load_warehouse(spark, bad, t)
    assert ("dim_orders", "pk", 2) in err.value.violations
    assert counts(load.table_counts(spark, t)) == EXPECTED
    assert spark.table(t.table("dim_orders")).filter("customer_id = 'c2'").count() == 1


def _subset(spark, keep):
    full = fixtures.six_orders(spark)
    frames = {}
    for name, df in full.items():
        frames[name] = df.filter(F.col("order_id").isin(*keep)) if "order_id" in df.columns else df
    return sources_from_frames(frames)


def test_append_refuses_present_keys_and_continues_ids(spark):
    t = target()
    load.load_warehouse(spark, _subset(spark, ["o1", "o2", "o3"]), t)
    first = {r["table_name"]: r["row_count"] for r in load.table_counts(spark, t).collect()}
    report = {r["table_name"]: r for r in load.append_warehouse(spark, fixtures.six_orders(spark), t).collect()}
    assert {n: report[n]["row_count"] for n in LOAD_ORDER} == EXPECTED
    for n in LOAD_ORDER:
        assert report[n]["existing_rows"] == first[n]
        assert report[n]["appended_rows"] + report[n]["existing_rows"] == report[n]["row_count"]
    ids = sorted(r[0] for r in spark.table(t.table("fato_sales")).select("sales_id").collect())
    assert ids == list(range(1, 6))
    again = {r["table_name"]: r for r in load.append_warehouse(spark, fixtures.six_orders(spark), t).collect()}
    assert all(again[n]["appended_rows"] == 0 for n in LOAD_ORDER)


def test_resume_after_stop_keeps_finished_tables(spark):
    src = fixtures.six_orders(spark)
    t = target()
    run = uuid.uuid4().hex
    with pytest.raises(load.LoadInterrupted):
        load.load_warehouse(spark, src, t, run_id=run, stop_after=3)
    kept = finished_tables(spark, t, run, "staged")
    assert 1 <= len(kept) <= 3
    assert counts(load.load_warehouse(spark, src, t, run_id=run)) == EXPECTED
    log = spark.read.parquet(t.log_path).filter((F.col("run_id") == run) & (F.col("event") == "staged"))
    assert sorted(r[0] for r in log.groupBy("table_name").count().select("count").collect()) == [1] * 8
