"""Streams over files arriving in several parts, stopped and restarted part way.

The landing folders are made by the test: each source is cut into parts by
row position and the parts are dropped in one at a time.
"""

import os
import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.functions.parsing import parse_purchase_time
from mercato.plans import extensions, model
from mercato.sources.tables import load_sources
from mercato.streaming import sales_fact as sales_stream
from mercato.streaming import streams
from tests.compare import spark_rows

PARTS = 3
STREAMED = ("shop_orders", "order_items", "order_payments", "order_reviews", "customers", "products")


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    """Each source cut into PARTS parquet files by row position, in file order."""
    root = str(tmp_path_factory.mktemp("parts"))
    src = load_sources(spark, sf001)
    for name in STREAMED:
        df = src.get(name)
        n = df.count()
        bounds = [n * i // PARTS for i in range(PARTS + 1)]
        for i in range(PARTS):
            part = df.filter((F.col("_ord") >= bounds[i]) & (F.col("_ord") < bounds[i + 1])).orderBy("_ord").drop("_ord")
            part.coalesce(1).write.parquet(os.path.join(root, "parts", name, f"p{i}"))
    return root


def land(spark, parts_root, landing, names, upto):
    """Copy parts 0..upto-1 of each source into the landing folder (one file per part)."""
    for name in names:
        for i in range(upto):
            target = os.path.join(landing, f"{name}.parquet", f"part-{i:03d}.parquet")
            if os.path.exists(target):
                continue
            folder = os.path.join(parts_root, "parts", name, f"p{i}")
            (data,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(os.path.join(folder, data), "rb") as fin, open(target, "wb") as fout:
                fout.write(fin.read())


def run_in_two_phases(spark, parts_root, tmp_path, names, writer, *extra):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    land(spark, parts_root, landing, names, 1)
    streams.run(writer(spark, landing, *extra, out), out)
    land(spark, parts_root, landing, names, PARTS)
    streams.run(writer(spark, landing, *extra, out), out)
    streams.run(writer(spark, landing, *extra, out), out)
    return landing, out


def test_payments_stream_equals_batch(spark, sf001, parts, tmp_path):
    _, out = run_in_two_phases(spark, parts, tmp_path, ["order_payments"], streams.payments_by_order_type_writer)
    got = spark_rows(streams.payments_by_order_type_table(spark, out))
    want = spark_rows(extensions.dim_payments(load_sources(spark, sf001)))
    assert got == want


def test_hourly_orders_stream_equals_batch(spark, sf001, parts, tmp_path):
    _, out = run_in_two_phases(spark, parts, tmp_path, ["shop_orders"], streams.hourly_orders_writer)
    got = spark_rows(streams.hourly_orders_table(spark, out))
    dims = load_sources(spark, sf001).shop_orders
    want = spark_rows(
        dims.select("order_id", parse_purchase_time("order_purchase_timestamp").alias("t"))
        .filter("t is not null")
        .groupBy(F.date_trunc("hour", "t").alias("window_start"))
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    assert got == want


def test_order_quarantine_stream_keeps_every_row_once(spark, sf001, parts, tmp_path):
    _, out = run_in_two_phases(spark, parts, tmp_path, ["shop_orders"], streams.order_quarantine_writer)
    bad = streams.order_quarantine_table(spark, out)
    clean = streams.clean_orders_table(spark, out)
    total = load_sources(spark, sf001).shop_orders.count()
    assert bad.count() + clean.count() == total
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"status", "customer", "purchase_time"}


def test_daily_review_stream_equals_batch(spark, sf001, parts, tmp_path):
    _, out = run_in_two_phases(spark, parts, tmp_path, ["order_reviews"], streams.daily_review_score_writer)
    got = spark_rows(streams.daily_review_score_table(spark, out))
    reviews = load_sources(spark, sf001).order_reviews
    want = spark_rows(
        reviews.groupBy(F.to_date("review_creation_date").alias("review_date")).agg(
            F.count("*").alias("reviews"), F.count("review_score").alias("scored"), F.avg("review_score").alias("a")
        )
    )
    assert got == want


def test_sales_fact_stream_equals_batch(spark, sf001, parts, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    names = ["shop_orders", "order_items", "order_payments", "order_reviews"]
    land(spark, parts, landing, names + ["customers", "products"], PARTS)
    # reviews, payments and the last part of orders and lines first, their earlier parts later
    for name in ("shop_orders", "order_items"):
        for i in (0, 1):
            os.remove(os.path.join(landing, f"{name}.parquet", f"part-{i:03d}.parquet"))
    sales_stream.run(sales_stream.sales_fact_writer(spark, landing, landing, out), out)
    land(spark, parts, landing, ["shop_orders", "order_items"], PARTS)
    sales_stream.run(sales_stream.sales_fact_writer(spark, landing, landing, out), out)
    sales_stream.run(sales_stream.sales_fact_writer(spark, landing, landing, out), out)
    got = spark_rows(sales_stream.fact_table(spark, out))
    batch = model.fato_sales(load_sources(spark, sf001)).drop("sales_id")
    want = spark_rows(batch.select(*sales_stream.FACT_COLUMNS))
    assert got == want
    rejected = spark_rows(sales_stream.quarantine_table(spark, out))
    want_rejected = spark_rows(
        model.sales_null(load_sources(spark, sf001)).select(*sales_stream.QUARANTINE_COLUMNS)
    )
    assert rejected == want_rejected


def test_registered_stream_jobs_run(spark, sf001):
    assert jobs.stream_payments_by_order_type(spark, sf001).count() == extensions.dim_payments(
        load_sources(spark, sf001)
    ).count()
