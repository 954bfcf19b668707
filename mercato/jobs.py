"""Runnable jobs: each takes a session and the folder holding the six sources.

Every function reads ``<base>/<source>.parquet`` and returns a lazy
DataFrame (jobs whose purpose is a write also perform it, in a fresh folder
under the session's checkpoint folder, and return what they read back).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import (
    analytics,
    approx,
    audit,
    customers,
    dashboard,
    extensions,
    forecast,
    insights,
    load,
    model,
    models,
    orders,
    quality,
    recovery,
    reviews,
    sellers,
)
from mercato.plans.warehouse import Warehouse
from mercato.schemas import LOAD_ORDER
from mercato.session import scratch_path
from mercato.sources.catalog import WarehouseTarget, create_database, create_tables, describe_tables, finished_tables, store_tables
from mercato.sources.jdbc import JdbcTarget, publish_warehouse
from mercato.sources.tables import load_sources
from mercato.streaming import sales_fact as sales_stream
from mercato.streaming import streams


def _src(spark: SparkSession, base: str):
    return load_sources(spark, base)


def _wh(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse.load(spark, base)


# --- the eight warehouse tables -------------------------------------------------


def fresh_target(spark: SparkSession, name: str) -> WarehouseTarget:
    """A new warehouse folder under the checkpoint folder and its own catalog namespace."""
    return WarehouseTarget(scratch_path(spark, name), database=f"mercato_{uuid.uuid4().hex[:12]}")


def _stored(spark: SparkSession, **tables: DataFrame) -> DataFrame:
    """Write tables into a fresh warehouse and return the first one as read back."""
    target = fresh_target(spark, "warehouse")
    store_tables(spark, target, tables)
    return spark.table(target.table(next(iter(tables))))


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, dim_products=model.dim_products(_src(spark, base)))


def dim_orders(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, dim_orders=model.dim_orders(_src(spark, base)))


def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, dim_customers=model.dim_customers(_src(spark, base)))


def products_null(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, products_null=model.products_null(_src(spark, base)))


def fato_sales(spark: SparkSession, base: str) -> DataFrame:
    """The complete sales rows; the rejected ones are written beside them."""
    fact, rejected = model.split_sales(model.materialize(model.sales_rows(_src(spark, base))))
    return _stored(spark, fato_sales=fact, sales_null=rejected)


def sales_null(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, sales_null=model.sales_null(_src(spark, base)))


def fato_payments(spark: SparkSession, base: str) -> DataFrame:
    """The complete payments rows; the rejected ones are written beside them."""
    fact, rejected = model.split_payments(model.materialize(model.payments_rows(_src(spark, base))))
    return _stored(spark, fato_payments=fact, payments_null=rejected)


def payments_null(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, payments_null=model.payments_null(_src(spark, base)))


# --- extended model ------------------------------------------------------------


def dim_calendar(spark: SparkSession, base: str) -> DataFrame:
    return extensions.dim_calendar(_src(spark, base))


def dim_payments(spark: SparkSession, base: str) -> DataFrame:
    return extensions.dim_payments(_src(spark, base))


def dim_review(spark: SparkSession, base: str) -> DataFrame:
    return extensions.dim_review(_src(spark, base))


def dim_customer_bridge(spark: SparkSession, base: str) -> DataFrame:
    return extensions.dim_customer_bridge(_src(spark, base))


def order_item_quantities(spark: SparkSession, base: str) -> DataFrame:
    return extensions.order_item_quantities(_src(spark, base))


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    return extensions.order_totals(_src(spark, base))


def fato_orders(spark: SparkSession, base: str) -> DataFrame:
    return extensions.fato_orders(_src(spark, base))


def fato_itens_orders(spark: SparkSession, base: str) -> DataFrame:
    return extensions.fato_itens_orders(_src(spark, base))


def hex_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    return extensions.hex_surrogate_keys(_src(spark, base))


def fato_sales_text_compat(spark: SparkSession, base: str) -> DataFrame:
    """The sales fact as a table of the relational target's types; a text beyond its width fails the write."""
    target = fresh_target(spark, "warehouse")
    create_database(spark, target)
    name = target.table("fato_sales_text")
    spark.sql(f"CREATE TABLE {name} ({extensions.TEXT_COMPAT_COLUMNS}) USING parquet LOCATION '{target.root}/fato_sales_text'")
    extensions.fato_sales_text_compat(_src(spark, base)).write.insertInto(name)
    return spark.table(name)


# --- analytics -----------------------------------------------------------------


def category_orders_units_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.category_orders_units_revenue(_wh(spark, base))


def sales_by_customer(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_by(_wh(spark, base), "customer_unique_id")


def sales_by_product(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_by(_wh(spark, base), "product_id")


def sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_by(_wh(spark, base), "product_category_name")


def sales_by_state(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_by(_wh(spark, base), "customer_state")


def sales_by_purchase_date(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_by(_wh(spark, base), "purchase_date")


def sales_by_purchase_month(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_by(_wh(spark, base), "purchase_month")


def sales_by_purchase_hour(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_by(_wh(spark, base), "purchase_hour")


def sales_by_payment_type(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_by_payment_type(_wh(spark, base))


def sales_state_category_rollup(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_state_category_rollup(_wh(spark, base))


def sales_metrics_state_by_payment_type(spark: SparkSession, base: str) -> DataFrame:
    """All seven metrics by customer state and payment type: one mix of the perspectives."""
    return analytics.sales_metrics(_wh(spark, base), ["customer_state", "payment_type"], analytics.ALL_METRICS)


def fact_paid_value_check(spark: SparkSession, base: str) -> DataFrame:
    return analytics.fact_paid_value_check(_wh(spark, base))


def top_products_by_category(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_products_by_category(_wh(spark, base))


def top_customers_by_paid_value(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_customers_by_paid_value(_wh(spark, base))


def daily_paid_running_total(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_paid_running_total(_wh(spark, base))


def category_month_growth(spark: SparkSession, base: str) -> DataFrame:
    return analytics.category_month_growth(_wh(spark, base))


# --- quality -------------------------------------------------------------------


def check_primary_key_reviews(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_primary_key_reviews(_src(spark, base))


def find_duplicate_review_ids(spark: SparkSession, base: str) -> DataFrame:
    return quality.find_duplicate_review_ids(_src(spark, base))


def check_foreign_key_items_products(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_foreign_key_items_products(_src(spark, base))


def check_fact_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_fact_foreign_keys(quality.build_tables(_src(spark, base)))


def check_column_domain_customers(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_column_domain_customers(_src(spark, base))


def check_dim_orders_key(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_dim_orders_key(_src(spark, base))


def source_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.source_duplicate_rows(load_sources(spark, base, ordered=False))


def orphan_source_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_source_rows(load_sources(spark, base, ordered=False))


def paid_vs_billed_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return quality.paid_vs_billed_mismatch(_src(spark, base))


def purchase_time_unparseable(spark: SparkSession, base: str) -> DataFrame:
    return quality.purchase_time_unparseable(_src(spark, base))


def quarantine_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.quarantine_null_profile(quality.build_tables(_src(spark, base)))


def warehouse_validation_gate(spark: SparkSession, base: str) -> DataFrame:
    return quality.validation_gate(quality.build_tables(_src(spark, base)))


# --- orders --------------------------------------------------------------------


def orders_upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    return orders.upsert_orders(_src(spark, base), fresh_target(spark, "orders"))


def parse_purchase_time(spark: SparkSession, base: str) -> DataFrame:
    """Typed order rows; rows whose purchase text does not parse are also written to a quarantine folder."""
    typed, quarantine = orders.conform_orders(_src(spark, base))
    quarantine.write.mode("overwrite").parquet(scratch_path(spark, "orders_quarantine"))
    return typed


def products_without_category(spark: SparkSession, base: str) -> DataFrame:
    return orders.products_without_category(_src(spark, base))


def orders_by_status(spark: SparkSession, base: str) -> DataFrame:
    """The status subsets, written one folder per status and read back."""
    path = scratch_path(spark, "orders_by_status")
    orders.write_orders_by_status(_src(spark, base), path)
    return spark.read.schema("order_id string, customer_id string, order_status string").parquet(path)


def open_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders.open_orders(_src(spark, base))


def order_lookup(spark: SparkSession, base: str, order_id: str | None = None) -> DataFrame:
    """All lines of one order; without an id, the order of the first line in the file."""
    src = _src(spark, base)
    if order_id is None:
        order_id = src.order_items.agg(F.min_by("order_id", "_ord")).first()[0]
    return orders.order_lookup(src, order_id)


def reviewed_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders.reviewed_orders(_src(spark, base))


def orders_without_items(spark: SparkSession, base: str) -> DataFrame:
    return orders.orders_without_items(_src(spark, base))


def order_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_status_counts(_src(spark, base))


def late_order_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return orders.late_order_arrivals(_src(spark, base))


# --- insights ------------------------------------------------------------------


def installments_distribution(spark: SparkSession, base: str) -> DataFrame:
    return insights.installments_distribution(_src(spark, base))


def payment_type_mix_by_month(spark: SparkSession, base: str) -> DataFrame:
    return insights.payment_type_mix_by_month(_src(spark, base))


def repeat_customers(spark: SparkSession, base: str) -> DataFrame:
    return insights.repeat_customers(_src(spark, base))


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return insights.customer_cohort_retention(_src(spark, base))


def basket_product_pairs(spark: SparkSession, base: str) -> DataFrame:
    return insights.basket_product_pairs(_src(spark, base))


def review_score_by_delivery_delay(spark: SparkSession, base: str) -> DataFrame:
    return insights.review_score_by_delivery_delay(_src(spark, base))


def delivery_time_by_state(spark: SparkSession, base: str) -> DataFrame:
    return insights.delivery_time_by_state(_src(spark, base))


def review_answer_time_by_month(spark: SparkSession, base: str) -> DataFrame:
    return insights.review_answer_time_by_month(_src(spark, base))


def moved_customers(spark: SparkSession, base: str) -> DataFrame:
    return insights.moved_customers(_src(spark, base))


def customer_rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    return insights.customer_rfm_segments(_src(spark, base))


def dim_customers_history(spark: SparkSession, base: str) -> DataFrame:
    return customers.dim_customers_history(_src(spark, base))


def standard_city_names(spark: SparkSession, base: str) -> DataFrame:
    return customers.standard_city_names(load_sources(spark, base, ordered=False))


def review_words_by_score(spark: SparkSession, base: str) -> DataFrame:
    return reviews.review_words_by_score(_src(spark, base))


def seller_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return sellers.seller_scorecard(_src(spark, base))


def product_abc_classes(spark: SparkSession, base: str) -> DataFrame:
    return sellers.product_abc_classes(_wh(spark, base))


def daily_orders_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast.daily_orders_forecast(_src(spark, base))


# --- warehouse loads -------------------------------------------------------------


def warehouse_create_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create the namespace and the eight empty tables; list their declared columns."""
    target = fresh_target(spark, "warehouse")
    create_tables(spark, target)
    return describe_tables(spark, target)


def warehouse_build_load(spark: SparkSession, base: str) -> DataFrame:
    """The whole job: read, build, check and load the eight tables; row counts read back."""
    return load.load_warehouse(spark, _src(spark, base), fresh_target(spark, "warehouse"))


def warehouse_append_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Load, then append the same sources again: every key is refused and nothing doubles."""
    target = fresh_target(spark, "warehouse")
    src = _src(spark, base)
    load.load_warehouse(spark, src, target)
    return load.append_warehouse(spark, src, target)


def warehouse_recover_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Store the warehouse, then file quarantined rows that lack only a category under the unknown one."""
    target = fresh_target(spark, "warehouse")
    load.store_warehouse(spark, _src(spark, base), target)
    return recovery.recover_quarantine(spark, target)


def warehouse_sales_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Store the warehouse, then all metrics by all perspectives from the stored tables."""
    target = fresh_target(spark, "warehouse")
    load.store_warehouse(spark, _src(spark, base), target)
    return dashboard.write_dashboard(spark, target)


def warehouse_source_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit.source_audit(_wh(spark, base))


def warehouse_publish_jdbc(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """Load the warehouse, then publish its eight tables over JDBC with types and keys.

    Without a ``url`` the target is an embedded Derby database in a fresh
    folder under the checkpoint folder (in-process, no server).
    """
    target = fresh_target(spark, "warehouse")
    load.load_warehouse(spark, _src(spark, base), target)
    tables = {name: spark.table(target.table(name)) for name in LOAD_ORDER}
    if url is None:
        folder = scratch_path(spark, "derby")
        if folder.startswith("file:"):
            folder = "/" + folder[len("file:") :].lstrip("/")
        url = f"jdbc:derby:{folder};create=true"
    jdbc = JdbcTarget(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    return publish_warehouse(jdbc, tables)


def warehouse_resume_after_stop(spark: SparkSession, base: str, stop_after: int = 4) -> DataFrame:
    """Stop a load after ``stop_after`` tables, restart the same run, and report what was kept.

    ``kept`` marks tables written by the first attempt and reused by the
    restart; ``row_count`` is read back from the committed tables.
    """
    target = fresh_target(spark, "warehouse")
    src = _src(spark, base)
    run_id = uuid.uuid4().hex
    try:
        load.load_warehouse(spark, src, target, run_id=run_id, stop_after=stop_after)
    except load.LoadInterrupted:
        pass
    kept = set(finished_tables(spark, target, run_id, "staged"))
    counts = load.load_warehouse(spark, src, target, run_id=run_id)
    flags = spark.createDataFrame([(n, n in kept) for n in LOAD_ORDER], "table_name string, kept boolean")
    return counts.join(flags, "table_name")


# --- streams ---------------------------------------------------------------------


def _run_stream(spark: SparkSession, base: str, name: str, writer, table) -> DataFrame:
    """Run a stream over every file available, restart it from its checkpoint, return its table.

    The restart finds no new input, so the result shows that resuming from
    saved progress neither loses nor repeats rows.
    """
    out = scratch_path(spark, name)
    streams.run(writer(spark, base, out), out)
    streams.run(writer(spark, base, out), out)
    return table(spark, out)


def stream_payments_by_order_type(spark: SparkSession, base: str) -> DataFrame:
    return _run_stream(
        spark, base, "payments_stream", streams.payments_by_order_type_writer, streams.payments_by_order_type_table
    )


def stream_hourly_orders(spark: SparkSession, base: str) -> DataFrame:
    return _run_stream(spark, base, "hourly_orders_stream", streams.hourly_orders_writer, streams.hourly_orders_table)


def stream_order_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return _run_stream(
        spark, base, "order_quarantine_stream", streams.order_quarantine_writer, streams.order_quarantine_table
    )


def stream_daily_review_score(spark: SparkSession, base: str) -> DataFrame:
    return _run_stream(
        spark, base, "review_score_stream", streams.daily_review_score_writer, streams.daily_review_score_table
    )


def stream_sales_fact(spark: SparkSession, base: str) -> DataFrame:
    """Maintain the sales fact from the four order streams; restart once; return the current fact."""
    out = scratch_path(spark, "sales_fact_stream")
    sales_stream.run(sales_stream.sales_fact_writer(spark, base, base, out), out)
    sales_stream.run(sales_stream.sales_fact_writer(spark, base, base, out), out)
    return sales_stream.fact_table(spark, out)


# --- approximate answers, samples and models ---------------------------------------


def approx_distinct_buyers_by_state(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_state(_src(spark, base))


def approx_line_revenue_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_line_revenue_quantiles(_wh(spark, base))


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_products(_src(spark, base))


def sample_orders_by_state(spark: SparkSession, base: str) -> DataFrame:
    return approx.sample_orders_by_state(_src(spark, base))


def review_score_model(spark: SparkSession, base: str) -> DataFrame:
    return models.review_score_model(_src(spark, base))


def repurchase_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    return models.repurchase_propensity_model(_src(spark, base))
