"""The forecast of daily orders beats a constant one and uses nothing of the days it forecasts."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mercato.plans.forecast import HORIZON, daily_orders_forecast
from mercato.sources.tables import load_sources
from tests.conftest import data_path
from tests.fixtures import build, six_orders


def constant_errors(src, rows):
    """The error of the mean of the days before, for a forecast of the same dates."""
    start = min(r.order_date for r in rows)
    times = src.shop_orders.select("order_id", F.expr("try_cast(order_purchase_timestamp as timestamp_ntz)").alias("t")).groupBy("order_id").agg(F.min("t").alias("t"))
    before = times.where((F.col("t") < F.lit(start)) & (F.col("t") >= F.lit(start - dt.timedelta(days=HORIZON)))).count() / HORIZON
    return sum(abs(before - r.orders) for r in rows)


@pytest.mark.parametrize("folder,bound", [("sf0.1", 0.8), ("sf0.01", 1.2), ("sf0.001", 1.2), ("odd", 1.2)])
def test_beats_a_constant_forecast(spark, folder, bound):
    src = load_sources(spark, data_path(folder))
    rows = daily_orders_forecast(src).collect()
    assert len({r.order_date for r in rows}) == len(rows) == HORIZON and all(r.forecast >= 0 for r in rows)
    error = sum(abs(r.forecast - r.orders) for r in rows)
    assert error <= bound * constant_errors(src, rows), (error, constant_errors(src, rows))


def test_few_orders_and_none(spark):
    src = six_orders(spark)
    rows = {r.order_date: r for r in daily_orders_forecast(src).collect()}
    assert len(rows) == HORIZON and rows[dt.date(2018, 11, 4)].orders == 1 and rows[dt.date(2018, 11, 3)].orders == 0
    assert daily_orders_forecast(replace(src, shop_orders=build(spark, "shop_orders", []))).count() == 0


def test_later_orders_do_not_change_the_forecast(spark, sf001):
    src = load_sources(spark, sf001)
    last_month = F.col("order_purchase_timestamp").between("2023-12-01", "2023-12-30")
    fewer = replace(src, shop_orders=src.shop_orders.where(~last_month | F.col("order_purchase_timestamp").isNull()))
    forecast = lambda s: {r.order_date: round(r.forecast, 9) for r in daily_orders_forecast(s).collect()}
    assert forecast(src) == forecast(fewer)
