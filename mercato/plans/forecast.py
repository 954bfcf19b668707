"""A forecast of the orders per day from their growth and the promotion days of each year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.parsing import parse_purchase_time
from mercato.operators.dedup import keep_first
from mercato.plans.model import materialize
from mercato.sources.tables import ORD, Sources

#: Days ahead that are forecast.
HORIZON = 61
#: Standard deviations by which a day must leave the trend, over all years together, to count as special.
SPECIAL = 4.0


def yearly_day(date: Column) -> Column:
    """The same day of every year, told as promotions are: by month, weekday and which one of the month it is."""
    return F.concat_ws("-", F.month(date), F.weekday(date), F.floor((F.dayofmonth(date) - 1) / 7))


def orders_per_day(src: Sources) -> DataFrame:
    """(order_date, orders) for every date from the first to the last purchase, days without orders included."""
    first = keep_first(src.shop_orders.select("order_id", "order_purchase_timestamp", ORD), ["order_id"])
    bought = first.select(F.to_date(parse_purchase_time("order_purchase_timestamp")).alias("order_date")).where("order_date is not null")
    counts = materialize(bought.groupBy("order_date").agg(F.count("*").alias("orders")))
    dates = counts.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("last is not null")
    # The horizon is whole even where the purchases span fewer days.
    every = dates.select(F.explode(F.sequence(F.least("first", F.date_sub("last", HORIZON - 1)), "last")).alias("order_date"))
    return every.join(counts, "order_date", "left").select("order_date", F.coalesce("orders", F.lit(0)).alias("orders"))


def with_trend(days: DataFrame, learned: Column) -> DataFrame:
    """Add ``trend``, the line that fits the days which ``learned`` selects; never below 0."""
    everything, x, y = Window.partitionBy(), F.when(learned, F.col("day")), F.col("orders").cast("double")
    slope, start = (fit(F.when(learned, y), x).over(everything) for fit in (F.regr_slope, F.regr_intercept))
    level = F.coalesce(start + slope * F.col("day"), F.avg(F.when(learned, y)).over(everything), F.lit(0.0))
    return days.withColumn("trend", F.greatest(level, F.lit(0.0)))


def daily_orders_forecast(src: Sources) -> DataFrame:
    """Actual and forecast orders for the last ``HORIZON`` dates, learned from the dates before them.

    Orders grow along a line.  A day of the year on which all earlier years together
    sold far more or less than that is special: its forecast is the line times the
    ratio found then.  The line is fitted again without those days.  All this runs
    over one row for each date, whatever the number of orders.
    """
    days = orders_per_day(src)
    everything = Window.partitionBy()
    last = F.max("order_date").over(everything)
    past = F.col("order_date") <= F.date_sub(F.col("last"), HORIZON)
    days = days.withColumn("last", last).withColumn("past", past).withColumn("day", F.datediff("order_date", F.lit("2000-01-01"))).withColumn("season", yearly_day(F.col("order_date")))
    same = Window.partitionBy("season")
    sold, expected = (F.sum(F.when(F.col("past"), F.col(c))).over(same) for c in ("orders", "trend"))
    ratio = F.when(F.abs(sold - expected) > SPECIAL * F.sqrt(expected), F.try_divide(sold, expected))
    days = with_trend(days, F.col("past")).withColumn("ratio", ratio)
    days = with_trend(days, F.col("past") & F.col("ratio").isNull()).withColumn("ratio", ratio)
    return days.where("not past").select("order_date", "orders", (F.col("trend") * F.coalesce("ratio", F.lit(1.0))).alias("forecast"))
