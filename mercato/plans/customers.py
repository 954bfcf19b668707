"""What is known of customers over time: their addresses, and one spelling for each city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.parsing import parse_purchase_time
from mercato.operators.dedup import keep_first
from mercato.plans.model import SOURCE_ORDER_SQL, materialize
from mercato.sources.tables import ORD, Sources

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def customer_visits(src: Sources) -> DataFrame:
    """(customer_unique_id, address, time, order_id) of every order with a time and a customer record."""
    orders = keep_first(src.shop_orders.select("order_id", "customer_id", "order_purchase_timestamp", ORD), ["order_id"])
    people = keep_first(src.customers.select("customer_id", "customer_unique_id", *ADDRESS, ORD), ["customer_id"]).drop(ORD)
    timed = orders.select("order_id", "customer_id", parse_purchase_time("order_purchase_timestamp").alias("time")).where("time is not null")
    return timed.join(people, "customer_id").select("customer_unique_id", F.struct(*ADDRESS).alias("address"), "time", "order_id")


def dim_customers_history(src: Sources) -> DataFrame:
    """One row for each person and period at an address, numbered from 1 and dated by their orders.

    A person's orders are compared within each day first, then the days with each
    other, so that one very frequent buyer is spread over as many tasks as days.
    """
    person, day = "customer_unique_id", F.to_date("time")
    in_day = Window.partitionBy(person, "day").orderBy("time", "order_id")
    before = F.lag("address").over(in_day)
    moved = (F.row_number().over(in_day) > 1) & ~F.col("address").eqNullSafe(before)
    visits = materialize(customer_visits(src).withColumn("day", day).withColumn("moved", moved.cast("int")))
    place = F.struct("time", "order_id")
    days = visits.groupBy(person, "day").agg(F.min_by("address", place).alias("first"), F.max_by("address", place).alias("last"), F.sum("moved").alias("moves"))
    by_day = Window.partitionBy(person).orderBy("day")
    arrived = (F.row_number().over(by_day) == 1) | ~F.col("first").eqNullSafe(F.lag("last").over(by_day))
    days = days.select(person, "day", "moves", arrived.cast("int").alias("arrived"))
    earlier = F.coalesce(F.sum(F.col("arrived") + F.col("moves")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select(person, "day", (earlier + F.col("arrived")).alias("start"))
    version = F.col("start") + F.sum("moved").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    periods = materialize(
        visits.join(days, [person, "day"])
        .withColumn("version", version.cast("int"))
        .groupBy(person, "version")
        .agg(F.min("time").alias("valid_from"), F.count("*").alias("orders"), F.any_value("address").alias("address"))
    )
    following = periods.select(person, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    dated = periods.join(following, [person, "version"], "left")
    return dated.select(person, "version", *[f"address.{c}" for c in ADDRESS], "valid_from", "valid_to", "orders")


@F.pandas_udf(T.StringType())
def plain_city(names: pd.Series) -> pd.Series:
    """A name without accents, case and needless white space: equal for all spellings of a city."""

    def plain(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split())

    return names.map(plain, na_action="ignore")


def standard_city_names(src: Sources) -> DataFrame:
    """The most frequent spelling of its city for every stored spelling, with the customers that have it.

    Spark has no Unicode decomposition, so Python compares the names: each spelling once.
    """
    known = src.customers.where("customer_city is not null").select("customer_city", "customer_id").distinct()
    spellings = materialize(known.groupBy("customer_city").agg(F.count("customer_id").alias("customers")).withColumn("city", plain_city("customer_city")))
    standard = spellings.groupBy("city").agg(F.min_by("customer_city", F.struct(-F.col("customers"), "customer_city")).alias("standard_city"))
    return spellings.join(standard, "city").select("customer_city", "standard_city", "customers")


DIM_CUSTOMERS_HISTORY_SQL = f"""
WITH {SOURCE_ORDER_SQL},
visits AS (
  SELECT c1.customer_unique_id AS person, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state, o1.order_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t
  FROM o1 JOIN c1 USING (customer_id)),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR zip IS DISTINCT FROM lag(zip) OVER w OR city IS DISTINCT FROM lag(city) OVER w
                   OR state IS DISTINCT FROM lag(state) OVER w THEN 1 ELSE 0 END AS starts
  FROM visits WHERE t IS NOT NULL WINDOW w AS (PARTITION BY person ORDER BY t, order_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY person ORDER BY t, order_id) AS version FROM flagged),
periods AS (SELECT person, version, any_value(zip) AS zip, any_value(city) AS city, any_value(state) AS state, min(t) AS valid_from, count(*) AS orders
            FROM numbered GROUP BY person, version)
SELECT person, CAST(version AS INTEGER), zip, city, state, valid_from, lead(valid_from) OVER (PARTITION BY person ORDER BY version), orders FROM periods
"""

STANDARD_CITY_NAMES_SQL = """
WITH spellings AS (
  SELECT customer_city, count(DISTINCT customer_id) AS customers,
         trim(regexp_replace(lower(strip_accents(customer_city)), '\\s+', ' ', 'g')) AS city
  FROM customers WHERE customer_city IS NOT NULL GROUP BY customer_city)
SELECT customer_city, first_value(customer_city) OVER (PARTITION BY city ORDER BY customers DESC, customer_city), customers FROM spellings
"""
