"""Small hand-built source tables for semantic tests.

Six orders chosen to hit each rule once: a repeated product and split
payments (o1), two reviews (o2), no lines (o3), no payment (o4), no review
(o5), a product without category (o6); person u1 moved, the first record of
u2 has a null.  All ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from mercato.schemas import SOURCE_SCHEMAS
from mercato.sources.tables import ORD, sources_from_frames

D = Decimal
T0 = dt.datetime(2021, 1, 1)


def build(spark, name, rows):
    """A source frame with its declared schema and ``_ord`` = the row's position in ``rows``."""
    schema = T.StructType(SOURCE_SCHEMAS[name].fields + [T.StructField(ORD, T.LongType())])
    return spark.createDataFrame([tuple(r) + (i,) for i, r in enumerate(rows)], schema)


def customers(spark):
    return build(
        spark,
        "customers",
        [
            ("c1", "u1", 1037, "sao paulo", "SP"),
            ("c2", "u1", 20040, "rio de janeiro", "RJ"),
            ("c3", "u2", 30110, None, "MG"),
            ("c4", "u2", 30120, "belo horizonte", "MG"),
            ("c5", "u3", 80010, "curitiba", "PR"),
            ("c6", "u4", 40020, "salvador", "BA"),
        ],
    )


def orders(spark):
    def o(order, cust, status, ts):
        return (order, cust, status, ts, T0, T0, T0, T0)

    return build(
        spark,
        "shop_orders",
        [
            o("o1", "c1", "delivered", "2018-01-05 10:15:00"),
            o("o2", "c2", "delivered", "2018-01-06 23:59:59"),
            o("o3", "c3", "canceled", "2018-02-01 08:00:00"),
            o("o4", "c4", "delivered", "2018-11-04 00:30:00"),
            o("o5", "c5", "shipped", "2018-03-10 12:00:00"),
            o("o6", "c6", "delivered", "2018-03-11 12:00:00"),
        ],
    )


def items(spark):
    def i(order, n, product, price, freight):
        return (order, n, product, "s1", T0, D(price), D(freight))

    return build(
        spark,
        "order_items",
        [
            i("o1", 1, "p1", "10.00", "1.00"),
            i("o1", 2, "p1", "12.00", "1.50"),
            i("o1", 3, "p2", "20.00", "2.00"),
            i("o2", 1, "p1", "10.00", "1.00"),
            i("o4", 1, "p2", "20.00", "2.00"),
            i("o5", 1, "p1", "10.00", "1.00"),
            i("o6", 1, "p3", "5.00", "0.50"),
        ],
    )


def payments(spark):
    return build(
        spark,
        "order_payments",
        [
            ("o1", 2, "credit_card", 3, D("20.00")),
            ("o1", 1, "credit_card", 1, D("16.50")),
            ("o1", 3, "voucher", 1, D("10.00")),
            ("o2", 1, "boleto", 1, D("11.00")),
            ("o3", 1, "voucher", 1, D("7.00")),
            ("o5", 1, "credit_card", 2, D("11.00")),
            ("o6", 1, "boleto", 1, D("5.50")),
        ],
    )


def products(spark):
    def p(pid, cat, weight):
        return (pid, cat, 10, 100, 1, weight, 10, 10, 10)

    return build(spark, "products", [p("p1", "toys", 100), p("p2", "books", None), p("p3", None, 300)])


def reviews(spark):
    def r(rid, order, score):
        return (rid, order, score, None, None, T0, T0)

    return build(
        spark,
        "order_reviews",
        [r("r1", "o1", 5), r("r2", "o2", 4), r("r3", "o2", 2), r("r4", "o3", 1), r("r5", "o4", 3), r("r5", "o6", 3)],
    )


def six_orders(spark, **overrides):
    frames = {
        "customers": customers(spark),
        "shop_orders": orders(spark),
        "order_items": items(spark),
        "order_payments": payments(spark),
        "order_reviews": reviews(spark),
        "products": products(spark),
    }
    frames.update(overrides)
    return sources_from_frames(frames)
