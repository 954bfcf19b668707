"""Custom operators against brute-force versions on small made-up rows."""

import itertools
import random

from pyspark.sql import functions as F

from mercato.operators.keys import dense_ids, hex_key
from mercato.operators.ordered_scan import running_max_before
from mercato.operators.quarantine import quarantine_split
from mercato.plans import insights, orders
from tests import fixtures


def test_dense_ids_across_many_buckets(spark):
    rng = random.Random(3)
    ords = rng.sample(range(10_000), 300)
    df = spark.createDataFrame([(o, rng.choice([None, 1, 2])) for o in ords], "o long, t int")
    got = dense_ids(df, "id", ["o", "t"], bucket_bits=4).select("o", "id").collect()
    want = {o: i + 1 for i, o in enumerate(sorted(ords))}
    assert {r["o"]: r["id"] for r in got} == want


def test_dense_ids_second_key_breaks_ties_nulls_last(spark):
    df = spark.createDataFrame([(5, None), (5, 2), (5, 1), (1, None)], "o long, t long")
    got = [tuple(r) for r in dense_ids(df, "id", ["o", "t"]).orderBy("id").select("o", "t").collect()]
    assert got == [(1, None), (5, 1), (5, 2), (5, None)]


def test_hex_key_is_unambiguous(spark):
    df = spark.createDataFrame(
        [("a|b", "c"), ("a", "b|c"), (None, "N"), ("N", None), ("1:a", "b"), ("", None), (None, "")], "x string, y string"
    )
    keys = [r[0] for r in df.select(hex_key("x", "y")).collect()]
    assert len(set(keys)) == len(keys)
    assert all(len(k) == 32 and set(k) <= set("0123456789abcdef") for k in keys)


def test_running_max_matches_scan(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None] + list(range(50)))) for i in range(200)]
    df = spark.createDataFrame(rows, "_ord long, v int")
    got = {r["_ord"]: r["m"] for r in running_max_before(df, "v", "m", bucket_bits=3).collect()}
    seen = None
    for o, v in rows:
        assert got[o] == seen
        if v is not None:
            seen = v if seen is None else max(seen, v)


def test_quarantine_split_is_a_partition(spark):
    df = spark.createDataFrame([(1, None), (None, 2.0), (3, float("nan")), (4, 4.0)], "a int, b double")
    clean, bad = quarantine_split(df, ["a", "b"])
    assert clean.count() == 1 and bad.count() == 3


def _pairs_brute(lines, min_orders=2):
    baskets = {}
    for order, product in lines:
        if product is not None:
            baskets.setdefault(order, set()).add(product)
    counts = {}
    for products in baskets.values():
        for a, b in itertools.combinations(sorted(products), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: v for k, v in counts.items() if v >= min_orders}


def test_basket_pairs_match_brute_force_with_split_orders(spark):
    rng = random.Random(11)
    lines = []
    for n in range(40):
        size = 12 if n < 3 else rng.randint(1, 4)
        lines += [(f"o{n}", f"p{rng.randint(0, 14)}") for _ in range(size)]
    lines += [("o1", None), ("o2", "p1"), ("o2", "p1")]
    rows = [(o, i + 1, p, "s", None, None, None) for i, (o, p) in enumerate(lines)]
    items = fixtures.build(spark, "order_items", rows)
    src = fixtures.six_orders(spark, order_items=items)
    got = {(r[0], r[1]): r[2] for r in insights.basket_product_pairs(src, block=3).collect()}
    assert got == _pairs_brute(lines)
    plain = {(r[0], r[1]): r[2] for r in insights.basket_product_pairs(src).collect()}
    assert plain == got


def test_merge_latest_is_idempotent(spark):
    src = fixtures.six_orders(spark)
    rows = src.shop_orders.unionByName(
        src.shop_orders.filter("order_id = 'o1'").withColumn("order_status", F.lit("returned")).withColumn(
            "_ord", F.col("_ord") + 10
        )
    )
    once = orders.merge_latest(None, rows)
    twice = orders.merge_latest(once, rows)
    assert sorted(map(tuple, once.drop("_ord").collect())) == sorted(map(tuple, twice.drop("_ord").collect()))
    assert once.filter("order_id = 'o1'").select("order_status").first()[0] == "returned"


def test_drop_columns_rejects_unknown_names(spark):
    import pytest

    from mercato.operators.columns import drop_columns

    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, "a").columns == ["b"]
    with pytest.raises(ValueError):
        drop_columns(df, "a", "nope")


def test_group_aggregates_on_every_row(spark):
    from mercato.operators.columns import with_group_aggregates

    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5), (None, 7), (None, 8)], "k string, v int")
    out = with_group_aggregates(df, ["k"], {"total": F.sum("v"), "n": F.count("v")})
    got = sorted((r["k"] or "", r["v"], r["total"], r["n"]) for r in out.collect())
    assert got == [("", 7, None, None), ("", 8, None, None), ("x", 1, 3, 2), ("x", 2, 3, 2), ("y", 5, 5, 1)]
