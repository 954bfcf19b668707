"""Approximate answers, samples and models against exact computations on the tables."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mercato.operators.dedup import keep_first
from mercato.plans import approx, insights, models
from mercato.plans.warehouse import Warehouse
from mercato.sources.tables import ORD, load_sources


@pytest.fixture(scope="module")
def src(spark, sf001):
    return load_sources(spark, sf001)


def test_distinct_buyers_within_error(src):
    got = {r[0]: r[1] for r in approx.approx_distinct_buyers_by_state(src).collect()}
    exact = {
        r[0]: r[1]
        for r in src.customers.groupBy("customer_state").agg(F.countDistinct("customer_unique_id")).collect()
    }
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_are_group_values_near_their_rank(src):
    wh = Warehouse(src)
    got = {r[0]: (r[1], r[2]) for r in approx.approx_line_revenue_quantiles(wh).collect()}
    pairs = wh.sales.groupBy("order_id", "product_id").agg(F.max("price_total").alias("v"))
    values = pairs.join(wh.dim_products, "product_id", "left").groupBy("product_category_name").agg(
        F.sort_array(F.collect_list("v")).alias("vs")
    )
    for cat, vs in values.collect():
        n = len(vs)
        slack = max(1, math.ceil(0.01 * n))
        for q, est in zip((0.5, 0.9), got[cat]):
            target = math.ceil(q * n)
            near = vs[max(0, target - 1 - slack) : min(n, target + slack)]
            assert est in near


def test_top_products_within_error(src):
    got = {r[0]: r[1] for r in approx.approx_top_products(src).collect()}
    lines = src.order_items.filter("product_id is not null")
    n = lines.count()
    exact = sorted(((r[1], r[0]) for r in lines.groupBy("product_id").count().collect()), reverse=True)
    assert len(got) == min(20, len(exact))
    counts = dict((p, c) for c, p in exact)
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.001 * n
    twentieth = exact[min(19, len(exact) - 1)][0]
    for c, p in exact:
        if c > twentieth + 0.002 * n:
            assert p in got


def test_sample_is_stratified_and_real(src):
    sample = approx.sample_orders_by_state(src)
    orders = keep_first(src.shop_orders.select("order_id", "customer_id", ORD), ["order_id"])
    states = keep_first(src.customers.select("customer_id", "customer_state", ORD), ["customer_id"]).drop(ORD)
    population = orders.join(states, "customer_id", "left")
    sizes = {r[0]: r[1] for r in population.groupBy("customer_state").count().collect()}
    drawn = {r[0]: r[1] for r in sample.groupBy("customer_state").count().collect()}
    for state, n in sizes.items():
        k = drawn.get(state, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    truth = population.select("order_id", F.col("customer_state").alias("true_state"))
    joined = sample.join(truth, "order_id", "left")
    assert joined.filter(~F.col("customer_state").eqNullSafe(F.col("true_state"))).count() == 0
    assert sample.count() == sample.select("order_id").distinct().count()


def test_review_model_ranks_better_than_chance(src):
    scored = models.review_score_model(src).cache()
    holdout = src.order_reviews.filter(
        F.col("review_score").isNotNull() & F.substring("order_id", -1, 1).isin("0", "1")
    ).count()
    assert scored.count() == holdout
    assert scored.filter((F.col("p_good") < 0) | (F.col("p_good") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_good", labelCol="label").evaluate(scored)
    assert auc > 0.5


def test_repurchase_model_scores_every_held_out_person(src):
    scored = models.repurchase_propensity_model(src).collect()
    assert scored and len({r.customer_unique_id for r in scored}) == len(scored)
    assert all(r.customer_unique_id[-1] in "01" and 0 <= r.p_repurchase <= 1 for r in scored)
    later = {r.customer_unique_id for r in insights.repeat_customers(src).collect()}
    assert {r.customer_unique_id for r in scored if r.label} <= later


def test_rfm_scores_follow_their_measures(src):
    people = insights.customer_rfm_segments(src).collect()
    sales = Warehouse(src).sales
    assert len(people) == sales.select("customer_unique_id").distinct().count()
    assert min(r.recency_days for r in people if r.recency_days is not None) == 0
    assert len({r.segment for r in people}) <= 4
    for measure, score, sign in (("recency_days", "r_score", -1), ("frequency", "f_score", 1), ("monetary", "m_score", 1)):
        ranked = sorted((sign * r[measure], r[score]) for r in people if r[measure] is not None)
        assert all(1 <= s <= 5 for _, s in ranked)
        assert [s for _, s in ranked] == sorted(s for _, s in ranked)
