"""Predictive models trained and scored with Spark ML.

Features are built with DataFrame aggregations per order (lines, payments,
delivery timing) and joined on the order id, then written once, as scaling,
fitting and scoring each read them; training and scoring run on the executors.  Holdout rows are chosen by a rule on the id (its last hex
character), so the split is the same on every run and never depends on
partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.parsing import parse_purchase_time
from mercato.operators.dedup import distinct_rows, keep_first, keep_last
from mercato.plans.model import materialize
from mercato.session import scratch_path
from mercato.sources.tables import ORD, Sources

HOLDOUT_ENDINGS = ("0", "1")


def is_holdout(id_col: str) -> Column:
    return F.substring(F.col(id_col), -1, 1).isin(*HOLDOUT_ENDINGS)


def _days(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(SECOND, {start}, {end})") / 86400.0


def order_features(src: Sources) -> DataFrame:
    """One row per order: delivery timing, status, line, payment and product features."""
    current = keep_last(src.shop_orders, ["order_id"]).withColumn(
        "purchase_time", parse_purchase_time("order_purchase_timestamp")
    )
    timing = current.select(
        "order_id",
        "customer_id",
        "purchase_time",
        F.coalesce(_days("purchase_time", "order_delivered_customer_date"), F.lit(-1.0)).alias("delivery_days"),
        F.coalesce(
            F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")),
            F.lit(0),
        ).cast("double").alias("delay_days"),
        F.when(
            F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"), 1.0
        ).otherwise(0.0).alias("late"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("undelivered"),
        (F.lower(F.col("order_status")) == "canceled").cast("double").alias("canceled"),
        F.coalesce(_days("purchase_time", "order_estimated_delivery_date"), F.lit(0.0)).alias("promised_days"),
    )
    items = distinct_rows(src.order_items)
    products = keep_first(src.products.select("product_id", "product_photos_qty", "product_weight_g", ORD), ["product_id"])
    # Written, so that the join can split the lines of a best seller.
    lines = items.join(materialize(products.drop(ORD)), "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.countDistinct("product_id").cast("double").alias("products"),
        F.countDistinct("seller_id").cast("double").alias("sellers"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight"),
        F.coalesce(F.avg("product_photos_qty"), F.lit(0)).cast("double").alias("photos"),
        F.coalesce(F.sum("product_weight_g"), F.lit(0)).cast("double").alias("weight"),
    )
    payments = distinct_rows(src.order_payments).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("payments"),
        F.coalesce(F.max("payment_installments"), F.lit(0)).cast("double").alias("installments"),
        F.max((F.col("payment_type") == "boleto").cast("double")).alias("boleto"),
        F.max((F.col("payment_type") == "voucher").cast("double")).alias("voucher"),
    )
    return (
        timing.join(lines, "order_id", "left")
        .join(payments, "order_id", "left")
        .fillna(0.0, subset=FEATURES)
    )


FEATURES = [
    "delivery_days",
    "delay_days",
    "late",
    "undelivered",
    "canceled",
    "promised_days",
    "lines",
    "products",
    "sellers",
    "price",
    "freight",
    "photos",
    "weight",
    "payments",
    "installments",
    "boleto",
    "voucher",
]


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_for_scoring(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit, save the fitted pipeline to the checkpoint folder, and score with the saved copy.

    A freshly fitted model keeps its training summary, which holds the
    session; scoring ships the model to the executors, so it is scored
    through the saved model, which carries only the learned parameters (and
    stays on shared storage as the run's artifact).
    """
    path = scratch_path(train.sparkSession, "model")
    pipeline.fit(train).write().overwrite().save(path)
    return PipelineModel.load(path)


def review_score_model(src: Sources) -> DataFrame:
    """Probability that an order's review is good (4 or 5), for held-out reviews.

    Trained on review rows whose order id does not end in 0 or 1, from order,
    delivery, line and payment features only (never a review column).
    """
    reviews = src.order_reviews.filter(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", (F.col("review_score") >= 4).cast("int").alias("label")
    )
    examples = materialize(reviews.join(order_features(src), "order_id", "left").fillna(0.0, subset=FEATURES))
    model = fit_for_scoring(_classifier(FEATURES), examples.filter(~is_holdout("order_id")))
    scored = model.transform(examples.filter(is_holdout("order_id")))
    return scored.select(
        "review_id", "order_id", "label", vector_to_array("probability")[1].alias("p_good")
    )


def repurchase_propensity_model(src: Sources) -> DataFrame:
    """Each person's probability of ordering again, from their first order, for held-out people.

    Label: the person has a later order.  Features: the first order's
    delivery, line and payment features plus its review score (0 when none).
    """
    people = keep_first(src.customers.select("customer_id", "customer_unique_id", ORD), ["customer_id"]).drop(ORD)
    orders = order_features(src).join(people, "customer_id", "inner").filter(F.col("purchase_time").isNotNull())
    scores = src.order_reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    orders = orders.join(scores, "order_id", "left").fillna(0.0, subset=["review_score"])
    first = keep_first(
        orders.withColumn("_rank", F.struct("purchase_time", "order_id")),
        ["customer_unique_id"],
        FEATURES + ["review_score"],
        order_col="_rank",
    )
    counts = orders.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("_orders"))
    examples = materialize(
        first.join(counts, "customer_unique_id").withColumn("label", (F.col("_orders") > 1).cast("int"))
    )
    features = FEATURES + ["review_score"]
    model = fit_for_scoring(_classifier(features), examples.filter(~is_holdout("customer_unique_id")))
    scored = model.transform(examples.filter(is_holdout("customer_unique_id")))
    return scored.select(
        "customer_unique_id", "label", vector_to_array("probability")[1].alias("p_repurchase")
    )
