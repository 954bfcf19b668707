"""Moves quarantined fact rows whose only gap is the product's category back into the facts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.keys import dense_ids
from mercato.plans.load import BUSINESS_KEYS, RUNNING_IDS
from mercato.plans.model import UNKNOWN_CATEGORY, WAREHOUSE_SQL_PRELUDE
from mercato.schemas import WAREHOUSE
from mercato.sources.catalog import WarehouseTarget, commit_version, write_version

#: Each fact and the quarantine that holds its rejected rows.
QUARANTINES = {"fato_sales": "sales_null", "fato_payments": "payments_null"}
CATEGORY = "product_category_name"


def lacks_only_category(quarantine: str):
    """Whether a row of the quarantine has a null in the category and nowhere else."""
    others = [F.col(c).isNotNull() for c in WAREHOUSE[quarantine].column_names if c != CATEGORY]
    return reduce(lambda a, b: a & b, others, F.col(CATEGORY).isNull())


def recovered_rows(fact: DataFrame, quarantined: DataFrame, name: str) -> DataFrame:
    """Rows to add to the fact, numbered on from its greatest id in the order of their quarantine ids."""
    keys, id_col, old_id = BUSINESS_KEYS[name], RUNNING_IDS[name], RUNNING_IDS[QUARANTINES[name]]
    # An earlier run may have stopped after it wrote the fact and before it wrote the quarantine.
    missing = quarantined.join(fact.select(*keys), list(keys), "left_anti")
    last = fact.agg(F.max(id_col)).first()[0] or 0
    numbered = dense_ids(missing, "_place", [old_id])
    return numbered.withColumn(id_col, F.col("_place") + last).select(*WAREHOUSE[name].column_names)


def recover_quarantine(spark: SparkSession, target: WarehouseTarget) -> DataFrame:
    """File sales and payments that lack only a category under the unknown one; return the new sales fact.

    Their products join the product dimension.  ``recovered`` marks the rows that came
    from quarantine in this run.  Each fact and its quarantine together keep their
    number of rows, and a further run finds nothing to move.  Dimensions are written
    before facts, and those before quarantines, so a run that stops part way can be repeated.
    """
    stored = lambda name: spark.table(target.table(name))
    new, products = {}, []
    for name, quarantine in QUARANTINES.items():
        moving = stored(quarantine).where(lacks_only_category(quarantine))
        products.append(moving.select("product_id"))
        new[name] = stored(name).unionByName(recovered_rows(stored(name), moving, name))
        new[quarantine] = stored(quarantine).where(~lacks_only_category(quarantine))
    unknown = reduce(DataFrame.union, products).distinct().join(stored("dim_products"), "product_id", "left_anti")
    new["dim_products"] = stored("dim_products").unionByName(unknown.withColumn(CATEGORY, F.lit(UNKNOWN_CATEGORY)))
    last = stored("fato_sales").agg(F.max("sales_id")).first()[0] or 0
    run_id = uuid.uuid4().hex
    written = {name: write_version(new[name], target, name, run_id)[0] for name in new}
    for name in ("dim_products", *QUARANTINES, *QUARANTINES.values()):
        commit_version(spark, target, name, written[name])
    return stored("fato_sales").withColumn("recovered", F.col("sales_id") > last)


WAREHOUSE_RECOVER_QUARANTINE_SQL = (
    WAREHOUSE_SQL_PRELUDE
    + """,
moving AS (
  SELECT * FROM sales_null
  WHERE product_category_name IS NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND product_id IS NOT NULL
    AND price IS NOT NULL AND freight_value IS NOT NULL AND itens_per_order IS NOT NULL AND price_total IS NOT NULL AND freight_total IS NOT NULL
    AND paid_value IS NOT NULL AND review_id IS NOT NULL AND review_score IS NOT NULL)
SELECT *, false AS recovered FROM fato_sales
UNION ALL
SELECT (SELECT coalesce(max(sales_id), 0) FROM fato_sales) + row_number() OVER (ORDER BY sales_null_id), order_id, review_id, customer_id, customer_unique_id,
       product_id, price, freight_value, itens_per_order, price_total, freight_total, paid_value, review_score, true
FROM moving
"""
)
