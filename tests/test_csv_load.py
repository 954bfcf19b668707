"""The warehouse loaded from CSV exports; all rows are made up for the tests."""

import csv
import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.plans import load, model
from mercato.schemas import SOURCE_NAMES
from mercato.sources.catalog import WarehouseTarget
from mercato.sources.csv import MISSING_WORDS, ingest_csv
from mercato.sources.tables import sources_from_frames
from tests.compare import spark_rows
from tests.fixtures import build, six_orders


def exports(src, folder, cuts, missing="NA"):
    """Each source in several files; a row's file is told by how many of the ``cuts`` its place reaches."""
    for name in SOURCE_NAMES:
        os.makedirs(os.path.join(folder, f"{name}.csv"))
        table = src.get(name).orderBy("_ord").drop("_ord")
        rows = [[missing if v is None else v for v in row] for row in table.collect()]
        for part, (start, stop) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            with open(os.path.join(folder, f"{name}.csv", f"{part:02}.csv"), "w", newline="") as out:
                csv.writer(out, lineterminator="\n").writerows([table.columns, *rows[start:stop]])


def with_odd_text(spark):
    """Six orders with line breaks and quotes in a city and a message."""
    src = six_orders(spark)
    frames = {name: src.get(name) for name in SOURCE_NAMES}
    frames["customers"] = frames["customers"].withColumn("customer_city", F.when(F.col("customer_id") == "c1", 'são\r\n"paulo", \\').otherwise(F.col("customer_city")))
    frames["order_reviews"] = frames["order_reviews"].withColumn("review_comment_message", F.when(F.col("review_id") == "r1", 'a "b",\n\nc').otherwise(F.lit(None)))
    return sources_from_frames(frames)


@pytest.mark.parametrize("cuts", [(1, 2), (2, 5, 5)])
def test_load_from_csv_equals_load_from_tables(spark, scratch, cuts):
    src = with_odd_text(spark)
    exports(src, scratch, cuts)
    target = WarehouseTarget(f"{scratch}/wh", database=f"t_{uuid.uuid4().hex[:8]}")
    loaded = load.load_csv_warehouse(spark, scratch, target)
    assert spark_rows(loaded) == spark_rows(model.fato_sales(src))
    assert spark_rows(spark.table(target.table("dim_customers"))) == spark_rows(model.dim_customers(src))


def test_missing_value_words_are_null_and_others_stay(spark, scratch):
    src = six_orders(spark)
    words = ["#N/A N/A", "na", " NA", "-1.#IND", "None."]
    people = build(spark, "customers", [(f"c{k + 1}", f"p{k}", 1, word, "SP") for k, word in enumerate(words)])
    exports(sources_from_frames({**{n: src.get(n) for n in SOURCE_NAMES}, "customers": people}), scratch, (1, 2), missing="<NA>")
    target = WarehouseTarget(f"{scratch}/wh", database=f"t_{uuid.uuid4().hex[:8]}")
    load.load_csv_warehouse(spark, scratch, target)
    assert {r.customer_city for r in spark.table(target.table("dim_customers")).collect()} == {"na", " NA", "None."}


def test_refused_load_returns_its_sales_and_replaces_nothing(spark, scratch):
    src = six_orders(spark)
    twice = src.shop_orders.withColumn("customer_id", F.when(F.col("order_id") == "o2", "c1").otherwise(F.col("customer_id")))
    exports(sources_from_frames({**{n: src.get(n) for n in SOURCE_NAMES}, "shop_orders": twice}), scratch, (1, 2))
    target = WarehouseTarget(f"{scratch}/wh", database=f"t_{uuid.uuid4().hex[:8]}")
    assert load.load_csv_warehouse(spark, scratch, target).count() == 5
    assert spark.table(target.table("fato_sales")).count() == 0


def test_typed_tables_are_compressed_and_keep_every_id_in_order(spark, scratch):
    src = six_orders(spark)
    ids = ["0123456789abcdef" * 2, "c2", "F" * 32, "f" * 32, "é" * 16, "0" * 31]
    people = build(spark, "customers", [(c, c[::-1], 1, "a", "SP") for c in ids])
    exports(sources_from_frames({**{n: src.get(n) for n in SOURCE_NAMES}, "customers": people}), scratch, (1, 4))
    ingest_csv(spark, scratch, f"{scratch}/typed", missing_words=MISSING_WORDS)
    parts = [pq.ParquetFile(path) for path in sorted(glob.glob(f"{scratch}/typed/customers.parquet/*.parquet"))]
    assert [c for part in parts for c in part.read().column("customer_id").to_pylist()] == ids
    assert {part.metadata.row_group(0).column(0).compression for part in parts if part.metadata.num_row_groups} == {"ZSTD"}
