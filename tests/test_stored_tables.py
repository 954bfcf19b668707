"""Tables that jobs keep: rows in the order of CSV files, and the merged orders table."""

import os
import uuid

from mercato.plans.orders import upsert_orders
from mercato.sources.catalog import WarehouseTarget
from mercato.sources.csv import read_csv_source
from mercato.sources.tables import read_source
from tests.compare import spark_rows
from tests.fixtures import six_orders


def test_csv_rows_keep_the_order_of_their_files(spark, scratch):
    """A small file comes before larger ones if its name does; all values are made up for the test."""
    folder = os.path.join(scratch, "customers.csv")
    os.makedirs(folder)
    want = []
    for name, rows in (("a", 3), ("b", 4000), ("c", 700)):
        ids = [f"{name}{i * 7919 % rows}" for i in range(rows)]
        want += ids
        with open(os.path.join(folder, f"{name}.csv"), "w") as out:
            out.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
            out.writelines(f"{i},u,1,city,SP\n" for i in ids)
    table = os.path.join(scratch, "customers.parquet")
    read_csv_source(spark, folder, "customers", ordered=True).write.parquet(table)
    stored = read_source(spark, table, "customers").orderBy("_ord").collect()
    assert [r["customer_id"] for r in stored] == want


def test_merging_the_same_orders_again_changes_nothing(spark, scratch):
    target = WarehouseTarget(os.path.join(scratch, "orders"), database=f"orders_{uuid.uuid4().hex[:8]}")
    src = six_orders(spark)
    once = spark_rows(upsert_orders(src, target))
    assert len(once) == 6
    assert spark_rows(upsert_orders(src, target)) == once
