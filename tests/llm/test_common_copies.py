"""One very common line or passage: all later copies are found, and those of a line are dealt to several tasks."""

import pytest
from pyspark.sql import functions as F

from mercato.llm.repeated_lines import _later_copies, repeated_lines
from mercato.llm.repeated_passages import repeated_passages
from mercato.llm.tables import Scratch
from tests.llm.corpus import prose


@pytest.fixture
def small_tasks(spark):
    """Settings that make Spark split small partitions too."""
    small = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def is_split(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_common_passage_is_found_everywhere_but_first(spark, small_tasks):
    docs = spark.range(0, 40_000, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit(prose(1, 50)), F.col("id")).alias("text"))
    found = repeated_passages(docs)
    assert found.agg(F.count("*"), F.min("words"), F.max("words"), F.max("copy_of")).first() == (39_999, 50, 50, 0)


def test_common_line_is_split(spark, small_tasks):
    """One line in four of five documents; the others differ."""
    line = F.when(F.col("id") % 5 != 0, -1).otherwise(F.col("id"))
    scratch = Scratch(spark)
    lines = spark.range(0, 40_000, 1, 8).select(F.col("id").alias("row"), F.col("id").alias("doc_id"), F.lit(0).alias("line"), F.xxhash64(line).alias("rank"), F.hash(line).alias("check"))
    copies = _later_copies(scratch.save(lines, "lines"), scratch)
    assert copies.groupBy("later").count().orderBy("later").collect() == [(False, 1), (True, 31_999)]
    assert is_split(copies)


def test_common_line_is_deleted_everywhere_but_first(spark):
    docs = spark.range(0, 6000, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws("\n", "id", F.lit(prose(1, 9))).alias("text"))
    lines = repeated_lines(docs).groupBy("lines").count().collect()
    assert [(r.lines, r["count"]) for r in lines] == [([1], 5999)]
