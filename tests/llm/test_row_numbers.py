"""Row numbers stay with their rows, however a scan is split between tasks."""

from pyspark.sql import functions as F

from mercato.llm.tables import Scratch, numbered, stored


def test_numbers_do_not_depend_on_splits(spark, scratch):
    path = f"{scratch}/docs"
    spark.range(4000).selectExpr("id AS doc_id", "repeat(uuid(), 20) AS text").repartition(5).write.parquet(path)
    docs, found = spark.read.parquet(path).select("doc_id", "text"), []
    assert stored(docs, Scratch(spark)) is docs
    for tasks in ("1", "5"):
        spark.conf.set("spark.sql.files.minPartitionNum", tasks)
        found.append({r.doc_id: r.n for r in numbered(docs, "n").select("doc_id", "n").collect()})
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found[0] == found[1] and len(set(found[0].values())) == 4000


def test_rows_made_from_others_are_written_first(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/ids")
    twice = spark.read.parquet(f"{scratch}/ids").withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    rows = numbered(stored(twice, Scratch(spark)), "n").collect()
    assert len({r.n for r in rows}) == 20
