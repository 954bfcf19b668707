"""Prepares a corpus for training: filter, deduplicate, mix and pack its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.mixing import take_mix
from mercato.llm.near_duplicates import keep_one_per_group
from mercato.llm.packing import pack_documents
from mercato.llm.queries import tokenizer_file
from mercato.llm.repeated_lines import delete_repeated_lines
from mercato.llm.tables import Scratch, columns_of, read_table
from mercato.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of all labelled ones."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored, name = score_toxicity(docs, model)
    return scored.where(F.col(name)["score"] < 0.5).select(*columns_of(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of lines that came before; documents of such runs alone go."""
    shorter, deleted = delete_repeated_lines(docs)
    kept = shorter.where((F.size(deleted) == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.when(F.size(deleted) == 0, F.col("n_chars")).otherwise(F.length("text"))).select(*columns_of(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    scratch, docs = Scratch(spark), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
