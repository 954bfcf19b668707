"""The corpus operators applied to whole tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.language import predict_language, train_languages
from mercato.llm.mixing import mix_sources
from mercato.llm.near_duplicates import near_duplicate_groups
from mercato.llm.packing import pack_documents
from mercato.llm.personal_data import KINDS, find_personal_data
from mercato.llm.repeated_lines import delete_repeated_lines
from mercato.llm.repeated_passages import repeated_passages as find_repeated_passages
from mercato.llm.search import top_documents
from mercato.llm.tables import read_table
from mercato.llm.toxicity import score_toxicity, train_toxicity


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone; a null id is in fold 0 of any number."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").where(_fold(5) != 0))
    scored, name = score_toxicity(docs, model)
    score = F.col(name)["score"]
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col(name)["passages"].alias("passages")
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents")
    profiles = train_languages(docs.where(_fold(4) != 2))
    predicted = predict_language(docs, profiles)
    return predicted.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighted 1, 2 and 3 in turn, takes from every document."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def tokenizer_file() -> str:
    """The word-level tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without runs of lines that came before, and the numbers of the lines deleted."""
    docs, deleted = delete_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.withColumnRenamed(deleted, "deleted_lines")


def search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 20."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return top_documents(docs, docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return find_repeated_passages(read_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document has personal data: by the fixed rules alone, and with what they taught.

    Spans are written as kind:start:end, joined by commas.
    """
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    written = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", "learned")).alias("spans"), F.size("learned").alias("n_learned"))
