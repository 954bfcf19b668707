"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, copies string, toxicity string, deleted_lines int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeginorstu", k=draw.randint(2, 9))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and long texts, ties and repeated rows; extra columns clash with working names."""
    long = prose(1, 6000)
    texts = [(1, prose(2, 80)), (2, prose(2, 80)), (2, prose(2, 80)), (None, prose(3, 60)), (None, None), (5, ""), (6, " \n\t"), (7, long), (8, long + " end"), (9, "one two"), (10, "One TWO"), (11, "…!")]
    return [(i, t, "en" if t else None, "s" if k % 3 else None, len(t or ""), 1, None, "x", None) for k, (i, t) in enumerate(texts)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA)
