"""Language identification by rank-order profiles.

A language's profile ranks its most frequent letter n-grams (one to three
bytes of lower-case text, white space at word ends included).  A text gets the
language whose ranks are least out of place against its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.wordhash import NOT_LETTER, small_batches, text_bytes

#: N-grams of a profile, and the distance of an n-gram that a profile lacks.
PROFILE = 400
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages, all their n-grams in ascending order, and each language's rank of each."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, text number) of all one- to three-byte n-grams; other than letters counts as a space."""
    letters = np.where(NOT_LETTER[data], np.uint8(32), data)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32) | (text[1:] != text[:-1])
    one, text = letters[keep].astype(np.int32), text[keep]
    two = one[:-1] << 8 | one[1:]
    three = two[:-1] << 8 | one[2:]
    inside2, inside3 = text[1:] == text[:-1], text[2:] == text[:-2]
    word = one != 32
    return np.concatenate([one[word], two[inside2], three[inside3]]), np.concatenate([text[word], text[:-1][inside2], text[:-2][inside3]])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        grams, text = _grams(*text_bytes(batch.column("text")))
        names, language = np.unique(np.array(batch.column("lang").to_pylist()), return_inverse=True)
        values, counts = np.unique(language[text].astype(np.int64) << 24 | grams, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[values >> 24].tolist(), pa.string()), pa.array((values & 0xFFFFFF).astype(np.int32)), pa.array(counts.astype(np.int64))],
            names=["lang", "gram", "n"],
        )


def train_languages(docs: DataFrame) -> LanguageProfiles:
    """Profiles from all rows of ``docs`` (text, lang); rows with a null in either are skipped.

    Equal counts rank by n-gram, so reruns agree.
    """
    texts = docs.where("text is not null and lang is not null").select(F.lower("text").alias("text"), "lang")
    counts = texts.mapInArrow(_count_grams, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE).select("lang", "gram", "rank").toPandas()
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int32))
    ranks = np.full((len(languages), len(grams)), PROFILE, np.int32)
    for lang, gram, rank in top.itertuples(index=False):
        ranks[languages.index(lang), np.searchsorted(grams, gram)] = rank
    return LanguageProfiles(languages, grams, ranks)


def _nearest(profiles: LanguageProfiles, grams: np.ndarray) -> tuple[str, float]:
    values, counts = np.unique(grams, return_counts=True)
    values = values[np.argsort(-counts, kind="stable")[:PROFILE]]
    at = np.minimum(np.searchsorted(profiles.grams, values), len(profiles.grams) - 1)
    known = profiles.grams[at] == values
    apart = np.where(known, np.minimum(np.abs(profiles.ranks[:, at] - np.arange(len(values))), PROFILE), PROFILE)
    distance = apart.sum(1) / (PROFILE * len(values))
    best = int(np.argmin(distance))
    return profiles.languages[best], float(1 - distance[best])


def predict_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text); the score is one less the distance.

    The language is ``und``, with score 0, if the text is null or has no letter,
    or if no language was learned.  Equal distances go to the first language by
    name.  Texts are read whole.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            grams, text = _grams(*text_bytes(batch.column("text")))
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(batch.num_rows + 1))
            grams = grams[order]
            found = [
                _nearest(profiles, grams[a:b]) if letters and b > a and profiles.languages else (UNDETERMINED, 0.0)
                for letters, a, b in zip(batch.column("letters").to_pylist(), cuts[:-1], cuts[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = docs.select("doc_id", F.lower("text").alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
