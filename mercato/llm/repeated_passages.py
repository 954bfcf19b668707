"""Passages that documents share, found with a sparse suffix array over words.

Only suffixes at minimiser positions are kept: of every 25 neighbouring
positions, the one whose next 26 words have the smallest hash.  The choice
depends on content alone, so each copy of a passage of 50 words or more keeps a
suffix at the same place.  Suffixes sorted by those words have their copies for
neighbours; suffixes without any drop out, and with them most of the corpus.
Around the others, matches are extended to the left and right: every stretch of
50 words that holds the suffix's words is compared with those of its neighbours.
Stretches that follow one another form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import Scratch, numbered, stored
from mercato.llm.wordhash import find_words, shingles, small_batches

#: Words of the shortest passage; words compared by sorting; positions of which one is kept.
LEAST, DEPTH = 50, 26
WINDOW = LEAST - DEPTH + 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(text number, word hashes) of a batch."""
    found = find_words(batch.column("text"))
    hashes, cuts = found.hashes(), np.searchsorted(found.text, np.arange(batch.num_rows + 1))
    for i in range(batch.num_rows):
        yield i, hashes[cuts[i] : cuts[i + 1]]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        texts, words, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for i, hashes in _texts(batch):
            if len(hashes) < LEAST:
                continue
            starts = shingles(hashes, DEPTH)
            kept = np.unique(np.lib.stride_tricks.sliding_window_view(starts, WINDOW).argmin(1) + np.arange(len(starts) - WINDOW + 1))
            own = starts[kept].view(np.int64)
            # Where a text repeats itself, equal suffixes crowd: the first and last of a few positions do.
            new = np.concatenate([[True], (own[1:] != own[:-1]) | (kept[1:] // (WINDOW // 2) != kept[:-1] // (WINDOW // 2))])
            new |= np.append(new[1:], True)
            texts.append(np.full(new.sum(), i))
            words.append(kept[new].astype(np.int32))
            keys.append(own[new])
        rows = pa.array(np.concatenate(texts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(rows), pa.array(np.concatenate(words)), pa.array(np.concatenate(keys))], names=["row", "word", "key"]
        )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of ``LEAST`` words around the given suffixes of each text."""
    for batch in small_batches(batches, "text"):
        places = batch.column("places").to_pylist()
        rows, words, keys = [], [], []
        for i, hashes in _texts(batch):
            stretches = shingles(hashes, LEAST).view(np.int64)
            at = np.unique(np.array(places[i])[:, None] - np.arange(WINDOW))
            at = at[(at >= 0) & (at < len(stretches))]
            rows.append(np.full(len(at), i))
            words.append(at.astype(np.int32))
            keys.append(stretches[at])
        of = pa.array(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(of), batch.column("row").take(of), pa.array(np.concatenate(words)), pa.array(np.concatenate(keys))],
            names=["doc_id", "row", "word", "key"],
        )


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, first_word, words, copy_of): passages that an earlier document has too.

    Words are runs of characters other than white space, compared without case
    in A-Z and counted from 0.  Earlier means a smaller id, nulls first, then
    the place in ``docs``.  ``copy_of`` is the first document that has the
    passage's first ``LEAST`` words; the rest may come from several.  Texts under
    50 words, null ones among them, have no passage.  Other columns are not read.
    """
    scratch, kind = Scratch(docs.sparkSession), "doc_id long, row long, word int, key long"
    source = numbered(stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")), scratch), "row")
    suffixes = scratch.save(source.mapInArrow(_suffixes, "row long, word int, key long"), "suffixes")
    shared = suffixes.groupBy("key").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low != high").select("key")
    # Keys are written before they are looked up: only then can Spark deal the copies of a very common passage to several tasks.
    places = suffixes.join(scratch.save(shared, "shared"), "key").groupBy("row").agg(F.collect_list("word").alias("places"))
    stretches = scratch.save(source.join(places, "row").select("doc_id", "row", "text", "places").mapInArrow(_stretches, kind), "stretches")
    first = stretches.groupBy("key").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.max("row").alias("high"), F.min("row").alias("low")).where("low != high")
    copies = stretches.join(scratch.save(first.select("key", "first"), "first"), "key").where("row != first.row")
    run = F.col("word") - F.row_number().over(Window.partitionBy("row").orderBy("word"))
    runs = copies.select("doc_id", "row", "word", F.col("first.doc_id").alias("copy_of"), run.alias("run")).groupBy("doc_id", "row", "run")
    return runs.agg(F.min("word").alias("first_word"), (F.count("word") + LEAST - 1).cast("int").alias("words"), F.min_by("copy_of", "word").alias("copy_of")).drop("row", "run")
